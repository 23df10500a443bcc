"""Document quality scored by a factorisation machine.

The model adds to a linear score the interactions of all pairs of features,
each weighted by the product of two low-rank factor vectors.  Its features are
hashed words, statistics of the text's structure, and declared metadata.  All
pairs together cost linear time: half of the squared sum of the factors minus the
sum of their squares.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.llm.frames import free_name, without

WORD_BUCKETS = 1024
FACTORS = 4

# Labelled documents the model is fitted on, at most; more add training time but little accuracy.
TRAINING_ROWS = 20_000

# Texts whose features are held at once.
ROWS_AT_ONCE = 256

# Word hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

# Characters counted together, with the factor that spreads their share of the text over 0 to 1.
CHARACTER_CLASSES = (
    (b"#*$%&|<>", 10),
    (b"!?", 10),
    (b".,;:", 10),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1),
    (b"0123456789", 10),
    (b"\n", 10),
)

# Character classes, then two features of the declared length and five of the words.
FEATURES = WORD_BUCKETS + len(CHARACTER_CLASSES) + 7


class QualityModel(NamedTuple):
    """A fitted factorisation machine: one weight and one factor vector per feature."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        pairs = ((rows @ self.factors) ** 2 - rows**2 @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + rows @ self.linear + pairs, -500, 500)))


class WordHashes(dict):
    """Hash of a word, computed at its first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


def distinct(values: np.ndarray) -> int:
    """Number of different values."""
    ordered = np.sort(values)
    return min(1, len(values)) + np.count_nonzero(ordered[1:] != ordered[:-1])


def structure(text: bytes, words: np.ndarray, declared_chars: float) -> list[float]:
    """Structure statistics and metadata of a text with the given word hashes, each between 0 and 1."""
    size, count = max(1, len(text)), max(1, len(words))
    unknown = math.isnan(declared_chars)
    return [
        *(min(1.0, scale * (len(text) - len(text.translate(None, marks))) / size) for marks, scale in CHARACTER_CLASSES),
        0.0 if unknown else min(1.0, math.log1p(max(0.0, declared_chars)) / 20),
        float(unknown),
        distinct(words) / count,
        distinct(words[:-1] << np.uint64(32) | words[1:]) / count,
        np.count_nonzero(words[1:] == words[:-1]) / count,
        min(1.0, math.log1p(len(words)) / 12),
        min(1.0, size / count / 20),
    ]


def feature_rows(texts: pd.Series, declared_chars: pd.Series, hashes: WordHashes) -> Iterator[np.ndarray]:
    """Features of the texts in blocks: normalised counts of hashed words, then structure and metadata."""
    for start in range(0, len(texts), ROWS_AT_ONCE):
        block = texts.iloc[start : start + ROWS_AT_ONCE]
        rows = np.zeros((len(block), FEATURES))
        for row, text, declared in zip(rows, block, declared_chars.iloc[start : start + ROWS_AT_ONCE]):
            data = (text or "").encode("utf-8", "surrogatepass")
            found = data.split()
            words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
            counts = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
            row[:WORD_BUCKETS] = counts / max(1.0, math.sqrt(counts @ counts))
            row[WORD_BUCKETS:] = structure(data, words, declared)
        yield rows


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Feature array of a text and its declared length."""
    hashes = WordHashes()
    for texts, declared in batches:
        yield pd.Series([row for rows in feature_rows(texts, declared, hashes) for row in rows], dtype=object)


def _inputs(text: str, declared_chars: str | None) -> tuple[Column, Column]:
    declared = F.col(f"`{declared_chars}`").cast("double") if declared_chars else F.lit(None).cast("double")
    return F.coalesce(F.col(f"`{text}`"), F.lit("")), F.coalesce(declared, F.lit(float("nan")))


def fit_quality_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    declared_chars: str | None = "n_chars",
    max_rows: int = TRAINING_ROWS,
    iterations: int = 60,
    seed: int = 5,
) -> QualityModel | None:
    """Fit the model on rows with a text and a 0/1 label.

    From a larger table about ``max_rows`` rows are drawn by the hash of their
    text, so the same table always gives the same sample.  None without rows.
    """
    known = labelled.filter(F.col(label).isin(0, 1))
    rows = known.count()
    if not rows:
        return None
    draw = F.pmod(F.xxhash64(f"`{text}`", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = known.filter(draw < max_rows / rows).select(
        array_to_vector(features(*_inputs(text, declared_chars))).alias("dense"), F.col(label).cast("double").alias("label")
    )
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(sample).select("features", "label")
    model = FMClassifier(
        factorSize=FACTORS, stepSize=0.1, maxIter=iterations, regParam=1e-4, initStd=0.05, seed=seed
    ).fit(sparse)
    return QualityModel(model.intercept, model.linear.toArray(), model.factors.toArray())


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text: str = "text",
    declared_chars: str | None = "n_chars",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (1 from ``threshold`` on).

    A null text is scored as an empty one, and missing metadata is a feature of its
    own.  Repeated rows get the same score.  Without a model (no labels) every
    score is 0.5.  Input columns named like a new one are replaced.
    """
    @F.pandas_udf(T.DoubleType())
    def chance(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts, declared in batches:
            blocks = [model.chances(rows) for rows in feature_rows(texts, declared, hashes)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    score = F.lit(0.5) if model is None else chance(*_inputs(text, declared_chars))
    scored = docs.withColumn(name := free_name(docs, "score"), score)
    return without(scored, "score", "predicted").withColumnRenamed(name, "score").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
