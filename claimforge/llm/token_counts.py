"""Token counts of whole texts with a public tokenizer, without keeping any token ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import without

# Bytes of text encoded by one call, and pieces whose counts a task remembers.
BATCH_BYTES = 1 << 20
REMEMBERED_PIECES = 1_000_000


class PieceCounter:
    """Counts tokens of texts cut at ASCII white space, a boundary that no token crosses.

    Even the longest text then needs no long call, and a piece that returns is
    encoded once.  Pieces go to the tokenizer in batches of similar size in bytes.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths: dict[bytes, int] = {}
        # A tokenizer that keeps white space joins it to the word behind it.
        drops_space = not self._encode([b" \n "])[0]
        self.cut = bytes.split if drops_space else re.compile(rb"[\x09-\x0D ]*[^\x09-\x0D ]+|[\x09-\x0D ]+\Z").findall

    def _encode(self, pieces: list[bytes]) -> list[int]:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[bytes]) -> None:
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self.lengths.update(zip(batch, self._encode(batch)))
                batch, size = [], 0
        self.lengths.update(zip(batch, self._encode(batch)))

    def count(self, texts: Iterable[bytes]) -> list[int]:
        cut = [self.cut(t) for t in texts]
        if len(self.lengths) > REMEMBERED_PIECES:
            self.lengths = {}
        self._learn(set().union(*cut).difference(self.lengths))
        length = self.lengths.__getitem__
        return [sum(map(length, pieces)) for pieces in cut]


def by_bytes(texts: pa.Array, limit: int) -> Iterator[list[bytes]]:
    """Cut a column of texts into runs of about ``limit`` bytes; nulls become empty."""
    run, size = [], 0
    for text in texts.cast(pa.binary()):
        run.append(text.as_py() or b"")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    yield run


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", max_tokens: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``) to every document.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that every executor can read.
    No begin, end or padding tokens are added and nothing is cut off; names of
    special tokens inside a text count as the tokenizer treats them by default.
    A null text counts as empty.  Input columns named like a new one are replaced.
    """
    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        counter = PieceCounter(tokenizer_path)
        for batch in batches:
            yield pa.array([n for run in by_bytes(batch, 8 * BATCH_BYTES) for n in counter.count(run)], pa.int64())

    body = F.col(f"`{text}`")
    return without(docs, "n_bytes", "n_tokens", "over_limit").withColumns({
        "n_bytes": F.coalesce(F.octet_length(body), F.lit(0)).cast("long"),
        "n_tokens": lengths(body),
    }).withColumn("over_limit", F.col("n_tokens") > max_tokens)
