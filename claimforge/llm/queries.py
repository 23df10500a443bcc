"""The text operators applied to a folder of tables, with production parameters.

Each function takes the session and a folder with ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet and returns a lazy DataFrame; intermediate
tables are written below the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm.collocations import mine_phrases
from claimforge.llm.decontamination import find_contained_items
from claimforge.llm.frames import stored
from claimforge.llm.line_rules import clean_lines
from claimforge.llm.mixing import mix_plan
from claimforge.llm.packaged_archives import read_packages, write_packages
from claimforge.llm.page_templates import extract_main_text
from claimforge.llm.pii_surrogates import replace_personal_data
from claimforge.llm.quality_model import TRAINING_ROWS, fit_quality_model, score_quality
from claimforge.llm.repeated_passages import remove_repeated_passages
from claimforge.llm.sharding import shuffle_into_shards
from claimforge.llm.simhash import near_duplicates
from claimforge.llm.token_counts import count_tokens
from claimforge.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept from training."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def quality_training_rows(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out quarter, about ``TRAINING_ROWS`` at most.

    The sample is drawn from the labels by the hash of their document, before any
    text is read, so the texts of the other documents are never moved.  Of
    contradicting labels the lowest counts.
    """
    labels = table(spark, folder, "labels").filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.filter(draw < TRAINING_ROWS / max(1, labels.count())).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return stored(docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id"), "training-rows")


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates; the key comes from PSEUDONYM_KEY."""
    return replace_personal_data(table(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY", "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    model = fit_quality_model(quality_training_rows(spark, folder, docs))
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    return clean_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed", "lost_share",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document by the lower-case word tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in ZIP packages, then list the records read back from them."""
    pages = table(spark, folder, "pages")
    records = read_packages(spark, write_packages(pages), with_payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 randomly ordered shards."""
    return shuffle_into_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix_plan(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return mine_phrases(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, a row each."""
    white = whiten(table(spark, folder, "embeddings"), components=4)
    parts = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    left = remove_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
