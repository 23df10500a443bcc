"""From raw documents to shuffled training shards, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm.decontamination import remove_contaminated
from claimforge.llm.frames import free_name, stored
from claimforge.llm.mixing import mix
from claimforge.llm.quality_model import fit_quality_model, score_quality
from claimforge.llm.queries import quality_training_rows, table
from claimforge.llm.sharding import shuffle_into_shards
from claimforge.llm.simhash import keep_one_per_group


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts, fitted on the labelled documents of the folder."""
    model = fit_quality_model(quality_training_rows(spark, sf_dir, table(spark, sf_dir, "documents")))
    row = free_name(docs, "row")
    whole = docs.withColumn(row, F.struct(*[f"`{c}`" for c in docs.columns]))  # keeps columns that are named like a result
    return score_quality(whole, model).filter("predicted = 1").select(f"{row}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return keep_one_per_group(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in random order, with the shard and slot of every copy."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
