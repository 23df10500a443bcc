"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row of ``df``.

    The right side is one row by construction (a global aggregate), so this is a
    broadcast of one row, not a product of two tables.
    """
    return df.join(F.broadcast(one_row), how="cross")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# Keys sampled per range when a table is cut into ranges of similar size.
KEYS_PER_RANGE = 20


def consecutive_numbers(df: DataFrame, order_col: str, name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order_col`` order without a single-partition window.

    The keys with the smallest hashes serve as a sample; every ``KEYS_PER_RANGE``-th
    of them in order is a boundary.  A row's range is then a pure function of its
    key, so the ranges used for numbering and for counting are always the same.
    Rows are numbered within their range, and the counts of the ranges before it
    (one row per range, broadcast) are added.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col)
    sample = df.select(key).orderBy(F.xxhash64(key), key).limit(n * KEYS_PER_RANGE)
    bounds = sample.agg(F.sort_array(F.collect_list(key)).alias("_keys")).select(
        F.filter("_keys", lambda _, i: i % KEYS_PER_RANGE == KEYS_PER_RANGE - 1).alias("_bounds")
    )
    ranged = (
        attach_scalar(df, bounds)
        .withColumn("_range", F.size(F.filter("_bounds", lambda b: b < key)))
        .drop("_bounds")
    )
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_range", "_rn", "_off")
    )
