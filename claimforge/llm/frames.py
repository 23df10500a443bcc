"""Helpers shared by the text operators: words, free column names, stored intermediates, guarded lookups."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.session import checkpoint_dir

# A word is a run of anything but ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WORD_RE = r"[^\x20\x09-\x0D]+"

# Largest lookup table, in rows and in bytes of its values as text, that is sent whole to every executor.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20

# Keys that are joined by broadcast because each holds more than this part of all rows.
HOT_KEYS = 1_000

# Copies of a lookup table that is too large to broadcast; one hot key is then spread over as many tasks.
SALTS = 16


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_RE), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_RE)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside array functions the optimizer may inline an expression into a lambda,
    where it would be computed again for every element; a lambda variable isn't.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns whose names clash with the given ones, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def run_folder(df: DataFrame, name: str) -> str:
    """A new folder below the shared checkpoint folder, which every executor can reach."""
    return f"{checkpoint_dir(df.sparkSession)}/claimforge-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then neither compute it again nor depend on the executors that did.
    """
    path = run_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is small enough for every executor; its bytes are only measured if it has few rows."""
    if table.count() > BROADCAST_ROWS:
        return False
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns])))
    return (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES


def lookup(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a stored table that has one row per key; null keys match null keys.

    The table is measured first.  A small one is broadcast.  A larger one is
    copied once per salt, so that the rows of one hot key go to several tasks.
    """
    left = {k: free_name(df, f"left_{k}") for k in keys}
    df = df.withColumnsRenamed({k: n for k, n in left.items()})
    match = [F.col(n).eqNullSafe(F.col(k)) for k, n in left.items()]
    if fits_broadcast(table):
        joined = df.join(F.broadcast(table), match, "left")
    else:
        salt, other = free_name(df, "salt"), free_name(df, "table_salt")
        hashable = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
        spread = df.withColumn(salt, F.pmod(F.xxhash64(*hashable), F.lit(SALTS)))
        copies = table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        joined = spread.join(copies, [*match, F.col(salt) == F.col(other)], "left").drop(salt, other)
    return joined.drop(*keys).withColumnsRenamed({n: k for k, n in left.items()})


def join_counted(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Inner join with a stored table that has one row per key and, in ``copies``, the number of its rows in ``df``.

    A key with over one thousandth of these rows would burden one task.  Fewer than a
    thousand keys can be so common, so their part of the table is broadcast, and
    their rows stay where they are.  All others are shuffled.
    """
    limit = (table.agg(F.sum("copies")).first()[0] or 0) / HOT_KEYS
    hot = F.broadcast(table.filter(F.col("copies") > limit))
    rest = df.join(hot.select(*keys), list(keys), "left_anti").join(table.filter(F.col("copies") <= limit), list(keys))
    return df.join(hot, list(keys)).unionByName(rest)


def drop_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``key`` is in the one column of ``keys``."""
    gone, marked = free_name(df, "gone_key"), free_name(df, "gone")
    table = stored(keys.toDF(gone).distinct().withColumn(marked, F.lit(True)), "dropped-keys")
    return lookup(df.withColumn(gone, F.col(f"`{key}`")), table, [gone]).filter(F.col(marked).isNull()).drop(gone, marked)
