"""Two-pass external shuffle into shards, with built-in column functions only.

Pass one scatters documents by seeded hashes into buckets small enough for one
task's memory.  Pass two puts each bucket into random order with a Fisher-Yates
shuffle and writes it.  A shard is a run of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.frames import free_name, lookup, run_folder, stored, without

# Bytes of text per bucket; a task holds one bucket at a time.
BUCKET_BYTES = 16 << 20

ROW_OVERHEAD = 16


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the largest seeded hash of (key, shard number).

    With one shard more, a key either stays or moves to the new shard, because
    the hashes of the old shards don't change.
    """
    ranked = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.struct(F.xxhash64(key, i, F.lit(seed)).alias("h"), i.alias("shard")),
    )
    return F.array_max(ranked)["shard"]


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 40,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` shards and return the written rows.

    New columns: ``size`` (UTF-8 bytes of the text plus a fixed overhead),
    ``text_crc32``, ``law`` (always ``key``: the key and the number of shards
    decide the shard), ``shard``, ``slot`` (the row's place in its shard, from 0
    without gaps) and ``grown_shard`` (its shard if there were one more).

    The rows lie in a folder per shard below the checkpoint folder, in slot order
    within each bucket file.  A shard's buckets are chosen by the key, the text
    and the row's position in the input, so that even a third of all rows being
    the same spreads over buckets.  ``docs`` should therefore be a stored table,
    whose rows keep their positions when a lost task runs again.

    A null text counts as empty.  Rows with a null key share one shard.  Repeated
    rows each get their own slot.  An empty table gives no rows.  Input columns
    named like a new one are replaced.
    """
    added = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")
    size = (F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + ROW_OVERHEAD).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, -(-total * 2 // (shards * bucket_bytes)))

    bucket, place, item, rows = (free_name(docs, n) for n in ("bucket", "place", "item", "rows"))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    scattered = (
        without(docs, *added)
        .withColumns({
            "size": size,
            "text_crc32": F.crc32(F.encode(body, "UTF-8")),
            "law": F.lit("key"),
            "shard": shard_of(F.col(f"`{key}`"), shards, seed),
            "grown_shard": shard_of(F.col(f"`{key}`"), shards + 1, seed),
            place: F.monotonically_increasing_id(),
        })
        .withColumn(bucket, F.pmod(F.xxhash64(f"`{key}`", "text_crc32", place, F.lit(seed)), F.lit(per_shard)))
    )
    kept = [c for c in scattered.columns if c not in (bucket, place, "shard")]
    tasks = max(1, -(-total // (4 * bucket_bytes)))
    buckets = (
        scattered.repartitionByRange(tasks, "shard", bucket)
        .sortWithinPartitions("shard", bucket, place)
        .groupBy("shard", bucket)
        .agg(F.collect_list(F.struct(*[f"`{c}`" for c in kept])).alias(rows))
    )
    shuffled = (
        buckets.withColumn(rows, F.shuffle(rows, seed))
        .select("shard", bucket, F.posexplode(rows).alias(place, item))
        .select("shard", bucket, place, f"{item}.*")
        .sortWithinPartitions("shard", bucket, place)
    )
    path = run_folder(docs, "shards")
    shuffled.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(shuffled.schema).parquet(path)

    before = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offset = free_name(written, "offset")
    offsets = (
        written.groupBy("shard", bucket).agg(F.count("*").alias(offset))
        .withColumn(offset, F.coalesce(F.sum(offset).over(before), F.lit(0)))
    )
    return (
        lookup(written, stored(offsets, "shard-offsets"), ["shard", bucket])
        .withColumn("slot", (F.col(offset) + F.col(place)).cast("long"))
        .drop(bucket, place, offset)
    )
