"""Mix sources to target weights by repeating whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.frames import consecutive_numbers
from claimforge.llm.frames import free_name, lookup, stored, without, word_count

WEIGHTS = (5, 2, 1)


def source_targets(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """One row per source: ``source_size`` in words and the ``target`` it should give to the mix.

    Sources take the weights in turn, in code point order with the null source
    last.  Together they give ``share`` times all words.  No target exceeds
    ``max_repeats`` times its source's size; what a source can't give is shared
    again among the others by weight until no target is above its limit.
    """
    totals = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(word_count(F.col(f"`{text}`"))).alias("source_size"))
    ranked = consecutive_numbers(
        totals.withColumn("order", F.struct(F.col("source").isNull().alias("last"), "source")), "order", "rank"
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int"))
    sources = stored(ranked.select("source", "source_size", weight.alias("weight")), "sources")

    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * max_repeats
    level, full = 0.0, None
    while True:
        open_ = F.lit(True) if full is None else ~full
        capped, open_weight = sources.agg(
            F.sum(F.when(~open_, limit).otherwise(0.0)), F.sum(F.when(open_, F.col("weight")).otherwise(0.0))
        ).first()
        if not open_weight:
            break
        raised = (budget - capped) / open_weight
        if raised <= level:
            break
        level = raised
        full = limit < F.col("weight") * level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def mix_plan(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11, **options) -> DataFrame:
    """Add to every document how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (copies times size).  With a source's rate being target over size, a
    document is taken floor(rate) times, and once more if the seeded hash of its
    key falls below the rate's fraction, so reruns agree.

    A null text has size 0.  Null sources form one source.  Repeated keys share
    their decision.  A source without words has target 0 and gives no copies.
    Input columns named like a new one are replaced.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    name = free_name(docs, "source")
    targets = stored(source_targets(docs, source, text, **options).withColumnRenamed("source", name), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    sized = without(docs, *added).withColumns({"size": word_count(F.col(f"`{text}`")), name: F.col(f"`{source}`")})
    return (
        lookup(sized, targets, [name])
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop(name)
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each document repeated as :func:`mix_plan` says."""
    planned = mix_plan(docs.withColumn(free_name(docs, "row"), F.struct(*[f"`{c}`" for c in docs.columns])), **options)
    row = free_name(docs, "row")
    copy = free_name(planned, "copy")
    return (
        planned.filter("copies > 0")
        .select(row, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))
        .select(f"{row}.*")
    )
