"""Companies behind repeated submissions, and their money figures compared with those of their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.names import name_key
from claimforge.functions.text import casefold, is_missing, strip

MONEY_COLUMNS = ("annual_revenue", "annual_profit", "valuation", "total_capital_raised")

# Powers of ten of the units behind an amount.
UNITS = {
    "k": 3, "thousand": 3, "m": 6, "mn": 6, "million": 6, "cr": 7, "crore": 7, "b": 9, "bn": 9, "billion": 9, "t": 12, "trillion": 12,
}
AMOUNT_RE = rf"(?U)(-?)([0-9]+(?:\.[0-9]+)?)(?:\s*({'|'.join(UNITS)})(?!\p{{L}}))?"
ZERO_RE = r"zero|break-?even"


def entities_by_name(entities: DataFrame) -> DataFrame:
    """One row per non-empty name key: ``company_id`` (the smallest id), ``entity_ids`` and the number of ``countries``."""
    country = F.nullif(casefold(strip("country")), F.lit(""))
    return (
        entities.select(name_key("company_name").alias("name_key"), "entity_id", country.alias("country"))
        .filter("name_key <> ''").groupBy("name_key")
        .agg(
            F.min("entity_id").alias("company_id"),
            F.array_sort(F.collect_set("entity_id")).alias("entity_ids"),
            F.count_distinct("country").alias("countries"),
        )
    )


def conflicting_names(entities: DataFrame) -> DataFrame:
    """Names of several entities that stay apart because their countries differ."""
    return entities_by_name(entities).filter("countries > 1").select("name_key", "entity_ids", "countries")


def company_members(entities: DataFrame) -> DataFrame:
    """``entity_id`` and ``company_id`` of all entities that belong to an entity submitted earlier under the same name."""
    merged = entities_by_name(entities).filter("countries <= 1 AND size(entity_ids) > 1")
    return merged.select("company_id", F.explode("entity_ids").alias("entity_id")).filter("entity_id <> company_id")


def pooled(df: DataFrame, members: DataFrame) -> DataFrame:
    """``df`` with every entity id replaced by that of its company."""
    moved = members.withColumnRenamed("company_id", "_company")
    return df.join(moved, "entity_id", "left").withColumn("entity_id", F.coalesce("_company", "entity_id")).select(*df.columns)


def read_money(cell: Column | str) -> Column:
    """Amount (two decimals) and currency of a money cell; null if it names no amount.

    The first number counts, times the unit behind it; it is negative after a minus
    sign at its front or at the start of the cell.
    """
    text = F.lower(strip(F.translate(cell, ",`", "")))
    number, unit = F.regexp_extract(text, AMOUNT_RE, 2), F.regexp_extract(text, AMOUNT_RE, 3)
    power = F.element_at(F.create_map(*[F.lit(x) for unit in UNITS.items() for x in unit]), F.nullif(unit, F.lit("")))
    sign = F.when(text.startswith("-") | (F.regexp_extract(text, AMOUNT_RE, 1) == "-"), F.lit("-")).otherwise(F.lit(""))
    # Written with an exponent, the number is rounded only once.
    written = F.concat(sign, number, F.lit("E"), F.coalesce(power, F.lit(0)).cast("string"))
    amount = F.when(number != "", written.try_cast("decimal(38,2)")).when(text.rlike(ZERO_RE), F.lit(0).cast("decimal(38,2)"))
    currency = F.when(text.contains("inr") | text.contains("₹"), F.lit("INR")).otherwise(F.lit("USD"))
    return F.when(amount.isNotNull(), F.struct(amount.alias("amount"), currency.alias("currency")))


def benchmark_profiles(profiles: DataFrame) -> DataFrame:
    """Every company's money figures with the share of its peers that have a smaller one.

    Peers are the other companies of the same category whose figure is in the same
    currency.  Equal amounts are counted before they are ranked, so a task that
    ranks a large category holds one row per amount, not per company.
    """
    figures = F.array(*[F.struct(F.lit(c).alias("metric"), read_money(c).alias("money")) for c in MONEY_COLUMNS])
    category = F.translate("category", ",`", "")
    rows = (
        profiles.filter(~is_missing(category))
        .select("company_id", F.lower(strip(category)).alias("category"), F.inline(figures)).filter("money IS NOT NULL")
        .select("company_id", "category", "metric", "money.*")
    )
    peers = ["metric", "currency", "category"]
    by_amount = Window.partitionBy(*peers).orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    amounts = rows.groupBy(*peers, "amount").agg(F.count("*").alias("equal"))
    ranked = amounts.withColumns({
        "smaller": F.coalesce(F.sum("equal").over(by_amount), F.lit(0)),
        "peers": F.sum("equal").over(Window.partitionBy(*peers)) - 1,
    })
    return rows.join(ranked, [*peers, "amount"]).select(
        "company_id", "metric", "amount", "currency", "peers", F.try_divide(F.col("smaller").cast("double"), F.col("peers")).alias("percentile")
    )
