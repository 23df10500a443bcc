"""How far the providers' answers support each golden value, given how reliable each provider proves to be.

Providers that often agree with others earn trust, and trusted providers weigh more in
turn.  Whether answers agree depends only on which providers gave the same value, so
all fields with the same pattern of agreement are counted once; the repeated rounds
then run over these few patterns, whatever the number of claims.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions.text import casefold, collapse_spaces, is_missing, strip
from claimforge.operators.catalog import Catalog

Trust = dict[tuple[str, str], float]  # by provider and catalog category


def compared(value: str) -> Column:
    """Text of a value for comparison: without regard to case and spacing."""
    return casefold(collapse_spaces(strip(value)))


def value_votes(claims: DataFrame, catalog: Catalog) -> DataFrame:
    """Per entity and field: ``category`` and ``votes``, each distinct value with the providers that gave it."""
    present = claims.filter(catalog.known(F.col("field_id")) & ~is_missing("value"))
    return (
        present.select("entity_id", "field_id", "provider", compared("value").alias("value"))
        .groupBy("entity_id", "field_id", "value").agg(F.array_sort(F.collect_set("provider")).alias("providers"))
        .groupBy("entity_id", "field_id").agg(F.collect_list(F.struct("value", "providers")).alias("votes"))
        .withColumn("category", catalog.lookup("category"))
    )


def learn_trust(votes: DataFrame, tolerance: float = 1e-9) -> Trust:
    """Trust in every provider per category, from 0 to 1.

    A vote's share is the trust behind its value, as a part of all trust on its field.  Trust
    becomes (1 + the provider's summed shares) / (2 + its votes), over fields
    with several providers, until no value changes by more than ``tolerance``.
    """
    camps = F.array_sort(F.transform("votes", lambda v: v["providers"]))
    patterns = votes.groupBy("category", camps.alias("camps")).agg(F.count("*").alias("fields")).collect()
    trust = {(p, row.category): 0.5 for row in patterns for camp in row.camps for p in camp}
    contested = [row for row in patterns if len({p for camp in row.camps for p in camp}) > 1]
    while True:
        shares: dict[tuple[str, str], float] = defaultdict(float)
        number: dict[tuple[str, str], int] = defaultdict(int)
        for row in contested:
            behind = [sum(trust[p, row.category] for p in camp) for camp in row.camps]
            for camp, weight in zip(row.camps, behind):
                for provider in camp:
                    shares[provider, row.category] += row.fields * weight / sum(behind)
                    number[provider, row.category] += row.fields
        new = {who: (1 + shares[who]) / (2 + number[who]) for who in trust}
        change = max((abs(new[who] - trust[who]) for who in trust), default=0.0)
        trust = new
        if change <= tolerance:
            return trust


def trust_table(votes: DataFrame, trust: Trust) -> DataFrame:
    """The trust per provider and category as a table."""
    rows = [(*who, value) for who, value in sorted(trust.items())]
    return votes.sparkSession.createDataFrame(rows, "provider string, category string, trust double")


def score_confidence(golden: DataFrame, votes: DataFrame, trust: Trust) -> DataFrame:
    """Confidence of every golden value that isn't missing: the share of trust behind it.

    ``supporters`` gave the value, ``providers`` gave any value for the field.
    """
    by_category = trust_table(votes, trust).groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("provider", "trust"))).alias("trust"))

    def behind(providers: Column) -> Column:
        return F.aggregate(providers, F.lit(0.0), lambda total, p: total + F.element_at("trust", p))

    chosen = F.filter("votes", lambda v: v["value"] == F.col("_value"))[0]["providers"]
    return (
        golden.filter(~is_missing("value")).select("entity_id", "field_id", compared("value").alias("_value"))
        .join(votes, ["entity_id", "field_id"]).join(F.broadcast(by_category), "category")
        .select(
            "entity_id", "field_id",
            (behind(chosen) / F.aggregate("votes", F.lit(0.0), lambda total, v: total + behind(v["providers"]))).alias("confidence"),
            F.size(chosen).alias("supporters"),
            F.size(F.array_distinct(F.flatten(F.transform("votes", lambda v: v["providers"])))).alias("providers"),
        )
    )
