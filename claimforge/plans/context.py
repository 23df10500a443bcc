"""Shared lazy inputs of the jobs over one folder of stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators import claims as claim_ops
from claimforge.operators import consolidate as cons
from claimforge.operators.catalog import Catalog, load_catalog
from claimforge.sources.tables import read_table


class Inputs:
    """Tables of one folder plus the derived frames most jobs start from.

    Frames are lazy plans; nothing is computed until an action runs, except the
    catalog, which is collected once (it is bounded configuration).  Jobs that
    publish results pass ``check_catalog=True`` so that a catalog with lint
    issues stops them before any claim is read.
    """

    def __init__(self, spark: SparkSession, folder: str, check_catalog: bool = False):
        self.spark = spark
        self.folder = folder
        self.check_catalog = check_catalog

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def catalog(self) -> Catalog:
        return load_catalog(self.spark, self.folder, check=self.check_catalog)

    @cached_property
    def catalog_df(self) -> DataFrame:
        return self.catalog.to_df(self.spark)

    @cached_property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @cached_property
    def current_docs(self) -> DataFrame:
        return claim_ops.current_documents(self.table("payloads"))

    @cached_property
    def claims(self) -> DataFrame:
        return claim_ops.explode_claims(self.current_docs)

    @cached_property
    def accepted(self) -> DataFrame:
        return claim_ops.accepted_claims(self.claims, self.catalog)

    @cached_property
    def relaxed(self) -> DataFrame:
        return claim_ops.relaxed_issues(self.current_docs, self.catalog)

    @cached_property
    def golden(self) -> DataFrame:
        return cons.golden_records(self.claims, self.entities, self.catalog)
