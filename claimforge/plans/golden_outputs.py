"""The golden outputs as one set of files, and the consolidate step that checks and retries them."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.text import ascii_int
from claimforge.operators import reports, reshape, stores
from claimforge.operators.catalog import Catalog
from claimforge.plans.context import Inputs
from claimforge.plans.gated import gated_golden
from claimforge.session import checkpoint_dir
from claimforge.sources import files, sinks

GOLDEN_CSV_COLUMNS = ["company_name", *sinks.CLAIM_HEADERS]
REPORT_SCHEMA = "entity_id long, is_valid boolean, error_count int, error_fields array<long>, issue_count int"


def write_golden_set(spark: SparkSession, golden: DataFrame, catalog: Catalog, target: str) -> int:
    """Write the long CSV, the validation report, the wide CSV and the wide JSON of stored golden rows.

    All four become visible together, as one new version of ``target``, whose
    number is returned; an interrupted run leaves the version before it in place.
    """
    wide = reshape.pivot_golden_wide(golden, catalog)
    return stores.publish_files(spark, target, {
        "golden_csv": partial(sinks.write_golden_csv, golden),
        "report": partial(sinks.write_report, reports.validate_golden(golden, catalog)),
        "wide_csv": partial(sinks.write_wide_csv, wide),
        "wide_json": partial(sinks.write_wide_json, wide),
    })


def _cells(df: DataFrame, name: str, *cells: Column | str) -> DataFrame:
    texts = [F.coalesce((F.col(f"`{c}`") if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cells]
    return df.select(F.lit(name).alias("file"), F.array(*texts).alias("cells"))


def read_golden_set(spark: SparkSession, target: str, catalog: Catalog) -> DataFrame:
    """Every record of the newest complete set: ``file`` and ``cells``, its values as text in column order."""
    version = stores.latest_version(spark, target, "golden_csv")
    path = partial(stores.version_path, target, version)
    wide = ["company_id", *catalog.export_names]
    return reduce(DataFrame.unionAll, [
        _cells(files.read_written_csv(spark, path("golden_csv"), GOLDEN_CSV_COLUMNS), "golden_csv", *GOLDEN_CSV_COLUMNS),
        _cells(
            spark.read.schema(REPORT_SCHEMA).json(path("report")), "report", "entity_id", "is_valid", "error_count",
            F.array_join("error_fields", ","), "issue_count",
        ),
        _cells(files.read_written_csv(spark, path("wide_csv"), wide), "wide_csv", *wide),
        _cells(spark.read.schema(", ".join(f"`{c}` string" for c in wide)).json(path("wide_json")), "wide_json", *wide),
    ])


def write_golden_outputs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the golden outputs of a folder of tables as one set and return all records read back.

    The default target is a new folder under the session's checkpoint folder.
    """
    inp = Inputs(spark, folder)
    target = target or f"{checkpoint_dir(spark)}/golden-outputs-{uuid.uuid4().hex}"
    stage = f"{target.rstrip('/')}/_golden/{uuid.uuid4().hex}"
    inp.golden.write.parquet(stage)
    write_golden_set(spark, spark.read.parquet(stage), inp.catalog, target)
    return read_golden_set(spark, target, inp.catalog)


def output_checks(lines: DataFrame, catalog: Catalog) -> dict[str, tuple[int, int]]:
    """Rows seen and rows failing per check of a written long golden CSV."""
    ids = lines.agg(F.count("*").alias("seen"), F.count_if(ascii_int("id").isNull()).alias("failing")).first()
    covered = reshape.id_coverage(lines, catalog).filter("company_name IS NOT NULL")
    companies = covered.agg(F.count("*").alias("seen"), F.count_if(~F.col("passed")).alias("failing")).first()
    return {"numeric_ids": tuple(ids), "id_coverage": tuple(companies)}


def run_consolidation(spark: SparkSession, folder: str, target: str | None = None, max_rounds: int = 1) -> DataFrame:
    """Repair, consolidate, write the outputs as one set and check them; returns the report of the run.

    The catalog is linted first and a catalog with issues stops the job.  While
    golden rows keep relaxed issues, the written files aren't checked.  Files that
    fail a check are written once more, from picks by stored reconcile replies.  Publishing
    is left to the caller.  ``status`` is PASS, FAIL or SKIPPED.
    """
    inp = Inputs(spark, folder, check_catalog=True)
    target = (target or f"{checkpoint_dir(spark)}/consolidation-{uuid.uuid4().hex}").rstrip("/")
    names = inp.entities.select("entity_id", "company_name").dropDuplicates(["entity_id"])
    report: list[tuple[int, str, str, int | None]] = []
    for attempt in (1, 2):
        golden = gated_golden(
            inp.current_docs, inp.table("responses"), inp.entities, inp.catalog, f"{target}/_attempts/{uuid.uuid4().hex}",
            max_rounds, reconcile=attempt == 2,
        )
        version = write_golden_set(spark, golden.join(names, "entity_id"), inp.catalog, target)
        if attempt == 1:
            open_issues = golden.filter("NOT passed").agg(F.count_distinct("entity_id")).first()[0]
            report.append((1, "relaxed_issues", "FAIL" if open_issues else "PASS", open_issues))
            if open_issues:
                report += [(1, check, "SKIPPED", None) for check in ("numeric_ids", "id_coverage")]
                break
        lines = files.read_golden_csv(spark, stores.version_path(target, version, "golden_csv"))
        checks = output_checks(lines, inp.catalog)
        report += [(attempt, check, "PASS" if seen and not failing else "FAIL", failing) for check, (seen, failing) in checks.items()]
        if all(row[2] == "PASS" for row in report):
            break
    return spark.createDataFrame(report, "attempt int, check string, status string, failing long")
