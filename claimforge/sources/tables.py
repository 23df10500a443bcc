"""Readers for the stored tables, each with a declared schema.

Tables live as ``<folder>/<name>.parquet``.  Declaring the schema keeps reads
independent of footer inference and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOOTERS_AT_ONCE = 16

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLAIM_ROW = _schema(
    ("id", _S), ("category", _S), ("a_c", _S), ("parameter", _S), ("research_output", _S), ("source", _S)
)

VALIDATION = _schema(("phase", _S), ("issue_count", _I), ("issues", T.ArrayType(_S)))

SCHEMAS: dict[str, T.StructType] = {
    "field_catalog": _schema(
        ("sr_no", _L), ("parameter", _S), ("category", _S), ("a_c", _S), ("granularity", _S),
        ("minimum_element", _S), ("maximum_element", _S), ("data_type", _S), ("regex_pattern", _S),
        ("nullability", _S), ("description", _S), ("content_type", _S), ("export_name", _S),
        ("criticality", _S),
    ),
    "entities": _schema(
        ("entity_id", _L), ("company_name", _S), ("country", _S), ("submitted_at", _TS), ("batch", _S)
    ),
    "payloads": _schema(
        ("doc_id", _L), ("entity_id", _L), ("company_name", _S), ("provider", _S), ("generated_at", _TS),
        ("row_count", _I), ("error", _S), ("source_file", _S), ("rows", T.ArrayType(CLAIM_ROW)),
        ("validation", VALIDATION),
    ),
    "responses": _schema(
        ("response_id", _L), ("request_key", _S), ("entity_id", _L), ("company_name", _S), ("provider", _S),
        ("kind", _S), ("field_id", _I), ("attempt", _I), ("model", _S), ("requested_at", _TS),
        ("received_at", _TS), ("response_text", _S), ("error", _S),
    ),
    "golden_exports": _schema(
        ("line_no", _L), ("company_name", _S), ("id", _S), ("category", _S), ("a_c", _S), ("parameter", _S),
        ("research_output", _S), ("source", _S),
    ),
    "payload_store": _schema(
        ("id", _L), ("company_name", _S), ("provider", _S), ("generated_at", _TS), ("row_count", _I),
        ("source_file", _S), ("payload", _S), ("validation", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "record_store": _schema(
        ("company_id", _L), ("source_company_name", _S), ("generated_at", _TS), ("ready_record", _S),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "url_fetches": _schema(
        ("fetch_id", _L), ("url", _S), ("fetched_at", _TS), ("status_code", _I), ("final_url", _S),
        ("content_type", _S), ("body_head", _S), ("error", _S), ("elapsed_ms", _I),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; known tables use their declared schema.

    ``profiles`` is wide and catalog-driven (company_id plus one text column per
    export name), so its schema is taken from the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stored_columns(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Columns that every part file of a stored table has, whatever schema is declared for it.

    Only footers are read, several at a time.
    """
    files = spark.read.parquet(table_path(folder, name)).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return set.intersection(*pool.map(lambda f: set(spark.read.parquet(f).columns), files)) if files else set()
