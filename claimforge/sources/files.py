"""Readers of exchanged files: catalog files, entity lists, payload documents and golden CSV exports.

Each reader returns the same shape as the stored table of that name, so every
job runs unchanged on files or on tables.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.frames import consecutive_numbers
from claimforge.functions.names import name_key
from claimforge.functions.text import strip
from claimforge.sources.sinks import CSV_OPTIONS
from claimforge.sources.tables import CLAIM_ROW, SCHEMAS, VALIDATION

# Accepted header names of each catalog column, compared trimmed and lower case; the first non-empty wins.
CATALOG_ALIASES = {
    "sr_no": ("sr_no", "id"),
    "parameter": ("parameter", "column_name"),
    "category": ("category",),
    "a_c": ("a/c", "ac", "a_c"),
    "granularity": ("granularity",),
    "minimum_element": ("minimum_element", "composite elements - minimum", "min"),
    "maximum_element": ("maximum_element", "composite elements - maximum", "max"),
    "data_type": ("data_type",),
    "regex_pattern": ("regex_pattern",),
    "nullability": ("nullability",),
    "description": ("description",),
    "content_type": ("content_type", "content type to generate"),
    "export_name": ("export_name", "column_name"),
    "criticality": ("criticality",),
}

DELIMITERS = (",", "\t", ";", "|")


def _first_present(df: DataFrame, names: tuple[str, ...]) -> Column:
    lowered = {c.strip().lower().lstrip("﻿"): c for c in df.columns}
    cols = [F.nullif(F.trim(F.col(f"`{lowered[n]}`").cast("string")), F.lit("")) for n in names if n in lowered]
    return F.coalesce(*cols) if cols else F.lit(None).cast("string")


def _normalise_catalog(df: DataFrame) -> DataFrame:
    mapped = df.select(*[_first_present(df, aliases).alias(target) for target, aliases in CATALOG_ALIASES.items()])
    out = mapped.filter(F.col("sr_no").isNotNull()).withColumn(
        "sr_no", F.col("sr_no").try_cast("double").try_cast("bigint")
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["field_catalog"]])


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A catalog from JSON (a list, or a list under ``parameters``) or delimited text.

    The delimiter (comma, tab, semicolon or pipe) is the one most frequent in
    the header line; a byte-order mark is ignored; rows with a blank ID are
    skipped.  Only the first line is read on the driver to choose the delimiter.
    """
    if path.lower().endswith(".json"):
        raw = spark.read.option("multiLine", True).json(path)
        if "parameters" in raw.columns:
            raw = raw.select(F.explode("parameters").alias("p")).select("p.*")
        return _normalise_catalog(raw)
    header = spark.read.text(path).limit(1).collect()
    line = header[0].value if header else ""
    delimiter = max(DELIMITERS, key=line.count) if line else ","
    raw = (
        spark.read.option("header", True).option("sep", delimiter).option("multiLine", True)
        .option("escape", '"').option("encoding", "UTF-8").csv(path)
    )
    return _normalise_catalog(raw)


def read_entities_file(spark: SparkSession, path: str) -> DataFrame:
    """Entities from a JSON list of ``{"company_name": ...}`` objects, or the same list under ``companies``.

    Without an ``entity_id`` in the file, ids are assigned in file order.  Text that
    isn't JSON and any other shape are errors.
    """
    raw = spark.read.option("multiLine", True).option("mode", "FAILFAST").json(path)
    if raw.columns == ["companies"] and raw.schema[0].dataType.simpleString().startswith("array<struct<"):
        raw = raw.select(F.explode("companies").alias("c")).select("c.*")
    if "company_name" not in raw.columns:
        raise ValueError("an entity file must hold a list of objects with company_name")
    position = F.monotonically_increasing_id() + 1
    return raw.select(
        (F.col("entity_id").cast("bigint") if "entity_id" in raw.columns else position).alias("entity_id"),
        F.col("company_name").cast("string"),
        F.lit(None).cast("string").alias("country"),
        F.current_timestamp().alias("submitted_at"),
        F.lit(path).alias("batch"),
    )


PAYLOAD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("row_count", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType([T.StructField(h, T.StringType()) for h in
                              ("ID", "Category", "A/C", "Parameter", "Research Output / Data", "Source")])
            ),
        ),
        T.StructField("validation", VALIDATION),
    ]
)


# Spark reads about 32 small files per task, whose start then takes as long as the reading; so many of
# these tasks become one, while every core still has several.
READS_PER_TASK, TASKS_PER_CORE = 8, 3


def in_fewer_tasks(files: DataFrame) -> DataFrame:
    """The rows of many small files, read by fewer tasks; the number of tasks still grows with the files."""
    fewer = files.rdd.getNumPartitions() // READS_PER_TASK
    return files.coalesce(max(fewer, TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism))


def read_payload_files(spark: SparkSession, folder: str, entities: DataFrame | None = None) -> DataFrame:
    """Payload documents from one folder of JSON files (not recursive), in the payloads table shape.

    Files are read with a declared schema, and one that isn't valid JSON stops the
    read; ``source_file`` is each document's file path.  With ``entities``, a document
    gets the id of the one entity whose name has the same key; without them, or if
    none or several entities share the name, it gets none.
    """
    docs = in_fewer_tasks(
        spark.read.schema(PAYLOAD_FILE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", False).json(folder)
        .select("*", F.col("_metadata.file_path").alias("source_file"))
    )
    rows = F.transform(
        F.coalesce("rows", F.array()),
        lambda r: F.struct(*[r[h].alias(f) for h, f in zip(
            ("ID", "Category", "A/C", "Parameter", "Research Output / Data", "Source"),
            ("id", "category", "a_c", "parameter", "research_output", "source"),
        )]),
    ).cast(T.ArrayType(CLAIM_ROW))
    out = docs.select(
        F.coalesce("doc_id", F.xxhash64("source_file", "generated_at")).alias("doc_id"),
        "company_name", "provider",
        F.to_timestamp("generated_at").alias("generated_at"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "error", "source_file", rows.alias("rows"), "validation",
    )
    if entities is None:
        out = out.withColumn("entity_id", F.lit(None).cast("bigint"))
    else:
        names = (
            entities.select(name_key("company_name").alias("_key"), "entity_id").groupBy("_key")
            .agg(F.min("entity_id").alias("entity_id"), F.max("entity_id").alias("_last"))
            .filter("entity_id = _last").drop("_last")
        )
        out = out.withColumn("_key", name_key("company_name")).join(names, "_key", "left").drop("_key")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["payloads"]])


def read_golden_csv(spark: SparkSession, path: str) -> DataFrame:
    """A long golden CSV (company name plus the six claim columns) in the golden_exports shape.

    Quoted cells may span lines; a byte-order mark is ignored; ``line_no`` numbers
    the records of all files by file name and position in the file.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    cols = {c.strip().lower().lstrip("﻿"): c for c in raw.columns}

    def pick(*names: str) -> Column:
        for n in names:
            if n in cols:
                return F.coalesce(F.col(f"`{cols[n]}`"), F.lit(""))
        return F.lit("")

    # A file with quoted line breaks is read by one task, in order.
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    lines = raw.select(
        place.alias("_place"),
        pick("company_name").alias("company_name"),
        pick("id").alias("id"),
        pick("category").alias("category"),
        pick("a/c", "a_c").alias("a_c"),
        pick("parameter").alias("parameter"),
        pick("research output / data", "research_output").alias("research_output"),
        pick("source").alias("source"),
    )
    return consecutive_numbers(lines, "_place", "line_no").select("line_no", *[c for c in lines.columns if c != "_place"])


def read_written_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV written by ``sinks``, with every cell's text as it was, line breaks and white space included."""
    cells = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).options(**CSV_OPTIONS)
    return cells.option("multiLine", True).csv(path).fillna("")


# Characters of windows-1252 for the bytes 0x80-0x9F, in byte order; the five
# bytes that windows-1252 leaves undefined (0x81, 0x8D, 0x8F, 0x90, 0x9D) keep
# their Latin-1 control characters.
CP1252_HIGH = "€\x81‚ƒ„…†‡ˆ‰Š‹Œ\x8dŽ\x8f\x90‘’“”•–—˜™š›œ\x9džŸ"
LATIN1_HIGH = "".join(chr(c) for c in range(0x80, 0xA0))


# Bytes that windows-1252 leaves undefined.
UNDEFINED_IN_CP1252 = "[\x81\x8d\x8f\x90\x9d]"


def file_kinds(spark: SparkSession, path: str) -> dict[tuple[str, int], list[str]]:
    """CSV files below a folder by encoding and number of columns in the header, which is one line.

    The encoding is UTF-8, else windows-1252, else ISO-8859-1 if a byte is undefined there.
    Lines are tested one by one on the executors; the driver gets a row per file.
    """
    latin1 = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path).select(
        F.col("_metadata.file_path").alias("file"), latin1.alias("line"), F.is_valid_utf8("value").alias("utf8"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    kind = (
        F.when(F.bool_and("utf8"), "UTF-8").when(F.bool_or(F.col("line").rlike(UNDEFINED_IN_CP1252)), "ISO-8859-1")
        .otherwise("windows-1252")
    )
    found: dict[tuple[str, int], list[str]] = {}
    for row in lines.groupBy("file").agg(kind.alias("encoding"), F.min_by("line", "place").alias("header")).collect():
        width = len(next(csv.reader([row.header]), []))
        found.setdefault((row.encoding, width), []).append(row.file)
    return found


def import_wide_csv(
    spark: SparkSession, path: str, export_names: list[str], start_id: int = 1, partitions: int | None = None
) -> DataFrame:
    """Map foreign wide CSV files below a folder onto the export columns by position.

    Every file has its own encoding (see ``file_kinds``), header and width.  Cells
    are stripped, absent columns are ``""``, surplus ones dropped, and records
    get consecutive ``company_id`` values from ``start_id`` by file name and
    position in the file.
    """
    frames = []
    for (encoding, width), names in file_kinds(spark, path).items():
        present = export_names[:width]
        raw = (
            spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in present]))
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8" if encoding == "UTF-8" else "ISO-8859-1").csv(names)
        )
        cells = {n: F.col(f"`{n}`") if n in present else F.lit("") for n in export_names}
        if encoding == "windows-1252":
            cells = {n: F.translate(c, LATIN1_HIGH, CP1252_HIGH) for n, c in cells.items()}
        place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
        frames.append(raw.select(place.alias("_place"), *[F.coalesce(strip(c), F.lit("")).alias(n) for n, c in cells.items()]))
    if not frames:
        raise ValueError(f"no CSV files under {path}")
    numbered = consecutive_numbers(reduce(DataFrame.unionAll, frames), "_place", "seq", partitions)
    return numbered.select((F.col("seq") + start_id - 1).alias("company_id"), *export_names)
