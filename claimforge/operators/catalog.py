"""The field catalog: parsing, linting and the driver-side field specification.

The catalog is configuration: one row per field (163 in the default catalog).
It is parsed with DataFrame expressions, linted, and then collected once (it has
as many rows as the wide table has columns), so that jobs can build literal expressions from it (one compiled
regex per distinct pattern, the field grid, the wide column list) and broadcast
it as a local relation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.text import casefold, is_blank, strip
from claimforge.sources.tables import read_table

# Characters that make an alternative a regex rather than a literal.
_REGEX_META = r"[\\^$.|?*+()\[\]{}]"

PARSED_COLUMNS = [
    "field_id", "label", "category", "cardinality", "required", "data_type",
    "min_size", "max_size", "pattern", "enum_values", "export_name",
]


def compiles(pattern: Column) -> Column:
    """Whether the pattern compiles in the JVM regex engine that will run it (null pattern: false).

    ``try_reflect`` calls ``java.util.regex.Pattern.compile`` and gives null
    instead of failing, so unbalanced groups or classes are caught without
    leaving the JVM.
    """
    wrapped = F.concat(F.lit("(?U)\\A(?:"), pattern, F.lit(")"))
    return F.coalesce(
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), wrapped).isNotNull(), F.lit(False)
    )


def _bound(c: Column) -> Column:
    s = F.lower(strip(c))
    unset = c.isNull() | s.isin("", "as needed", "na", "n/a")
    return F.when(~unset, s.try_cast("double").try_cast("int"))


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Normalise the raw catalog into one typed row per field.

    Adds ``row_order`` (file order) next to the parsed columns so that linting
    can report repeats in the order they were written.
    """
    a_c = strip(F.col("a_c"))
    cardinality = (
        F.when(F.lower(a_c) == "atomic", F.lit("Atomic"))
        .when(F.lower(a_c) == "composite", F.lit("Composite"))
        .when(
            is_blank("a_c"),
            F.when(F.lower(F.col("granularity")).contains("one to many"), F.lit("Composite")).otherwise(
                F.lit("Atomic")
            ),
        )
        .otherwise(a_c)
    )
    unticked = F.regexp_replace(strip(F.col("regex_pattern")), r"^`+|`+$", "")
    usable = unticked.isNotNull() & ~unticked.isin("", "[]", "N/A")
    inner = F.regexp_extract(unticked, r"^\^\(([^)]+)\)\$$", 1)
    alternatives = F.split(inner, r"\|")
    literal_enum = (inner != "") & F.forall(
        alternatives, lambda x: x.rlike(r"\p{L}") & ~x.rlike(_REGEX_META)
    )
    return (
        raw.withColumn("row_order", F.monotonically_increasing_id())
        .withColumn("_pattern", F.when(usable, unticked))
        .withColumn("_pattern", F.when(compiles(F.col("_pattern")), F.col("_pattern")))
        .select(
            F.col("sr_no").cast("bigint").alias("field_id"),
            strip(F.col("parameter")).alias("label"),
            strip(F.col("category")).alias("category"),
            cardinality.alias("cardinality"),
            F.coalesce(F.lower(F.col("nullability")).contains("not null"), F.lit(False)).alias("required"),
            strip(F.col("data_type")).alias("data_type"),
            _bound(F.col("minimum_element")).alias("min_size"),
            _bound(F.col("maximum_element")).alias("max_size"),
            F.col("_pattern").alias("pattern"),
            F.when(
                F.col("_pattern").isNotNull() & literal_enum,
                F.transform(alternatives, lambda x: strip(x)),
            ).alias("enum_values"),
            F.col("export_name"),
            F.col("row_order"),
        )
    )


def lint_catalog(parsed: DataFrame) -> DataFrame:
    """One row per catalog problem; any row means a run must stop before reading claims."""
    first_failure = (
        F.when(F.col("field_id").isNull() | (F.col("field_id") <= 0), F.lit("id_not_positive"))
        .when(is_blank("label"), F.lit("name_blank"))
        .when(~F.coalesce(F.col("cardinality").isin("Atomic", "Composite"), F.lit(False)), F.lit("bad_cardinality"))
        .when(F.col("min_size") > F.col("max_size"), F.lit("min_above_max"))
    )
    by_id = Window.partitionBy("field_id").orderBy("field_id", "row_order")
    by_name = Window.partitionBy(casefold("label")).orderBy("field_id", "row_order")
    flagged = parsed.select(
        "field_id",
        first_failure.alias("row_issue"),
        (F.row_number().over(by_id) > 1).alias("dup_id"),
        (F.row_number().over(by_name) > 1).alias("dup_name"),
    )
    codes = F.filter(
        F.array(
            F.col("row_issue"),
            F.when(F.col("dup_id"), F.lit("duplicate_id")),
            F.when(F.col("dup_name"), F.lit("duplicate_name")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select("field_id", F.explode(codes).alias("code"))


_SQL_TYPES = {
    "field_id": "bigint", "required": "boolean", "min_size": "int", "max_size": "int", "enum_values": "array<string>",
}


def _sql_string(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_value(value, attr: str) -> str:
    kind = _SQL_TYPES.get(attr, "string")
    if value is None:
        return f"CAST(NULL AS {kind})"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"CAST({value} AS {kind})"
    if isinstance(value, tuple):
        return "array(" + ", ".join(_sql_string(v) for v in value) + ")"
    return _sql_string(str(value))


class CatalogError(ValueError):
    """The catalog failed linting; the run must stop."""


@dataclass(frozen=True)
class Field:
    field_id: int
    label: str
    category: str
    cardinality: str
    required: bool
    data_type: str
    min_size: int | None
    max_size: int | None
    pattern: str | None
    enum_values: tuple[str, ...] | None
    export_name: str


class Catalog:
    """Driver-side view of a linted catalog, used to build literal expressions."""

    def __init__(self, fields: list[Field]):
        self.fields = sorted(fields, key=lambda f: f.field_id)
        self.by_id = {f.field_id: f for f in self.fields}

    @classmethod
    def from_parsed(cls, parsed: DataFrame, check: bool = True) -> "Catalog":
        if check and not lint_catalog(parsed).isEmpty():
            raise CatalogError("the field catalog has lint issues; run lint_catalog for the list")
        rows = parsed.select(*PARSED_COLUMNS).collect()
        fields = [
            Field(
                field_id=r.field_id, label=r.label, category=r.category, cardinality=r.cardinality,
                required=bool(r.required), data_type=r.data_type or "", min_size=r.min_size,
                max_size=r.max_size, pattern=r.pattern,
                enum_values=tuple(r.enum_values) if r.enum_values is not None else None,
                export_name=r.export_name,
            )
            for r in rows
        ]
        return cls(fields)

    # -- literal views -------------------------------------------------------------------------
    #
    # Literal expressions are written as SQL text and parsed by the JVM in one
    # call, instead of being assembled from thousands of small column objects.

    @property
    def ids(self) -> list[int]:
        return [f.field_id for f in self.fields]

    @property
    def export_names(self) -> list[str]:
        return [f.export_name for f in self.fields]

    def ids_literal(self) -> Column:
        return F.expr("array(" + ", ".join(f"{i}L" for i in self.ids) + ")")

    def _struct_sql(self, f: Field, attrs: tuple[str, ...]) -> str:
        return "named_struct(" + ", ".join(f"'{a}', {_sql_value(getattr(f, a), a)}" for a in attrs) + ")"

    def grid(self) -> Column:
        """Array of (field_id, category, cardinality, label, required) structs, one per field."""
        attrs = ("field_id", "category", "cardinality", "label", "required")
        return F.expr("array(" + ", ".join(self._struct_sql(f, attrs) for f in self.fields) + ")")

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The parsed catalog as an inline literal relation, evaluated in the JVM and broadcast."""
        attrs = tuple(PARSED_COLUMNS)
        rows = ", ".join(self._struct_sql(f, attrs) for f in self.fields)
        return F.broadcast(spark.range(1).selectExpr(f"inline(array({rows}))"))

    def lookup(self, attr: str, column: str = "field_id") -> Column:
        """A field attribute for each row, as ``CASE WHEN <column> IN (...)`` per distinct value.

        Per-claim lookups need neither a join nor a per-row map scan; unknown
        IDs give null.
        """
        groups: dict[object, list[int]] = {}
        for f in self.fields:
            groups.setdefault(getattr(f, attr), []).append(f.field_id)
        branches = [
            f"WHEN `{column}` IN ({', '.join(f'{i}L' for i in ids)}) THEN {_sql_value(value, attr)}"
            for value, ids in groups.items()
            if value is not None
        ]
        kind = _SQL_TYPES.get(attr, "string")
        if not branches:
            return F.expr(f"CAST(NULL AS {kind})")
        return F.expr(f"CAST(CASE {' '.join(branches)} END AS {kind})")

    def known(self, field_id: Column) -> Column:
        """Whether the ID names a catalog field (a hashed literal set, no join)."""
        return F.coalesce(field_id.isin(*self.ids), F.lit(False))

    def pattern_match(self, field_id: Column, text: Column) -> Column:
        """Whether ``text`` matches its field's pattern at the start; null when no pattern.

        One branch per distinct pattern, so each regex is a literal compiled once.
        """
        groups: dict[str, list[int]] = {}
        for f in self.fields:
            if f.pattern is not None:
                groups.setdefault(f.pattern, []).append(f.field_id)
        expr = None
        for pattern, ids in groups.items():
            test = text.rlike(f"(?U)\\A(?:{pattern})")
            cond = field_id.isin(*ids)
            expr = F.when(cond, test) if expr is None else expr.when(cond, test)
        return expr if expr is not None else F.lit(None).cast("boolean")


_LOADED: dict[tuple, Catalog] = {}


def load_catalog(spark: SparkSession, folder: str, check: bool = True, refresh: bool = False) -> Catalog:
    """Parse (and lint, when ``check``) the folder's catalog and collect it once.

    The result is remembered with the files' names, sizes and times of change, so the jobs of one process
    that share a folder parse and lint it once; ``refresh`` forces a new read.
    """
    raw = read_table(spark, folder, "field_catalog")
    files = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    key = (folder, tuple(sorted(map(tuple, files.collect()))), check)
    if refresh or key not in _LOADED:
        _LOADED[key] = Catalog.from_parsed(parse_catalog(raw), check=check)
    return _LOADED[key]
