"""Provider replies: Markdown tables to claims, payload collection, requests and reconciliation.

Replies are parsed inside each row with array functions (split into lines,
keep table lines, read every line as one ``|``-separated CSV record), so a
reply becomes its claim array without any shuffle; only picking the latest
reply per request groups by the request key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.text import (
    PROVIDERS,
    ascii_int,
    normalize_provider,
    provider_label,
    strip,
    unfence,
)
from claimforge.operators.catalog import Catalog

# Header names of a claim table, compared stripped, lower case, single-spaced.
TABLE_HEADERS = ("id", "category", "a/c", "parameter", "research output / data", "source")
ROW_FIELDS = ("id", "category", "a_c", "parameter", "research_output", "source")

# One cell of a table line: a '"' right after a separator (or at line start)
# opens a quoted cell in which '|' is literal and '""' is a quote; an unclosed
# quote runs to the end of the line.  Other cells run to the next '|'.  The
# possessive repeats keep long quoted cells off the regex engine's stack.
_CELL_RE = r'(?<=^|\|)(?:"[^"]*+(?:""[^"]*+)*+(?:"[^|]*|\z)|[^|]*)'
_QUOTED_RE = r'^"([^"]*+(?:""[^"]*+)*+)"?([^|]*)$'


def _cells(line: Column) -> Column:
    """Cells of one table line (outer pipes removed), unquoted and stripped."""
    inner = F.regexp_replace(strip(line), r"^\|+|\|+$", "")
    raw = F.regexp_extract_all(inner, F.lit(_CELL_RE), 0)

    def unquote(c: Column) -> Column:
        quoted = F.concat(
            F.regexp_replace(F.regexp_extract(c, _QUOTED_RE, 1), '""', '"'), F.regexp_extract(c, _QUOTED_RE, 2)
        )
        return strip(F.when(c.startswith('"'), quoted).otherwise(c))

    return F.transform(raw, unquote)


EMPTY_ROWS = "array<struct<id:string,category:string,a_c:string,parameter:string,research_output:string,source:string>>"


def with_table_rows(df: DataFrame, text: str, out: str = "rows") -> DataFrame:
    """Add ``out``: the claim rows of the Markdown table in column ``text`` (payload ``rows`` shape).

    Table lines are the stripped lines starting with ``|``; the first is the
    header, matched by name; separator lines are skipped; a line with fewer
    cells than the header gives ``""`` for the missing fields.  Each step is
    its own projection so that per-reply values (the lines, the header
    positions) are computed once and zipped onto the lines, instead of being
    re-evaluated inside the per-line function.
    """
    lines = F.filter(F.transform(F.split(F.col(text), "\n"), lambda x: strip(x)), lambda x: x.startswith("|"))
    step = df.withColumn("_lines", F.coalesce(lines, F.array().cast("array<string>")))
    header = F.transform(
        _cells(F.get("_lines", 0)), lambda c: F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), " +", " ")
    )
    step = step.withColumn(
        "_pos", F.array(*[F.array_position(header, F.lit(h)).cast("int") for h in TABLE_HEADERS])
    ).withColumn(
        "_body",
        F.filter(
            F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1))),
            lambda x: ~F.regexp_replace(x, r"^\|+|\|+$", "").rlike(r"^[\s|:-]*$"),
        ),
    )
    step = step.withColumn("_reps", F.array_repeat(F.col("_pos"), F.size("_body")))
    zipped = F.arrays_zip(F.col("_body"), F.col("_reps"))
    step = step.withColumn(
        "_parsed", F.transform(zipped, lambda z: F.struct(_cells(z["_body"]).alias("cells"), z["_reps"].alias("pos")))
    )

    def row(y: Column) -> Column:
        cells, pos = y["cells"], y["pos"]
        return F.struct(
            *[
                F.when(pos[i] > 0, F.coalesce(F.get(cells, pos[i] - 1), F.lit(""))).otherwise(F.lit("")).alias(name)
                for i, name in enumerate(ROW_FIELDS)
            ]
        )

    rows = F.when(F.size("_lines") >= 2, F.transform("_parsed", row)).otherwise(F.array().cast(EMPTY_ROWS))
    return step.withColumn(out, rows).drop("_lines", "_pos", "_body", "_reps", "_parsed")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses with delivered copies removed (copies are equal in every column)."""
    return responses.dropDuplicates(["response_id"])


def parse_response_tables(responses: DataFrame) -> DataFrame:
    gen = distinct_responses(responses).filter((F.col("kind") == "generate") & F.col("response_text").isNotNull())
    parsed = with_table_rows(gen.select("response_id", "response_text"), "response_text", "_rows")
    return parsed.select("response_id", F.posexplode("_rows").alias("pos", "r")).select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        F.col("r.id").alias("id"),
        F.col("r.category").alias("category"),
        F.col("r.a_c").alias("a_c"),
        F.col("r.parameter").alias("parameter"),
        F.col("r.research_output").alias("value"),
        F.col("r.source").alias("source"),
    )


def latest_replies(responses: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """The latest reply (requested_at, then response_id) per request key, for one kind."""
    r = distinct_responses(responses).filter(F.col("kind") == kind).withColumn(
        "provider", normalize_provider("provider")
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("requested_at"), F.desc("response_id"))
    return r.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def collected_documents(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """One payload document per (entity, provider) from the latest generate reply.

    A failed request (error, or no text) gets one ``Not Found`` row per catalog
    field; otherwise the admitted rows are the parsed rows whose ID names a
    catalog field, with the source set to the provider's label.
    """
    replies = latest_replies(responses, "generate", ["entity_id", "provider"])
    failed = F.col("error").isNotNull() | F.col("response_text").isNull()
    label = provider_label(F.col("provider"))
    from claimforge.operators.catalog import _sql_string

    placeholders = F.expr(
        "array("
        + ", ".join(
            f"named_struct('id', '{f.field_id}', 'category', {_sql_string(f.category or '')}, "
            f"'a_c', {_sql_string(f.cardinality or '')}, 'parameter', {_sql_string(f.label or '')}, "
            "'research_output', 'Not Found', 'source', '')"
            for f in catalog.fields
        )
        + ")"
    )
    replies = with_table_rows(replies, "response_text", "_rows")
    parsed = F.filter("_rows", lambda r: catalog.known(ascii_int(r["id"])))
    rows = F.when(failed, placeholders).otherwise(parsed)
    return replies.select(
        F.col("response_id").alias("doc_id"),
        "entity_id",
        "company_name",
        "provider",
        F.coalesce(F.col("received_at"), F.col("requested_at")).alias("generated_at"),
        F.when(failed, F.coalesce(F.col("error"), F.lit("no reply text"))).alias("error"),
        F.concat(F.lit("runs/collect/"), F.col("entity_id").cast("string"), F.lit("__"), F.col("provider"), F.lit(".json")).alias("source_file"),
        F.transform(rows, lambda r: r.withField("source", label)).alias("rows"),
    ).withColumn("row_count", F.size("rows"))


def build_requests(
    entities: DataFrame, plan: DataFrame, claims: DataFrame, catalog: Catalog
) -> DataFrame:
    """Generate, repair and reconcile requests with stable keys and prompts of our own wording."""
    table = "\n".join(
        "\t".join(
            [
                str(f.field_id), f.label or "", f.cardinality or "", "" if f.min_size is None else str(f.min_size),
                "" if f.max_size is None else str(f.max_size), f.data_type or "", f.pattern or "", f.category or "",
            ]
        )
        for f in catalog.fields
    )
    header = "ID\tLabel\tCardinality\tMin\tMax\tType\tPattern\tCategory"
    name = strip("company_name")

    def key(kind: Column, entity: Column, provider: Column, field: Column) -> Column:
        return F.sha2(F.concat_ws("|", kind, entity.cast("string"), provider, F.coalesce(field.cast("string"), F.lit(""))), 256)

    gen = entities.select("entity_id", name.alias("company_name"), F.explode(F.array(*[F.lit(p) for p in PROVIDERS])).alias("provider"))
    gen = gen.select(
        F.lit("generate").alias("kind"), "entity_id", "provider", F.lit(None).cast("bigint").alias("field_id"), "company_name",
        F.concat(
            F.lit("Research the company "), F.col("company_name"),
            F.lit(". Answer with one Markdown table with the columns ID, Category, A/C, Parameter, "
                  "Research Output / Data and Source, one row per field below; write Not Found when unknown.\n"),
            F.lit(header + "\n" + table),
        ).alias("prompt"),
    )
    fields = catalog.to_df(entities.sparkSession).select("field_id", "label", "cardinality", "data_type", "pattern", "min_size", "max_size")
    rep = (
        plan.join(fields, "field_id")
        .join(entities.select("entity_id", name.alias("company_name")), "entity_id")
        .select(
            F.lit("repair").alias("kind"), "entity_id", "provider", "field_id", "company_name",
            F.concat(
                F.lit("For the company "), F.col("company_name"), F.lit(", give only the value of field "),
                F.col("field_id").cast("string"), F.lit(" ("), F.col("label"), F.lit("), cardinality "),
                F.coalesce("cardinality", F.lit("")), F.lit(", type "), F.coalesce("data_type", F.lit("")),
                F.lit(", bounds "), F.coalesce(F.col("min_size").cast("string"), F.lit("-")), F.lit(".."),
                F.coalesce(F.col("max_size").cast("string"), F.lit("-")), F.lit(", pattern "),
                F.coalesce("pattern", F.lit("none")), F.lit(". Problems found: "), F.col("issues"), F.lit("."),
            ).alias("prompt"),
        )
    )
    per_entity = claims.groupBy("entity_id").agg(
        F.to_json(
            F.array_sort(
                F.collect_list(
                    F.struct("source_rank", "provider", "row_pos", "raw_id", "category", "a_c", "parameter", "value", "source")
                )
            )
        ).alias("claims_json")
    )
    rec = per_entity.join(entities.select("entity_id", name.alias("company_name")), "entity_id").select(
        F.lit("reconcile").alias("kind"), "entity_id", F.lit("groq").alias("provider"),
        F.lit(None).cast("bigint").alias("field_id"), "company_name",
        F.concat(
            F.lit("Pick one best value per field for the company "), F.col("company_name"),
            F.lit(" from these candidate claims, never inventing values. Reply with JSON {\"rows\": [...]}.\n"),
            F.col("claims_json"),
        ).alias("prompt"),
    )
    out = gen.unionByName(rep).unionByName(rec)
    return out.select(
        key(F.col("kind"), F.col("entity_id"), F.col("provider"), F.col("field_id")).alias("request_key"),
        "kind", "entity_id", "provider", "field_id", "company_name", "prompt",
    )


def resume_pending(entities: DataFrame, responses: DataFrame) -> DataFrame:
    """Generate requests still lacking a successful stored reply, with attempts and the last error."""
    gen = distinct_responses(responses).filter(F.col("kind") == "generate").withColumn(
        "provider", normalize_provider("provider")
    )
    stats = gen.groupBy("entity_id", "provider").agg(
        F.count_if(F.col("error").isNull() & F.col("response_text").isNotNull()).alias("ok"),
        F.count_distinct("response_id").alias("attempts"),
        F.max_by("error", F.struct("requested_at", "response_id")).alias("last_error"),
    )
    requests = entities.select("entity_id", F.explode(F.array(*[F.lit(p) for p in PROVIDERS])).alias("provider"))
    j = requests.join(stats, ["entity_id", "provider"], "left")
    return j.filter(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "entity_id", "provider", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_error"
    )


def latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    r = distinct_responses(responses).select(
        normalize_provider("provider").alias("provider"),
        "kind",
        "error",
        ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1e6).alias("latency"),
    )
    return r.groupBy("provider", "kind").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        (F.count_if(F.col("error").isNotNull()) / F.count("*")).alias("error_rate"),
        F.percentile_approx("latency", 0.5, accuracy).alias("p50"),
        F.percentile_approx("latency", 0.9, accuracy).alias("p90"),
        F.percentile_approx("latency", 0.99, accuracy).alias("p99"),
        F.max("latency").alias("max_latency"),
    )


def render_tables(docs: DataFrame) -> DataFrame:
    """One six-column Markdown table per document, rows in document order."""
    def cell(c: Column) -> Column:
        return strip(F.regexp_replace(F.coalesce(c, F.lit("")), "[\r\n]", " "))

    header = "| ID | Category | A/C | Parameter | Research Output / Data | Source |\n| --- | --- | --- | --- | --- | --- |"
    lines = F.transform(
        F.coalesce("rows", F.array()),
        lambda r: F.concat(F.lit("| "), F.concat_ws(" | ", *[cell(r[f]) for f in ROW_FIELDS]), F.lit(" |")),
    )
    body = F.array_join(lines, "\n")
    return docs.select(
        "doc_id", "entity_id", "provider",
        F.when(F.size(lines) > 0, F.concat(F.lit(header + "\n"), body)).otherwise(F.lit(header)).alias("markdown"),
    )


RECONCILE_KEYS = {"category": "Category", "a_c": "A/C", "parameter": "Parameter", "value": "Research Output / Data", "source": "Source"}


def reconciled_rows(responses: DataFrame, entities: DataFrame, catalog: Catalog) -> DataFrame:
    """Usable reconcile replies covering every catalog field, as golden-shaped rows."""
    replies = latest_replies(responses.filter(F.col("error").isNull()), "reconcile", ["entity_id"])
    text = unfence(F.col("response_text"))
    parsed = replies.select(
        "entity_id",
        F.json_object_keys(text).isNotNull().alias("is_object"),
        F.from_json(text, "struct<rows: array<string>>").alias("j"),
    ).filter("is_object")
    items = parsed.select(
        "entity_id",
        F.posexplode(F.coalesce(F.col("j.rows"), F.array().cast("array<string>"))).alias("pos", "item"),
    ).select("entity_id", "pos", F.from_json("item", "map<string,string>").alias("m"))
    fid = ascii_int(F.element_at("m", "ID"))
    keyed = items.filter(F.col("m").isNotNull()).select(
        "entity_id", "pos", fid.alias("field_id"),
        *[F.element_at("m", k).alias(c) for c, k in RECONCILE_KEYS.items()],
    ).filter(catalog.known(F.col("field_id")))
    w = Window.partitionBy("entity_id", "field_id").orderBy("pos")
    firsts = keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "pos")
    covered = firsts.groupBy("entity_id").agg(F.count("*").alias("n")).filter(F.col("n") == len(catalog.fields))
    return firsts.join(covered.select("entity_id"), "entity_id", "left_semi").join(
        entities.select("entity_id"), "entity_id", "left_semi"
    )
