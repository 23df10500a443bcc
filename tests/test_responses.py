from __future__ import annotations

from pyspark.sql import functions as F

from claimforge.operators import claims as claim_ops
from claimforge.operators import responses as R

from .builders import payloads, row


def parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r.i: [tuple(x) for x in r.rows] for r in R.with_table_rows(df, "t").collect()}


def test_headers_in_any_order_short_rows_and_quotes(spark):
    # made-up model replies
    text = (
        "Here is the table:\n```\n"
        "| Source | ID | a/c | Parameter | Research  Output / Data | Category | Extra |\n"
        "|:---|---:|---|---|---|---|---|\n"
        "| web | 1 | Atomic | Name | Acme | Basics | ignored |\n"
        "| web | 2 | Atomic\n"
        '|"a|b"|3|Atomic|P|"say ""hi"""|C|\n'
        "```"
    )
    got = parse(spark, [text, "not a table", "| one line |", None])
    assert got[0] == [
        ("1", "Basics", "Atomic", "Name", "Acme", "web"),
        ("2", "", "Atomic", "", "", "web"),
        ("3", "C", "Atomic", "P", 'say "hi"', "a|b"),
    ]
    assert got[1] == [] and got[2] == [] and got[3] == []


def test_render_then_parse_round_trips_pipe_free_claims(spark):
    rows = [row(1, " Acme\nCorp "), row(2, "x;y", a_c="Composite"), row("abc", "", source="")]
    docs = claim_ops.current_documents(payloads(spark, [(1, 1, "groq", 0, rows, None)]))
    rendered = R.render_tables(docs)
    back = R.with_table_rows(rendered, "markdown").select(F.explode("rows").alias("r")).select("r.*").collect()
    expected = [(r[0].strip(), r[1].strip(), r[2].strip(), r[3].strip(), r[4].replace("\n", " ").strip(), r[5].strip()) for r in rows]
    assert [tuple(x) for x in back] == expected
