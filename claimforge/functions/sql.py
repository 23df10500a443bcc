"""SQL-text forms of the shared column expressions.

Rules over dozens of columns are written as SQL text and handed to the JVM in
one ``selectExpr`` call: the plan is the same as with the column API, but it is
built with one round trip instead of thousands.
"""

from __future__ import annotations

from claimforge.functions.text import NUMBER_RE, WHITESPACE_CHARS, YEAR_RE


def q(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


WS = q(WHITESPACE_CHARS)


def strip(x: str) -> str:
    return f"btrim({x}, {WS})"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def empty_cell(x: str) -> str:
    return f"({x} IS NULL OR upper({strip(x)}) IN ('', 'NULL', 'NONE', 'NAN'))"


def numbers(x: str) -> str:
    return f"transform(regexp_extract_all({x}, {q(NUMBER_RE)}, 0), lv_n -> try_cast(replace(lv_n, ',', '') AS DOUBLE))"


def first_number(x: str) -> str:
    return f"get({numbers(x)}, 0)"


def years(x: str) -> str:
    return (
        f"filter(transform(regexp_extract_all({x}, {q(YEAR_RE)}, 0), lv_y -> CAST(lv_y AS INT)), "
        "lv_y -> lv_y BETWEEN 1800 AND 2199)"
    )


def full(x: str, pattern: str, unicode: bool = False) -> str:
    flags = "(?U)" if unicode else ""
    return f"coalesce({x} RLIKE {q(flags + '\\A(?:' + pattern + ')\\z')}, false)"


def items(x: str, sep: str, var: str = "lv_i") -> str:
    """Non-blank parts of ``x`` split on ``sep``, each stripped."""
    return f"filter(transform(split({x}, {q(sep)}), {var} -> {strip(var)}), {var} -> {var} <> '')"


def pass_fail(cond: str) -> str:
    return f"CASE WHEN coalesce({cond}, false) THEN 'PASS' ELSE 'FAIL' END"


def skip_blank(raw: str, status: str) -> str:
    return f"CASE WHEN {blank(raw)} THEN 'SKIPPED' ELSE {status} END"


def grade(branches: list[tuple[str, str]], default: str) -> str:
    whens = " ".join(f"WHEN coalesce({cond}, false) THEN {q(status)}" for cond, status in branches)
    return f"CASE {whens} ELSE {q(default)} END"


def verdict(column: str, rule: str, status: str, value: str) -> str:
    return f"named_struct('column_name', {q(column)}, 'rule', {q(rule)}, 'status', {status}, 'value', {value})"
