"""Shared column expressions for text cleaning, missing tokens and number parsing.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (str.isspace): tab, line feed,
# vertical tab, form feed, carriage return, the separators 0x1c-0x1f, space,
# next line, no-break space, ogham space mark, U+2000-U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens the pipeline treats as "no value", compared stripped and lower case.
MISSING_TOKENS = ("", "not found", "n/a", "na", "unknown", "null", "none", "-")

# Tokens the wide-table audits treat as empty, compared stripped and upper case.
EMPTY_CELL_TOKENS = ("", "NULL", "NONE", "NAN")

# A signed number with optional thousands commas and fraction.
NUMBER_RE = r"[-+]?\d[\d,]*(\.\d+)?"

# Four-digit runs that do not touch another digit.
YEAR_RE = r"(?<!\d)\d{4}(?!\d)"

PROVIDERS = ("groq", "baseten", "gemini")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer Unicode white space, like Python's ``str.strip()``.

    ``btrim`` with an explicit character set only walks the trimmed ends, unlike
    a regex, which would probe every position of long texts.
    """
    return F.btrim(col(c), F.lit(WHITESPACE_CHARS))


def casefold(c: Column | str) -> Column:
    """Text for comparison without regard to case: upper case, in which ``ß`` equals ``ss``."""
    return F.upper(col(c))


def is_blank(c: Column | str) -> Column:
    """True when null or empty after :func:`strip`."""
    c = col(c)
    return c.isNull() | (strip(c) == "")


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when null or, stripped and lower case, one of ``tokens``."""
    c = col(c)
    return c.isNull() | F.lower(strip(c)).isin(*tokens)


def is_empty_cell(c: Column | str) -> Column:
    """The audits' notion of empty: null, or stripped upper case in EMPTY_CELL_TOKENS."""
    c = col(c)
    return c.isNull() | F.upper(strip(c)).isin(*EMPTY_CELL_TOKENS)


def ascii_int(c: Column | str) -> Column:
    """Integer of the stripped text when it is ASCII digits only, else null."""
    s = strip(col(c))
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def normalize_provider(c: Column | str) -> Column:
    return F.lower(strip(col(c)))


def source_rank(provider: Column | str) -> Column:
    """Fixed provider precedence used to order claims: groq, baseten, gemini, others."""
    p = col(provider)
    return (
        F.when(p == "groq", F.lit(1))
        .when(p == "baseten", F.lit(2))
        .when(p == "gemini", F.lit(3))
        .otherwise(F.lit(4))
    )


def provider_label(provider: Column | str) -> Column:
    """Source label written on admitted claims: ``<provider>_api`` for known providers."""
    p = col(provider)
    return F.when(p.isin(*PROVIDERS), F.concat(p, F.lit("_api"))).otherwise(p)


def unfence(c: Column | str) -> Column:
    """Strip, remove one surrounding Markdown code fence (with language tag), strip again.

    On a line of its own, anything behind the opening marks is a tag; in a fence
    written on one line, only ``text`` and ``json`` are.
    """
    s = strip(col(c))
    inner = F.regexp_extract(s, r"(?s)^```[^\n]*\n(.*?)\n?```$", 1)
    fenced = s.rlike(r"(?s)^```[^\n]*\n.*```$")
    short = F.regexp_extract(s, r"^```(?:(?:text|json)(?=[\s{\[]))?([^\n]*?)```$", 1)
    return strip(F.when(fenced, inner).when(s.rlike(r"^```[^\n]*```$"), short).otherwise(s))


def semicolon_parts(c: Column | str) -> Column:
    """Non-blank ``;`` parts of a value, each stripped."""
    parts = F.transform(F.split(col(c), ";"), lambda x: strip(x))
    return F.filter(parts, lambda x: x != "")


def numbers(c: Column | str) -> Column:
    """All signed numbers in the text, commas removed, as doubles, in order."""
    found = F.regexp_extract_all(col(c), F.lit(NUMBER_RE), 0)
    return F.transform(found, lambda x: F.regexp_replace(x, ",", "").try_cast("double"))


def first_number(c: Column | str) -> Column:
    return F.get(numbers(c), 0)


def years(c: Column | str, low: int = 1800, high: int = 2199) -> Column:
    """Four-digit year mentions between ``low`` and ``high``, in order."""
    found = F.regexp_extract_all(col(c), F.lit(YEAR_RE), 0)
    as_int = F.transform(found, lambda x: x.cast("int"))
    return F.filter(as_int, lambda y: (y >= low) & (y <= high))


def collapse_spaces(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"(?U)\s+", " ")
