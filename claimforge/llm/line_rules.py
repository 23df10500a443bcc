"""Line-first cleaning: judge each line on its own, drop the failures, then judge the document by what it lost.

Everything is built-in column functions.  The work stays inside each row, so a
document never leaves its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import WORD_RE, bind, free_name, without, words

SYMBOLS = "[#*$%&|<>]"

# A sentence mark that ends a word, closing quotes and brackets allowed after it.
SENTENCE_END = r"[.!?…。！？][\"'’”»)\]*#$%&]*(?:\s|$)"

# A word that carries a run of decoration, such as "sale!!" or "free***".  A run is tried once, from its start.
DECORATED_WORD = r"(?<![!#*$%&|<>=~^_+-])[!#*$%&|<>=~^_+-]{2,}+(?:\s|$)"

# Marks that menus and breadcrumbs put between their entries.
MENU_MARK = r"(?:^|\s)[|»›·•>](?=\s|$)"

# Phrases of licence notes, consent banners and page furniture.
BOILERPLATE = (
    r"(?i)\b(?:licen[sc]ed under|all rights reserved|copyright ©|© ?\d{4}|terms of (?:use|service)"
    r"|privacy policy|cookie (?:policy|settings)|accept (?:all )?cookies|enable javascript"
    r"|subscribe to our|sign up for our|share (?:this|on) (?:facebook|twitter)|lorem ipsum)"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are fractions of a line's words or of a text's word characters."""

    unpunctuated_words: int = 30  # a line this long needs a sentence mark somewhere
    decorated_share: float = 0.2
    menu_share: float = 0.2
    boilerplate_words: int = 40  # a longer line that mentions such a phrase is ordinary prose
    lost_share: float = 0.4
    min_words: int = 50
    repeat_percent: int = 50


def _repeated_words(word_list: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Equal windows are found by sorting them with their positions; texts without
    equal windows skip the sort.
    """
    def positions(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return bind(pairs, lambda s: F.transform(
            F.filter(s, lambda p, k: (p["w"] == F.get(s, k - 1)["w"]) | (p["w"] == F.get(s, k + 1)["w"])),
            lambda p: p["i"],
        ))

    def covered(windows: Column) -> Column:
        hits = F.flatten(F.transform(positions(windows), lambda i: F.array(i, i + 1, i + 2)))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.size(F.array_distinct(hits)))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(word_list) - 3),
        lambda i: F.concat_ws(" ", F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2)),
    )
    return F.when(F.size(word_list) < 3, 0).otherwise(bind(windows, covered))


def _line_fails(line: Column, rules: LineRules) -> Column:
    count = F.regexp_count(line, F.lit(WORD_RE))
    decorated = F.regexp_count(line, F.lit(DECORATED_WORD)) > count * rules.decorated_share
    unpunctuated = (count >= rules.unpunctuated_words) & ~line.rlike(SENTENCE_END)
    navigation = F.regexp_count(line, F.lit(MENU_MARK)) > count * rules.menu_share
    boilerplate = (count <= rules.boilerplate_words) & line.rlike(BOILERPLATE)
    return decorated | unpunctuated | navigation | boilerplate


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add counts, the cleaned text and a verdict to every document.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (longs), ``base_failed``, ``clean_text`` (the lines that
    passed), ``n_lines_removed``, ``lost_share`` and ``kept``.  A document is kept
    if it has enough words, is not mostly repeated word windows, and loses no more
    than ``rules.lost_share`` of its word characters with the failing lines.

    A null text counts as empty: zero counts, an empty clean text, not kept.
    Repeated rows are judged alike.  Input columns named like a new one are
    replaced; all others are returned unchanged.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text",
             "n_lines_removed", "lost_share", "kept")
    body, word_list, lines, removed = (free_name(docs, n) for n in ("body", "words", "lines", "removed_chars"))
    source = docs.withColumn(body, F.coalesce(F.col(f"`{text}`"), F.lit("")))

    def word_chars(c: Column) -> Column:
        return F.length(F.regexp_replace(c, r"[\x20\x09-\x0D]+", ""))

    def grade(line: Column) -> Column:
        filled = line.rlike(WORD_RE)
        return F.struct(line.alias("line"), filled.alias("filled"), (filled & _line_fails(line, rules)).alias("fails"))

    def line_report(graded: Column) -> Column:
        filled = F.transform(F.filter(graded, lambda x: x["filled"]), lambda x: x["line"])
        return F.struct(
            bind(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).alias("dup"),
            F.transform(F.filter(graded, lambda x: x["fails"]), lambda x: x["line"]).alias("failed"),
            F.transform(F.filter(graded, lambda x: ~x["fails"]), lambda x: x["line"]).alias("passed"),
        )

    counted = (
        without(source, *added)
        .withColumn(word_list, bind(words(F.col(body)), lambda w: F.struct(
            F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeats"))))
        .withColumn(lines, bind(F.transform(F.split(F.col(body), "\n", -1), grade), line_report))
        .withColumn(removed, word_chars(F.array_join(F.col(lines)["failed"], "\n")))
    )
    n_words, repeats = F.col(word_list)["n"], F.col(word_list)["repeats"]
    return (
        counted.withColumns({
            "n_words": n_words,
            "word_chars": word_chars(F.col(body)).cast("long"),
            "n_symbols": F.regexp_count(F.col(body), F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": F.col(lines)["dup"].cast("long"),
            "n_repeat_words": repeats,
            "base_failed": (n_words < rules.min_words) | (repeats * 100 > n_words * rules.repeat_percent),
            "clean_text": F.array_join(F.col(lines)["passed"], "\n"),
            "n_lines_removed": F.size(F.col(lines)["failed"]).cast("long"),
        })
        .withColumn("lost_share", F.col(removed) / F.greatest("word_chars", F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.lost_share))
        .drop(body, word_list, lines, removed)
    )
