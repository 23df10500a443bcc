"""Line-first cleaning against a plain Python count, and its verdicts."""

from __future__ import annotations

import re
import time
from collections import Counter

from claimforge.llm.line_rules import clean_lines
from tests.llm.rows import ODD_TEXTS, by_id, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_count(spark):
    texts = ODD_TEXTS + [prose(i, 40 + 30 * i) for i in range(6)] + [
        "same line\nother # line\nsame line\n same line\n\n\n", "one two three four one two three five " * 3, prose(1, 90) + "\n" + prose(1, 90),
    ]
    got = by_id(clean_lines(documents(spark, texts)))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_failing_lines_go_and_poor_documents_are_rejected(spark):
    good = prose(3, 120)
    texts = [
        good,
        f"Home | News | Sport | Weather | Contact\n{good}\nCopyright © 2024 Example. All rights reserved.",
        "\n".join(" | ".join(prose(i, 30).split()) for i in range(4)),
        " ".join(w + "***" for w in prose(5, 200).split()),
        good[:60],
    ]
    got = by_id(clean_lines(documents(spark, texts)))
    assert [got[i].kept for i in range(5)] == [True, True, False, False, False]
    assert got[1].clean_text == good and got[1].n_lines_removed == 2


def test_clashing_columns_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 60)]).selectExpr("*", "'old' AS N_Words", "'mine' AS _words")
    out = clean_lines(docs)
    assert out.first()["n_words"] == 60 and out.first()["_words"] == "mine"
    assert clean_lines(docs.limit(0)).count() == 0


def test_a_long_run_of_marks_is_read_once(spark):
    started = time.monotonic()
    row = clean_lines(documents(spark, ["-" * 1_000_000 + "a", "sale!! free*** a-b ok--", prose(1, 60)])).collect()
    assert time.monotonic() - started < 30 and [r.n_lines_removed for r in row] == [0, 1, 0]
