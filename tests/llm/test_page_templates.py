"""Main text of pages, with and without a template to deduce."""

from __future__ import annotations

import random
import time
from collections import Counter

from claimforge.llm.page_templates import extract_main_text, parse_blocks

SHELL = (
    "<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style><script>if (a<b) x='</p>';</script></head><body>"
    "<header>Site</header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies</div>{1}"
    "<aside>Other stories</aside><form><button>Go</button></form><footer>&copy; Site</footer></body></html>"
)


def texts(spark, pages):
    rows = [(i, u, h) for i, (u, h) in enumerate(pages)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert all(r.n_chars == len(r.text) for r in out)
    return [r.text for r in out]


def test_only_the_article_remains(spark):
    body = (
        "<article><h1>Title {0} &amp; more</h1><p>First\n  <b>bold</b>text<br>next&nbsp;line<p>Second &lt;{0}&gt;"
        "<div class=\"comments\"><p>Nice!</p></div><p>Third</article>"
    )
    pages = [("http://a.example/%d" % i, SHELL.format(i, body.format(i))) for i in range(5)]
    wanted = [f"Title {i} & more\nFirst boldtext next line\nSecond <{i}>\nThird" for i in range(5)]
    assert texts(spark, pages) == wanted


def test_fixed_texts_are_deduced_where_elements_say_nothing(spark):
    plain = "<html><body><div>Menu of all pages</div><div>Story {0}</div><div>Read more here</div></body></html>"
    pages = [("http://b.example/%d" % i, plain.format(i)) for i in range(6)]
    assert texts(spark, pages) == [f"Story {i}" for i in range(6)]


def test_copies_of_one_page_keep_their_text(spark):
    page = "<html><body><article><p>Same text</p></article><p>x</p></body></html>"
    assert texts(spark, [("http://c.example/", page)] * 5) == ["Same text"] * 5


def test_odd_pages(spark):
    pages = [
        (None, None), ("http://d.example/", ""), ("bad url", "no markup & at all"), ("http://d.example/", "<p>cut <a href=\"x"),
        ("http://d.example/", "<article><p>open <b>bold <i>deep"), ("http://d.example/", "<div>" * 3000 + "deep"),
        ("http://d.example/", "<script>never closed <p>text"), ("http://d.example/", "a <!-- <p>b</p> --> c"),
    ]
    assert texts(spark, pages) == ["", "", "no markup & at all", "cut", "open bold deep", "deep", "", "a c"]


def test_unmatched_quotes_do_not_swallow_the_page():
    assert [b.text for b in parse_blocks("<p title=\"x>one</p><p>two's</p>")[0]] == ["one", "two's"]


def test_a_self_closed_drawing_has_no_content():
    assert [b.text for b in parse_blocks("<p>one</p><svg class='i'/><p>two</p><svg /><p>three</p><svg><text>x</text></svg>four")[0]] == [
        "one", "two", "three", "four",
    ]


def test_states_of_the_page_are_no_furniture():
    page = (
        "<html class='no-menu'><body class='single has-sidebar sidebar'><main id='nav-main'><article class='post no-comments comments'>"
        "<div class='layout--with-sidebar comments-closed'><p>Story</p></div><div class='post-comments is-open'>Nice!</div>"
        "<div class='main-sidebar'>Other</div></article></main></body></html>"
    )
    assert [b.text for b in parse_blocks(page)[0] if not b.furniture] == ["Story"]


def test_notices_inside_articles_are_deduced_and_no_article_is_lost(spark):
    page = (
        "<html><body><article class='lead'><h1>Title {0}</h1><p>Story {0}</p><p>Try our app today</p><p>More {0}</p></article>"
        "<article class='extra-{1}'><p>Second story {0}</p></article><p>By author {0}</p></body></html>"
    )
    pages = [("http://e.example/%d" % i, page.format(i, "abcdef"[i])) for i in range(6)]
    assert texts(spark, pages) == [f"Title {i}\nStory {i}\nMore {i}\nSecond story {i}\nBy author {i}" for i in range(6)]


def test_near_copies_of_a_story_keep_what_they_share(spark):
    page = "<html><body><div>Menu of all pages</div>{0}<div>Read more here</div></body></html>"
    shared = [f"Paragraph {k} of the story that many pages repeat" for k in "abcdef"]
    copies = [[*shared, f"Edited by {k} for this page"] for k in "uvwx"]
    others = [[f"Another story by {k}", f"It ends with {k}"] for k in "nopq"]
    stories = [("f", s) for s in copies + others] + [("g", s) for s in copies]
    pages = [(f"http://{h}.example/{i}", page.format("".join(f"<div>{t}</div>" for t in s))) for i, (h, s) in enumerate(stories)]
    found = texts(spark, pages)
    assert found[:8] == ["\n".join(s) for s in copies + others]
    assert all("\n".join(s) in t for s, t in zip(copies, found[8:]))


def test_deep_places_differ_and_unclosed_elements_are_cheap():
    def place(depth):
        return next(b.path for b in parse_blocks("<div>" * depth + "text")[0])

    assert len({place(d) for d in (39, 40, 50, 60, 400, 401)}) == 6
    started = time.monotonic()
    blocks, elements = parse_blocks("<section>text</div>" * 100_000)
    assert len(blocks) == sum(elements.values()) == 100_000 and time.monotonic() - started < 20


def slow_main_text(pages):
    """The deduction with plain occurrence vectors, for one host whose stories all differ."""
    sequences = []
    for page in pages:
        blocks, elements = parse_blocks(page)
        marks, opened = [(path, None) for path in elements], 0
        order = []
        for b in blocks:
            order += [*marks[opened : b.after], ((b.path, b.text), b)]
            opened = b.after
        sequences.append(order + marks[opened:])
    vectors = {}
    for i, (page, order) in enumerate(zip(pages, sequences)):
        elements = parse_blocks(page)[1]
        for token in {t for t, _ in order}:
            vectors.setdefault(token, [0] * len(pages))[i] = elements[token] if isinstance(token, str) else 1
    classes = {}
    for token, vector in vectors.items():
        if sum(map(bool, vector)) >= max(3, len(pages) / 2):
            classes.setdefault(tuple(vector), set()).add(token)
    classes = {v: c for v, c in classes.items() if len(c) >= 3}
    frame = classes[max(classes, key=lambda v: (sum(map(bool, v)), len(classes[v])))]
    frame = sorted(frame, key=lambda token: sum([t for t, _ in order].index(token) for order in sequences))
    fixed = set().union(*classes.values())

    def slots(order):
        runs = {}  # longest run of frame tokens in their order that ends at each place
        for i, (token, _) in enumerate(order):
            if token in frame:
                runs[i] = max((r for j, r in runs.items() if frame.index(order[j][0]) < frame.index(token)), key=len, default=[]) + [i]
        cuts, slot = max(runs.values(), key=len), None
        for i, (token, block) in enumerate(order):
            yield slot, token, block
            slot = token if i in cuts else slot

    seen_in = Counter(place for order in sequences for place in {(s, t) for s, t, b in slots(order) if b and t in fixed})
    most = {t: max(n for (_, u), n in seen_in.items() if u == t) for _, t in seen_in}
    return [
        "\n".join(b.text for s, t, b in slots(order) if b and not b.furniture and not seen_in[s, t] >= most.get(t, 1e9) * 0.2)
        for order in sequences
    ]


def test_nested_classes_match_plain_occurrence_vectors(spark):
    rng = random.Random(4)
    hosts = []
    for _ in range(4):
        pages = []
        for i in range(12):
            story = "".join(f"<p>Sentence {i} {k} {rng.random()}</p>" for k in range(rng.randint(1, 5)))
            offer = "<section><b>Members</b><div>Join us</div><div>Read all stories</div></section>" if rng.random() < 0.7 else ""
            echo = "<div>Contact the editors</div>" if i == 3 else ""
            pages.append(
                f"<html><body><div>All topics</div><h1>Title {i}</h1>{echo}{story}{offer}<h2>About</h2>"
                "<div>Contact the editors</div><div>Imprint</div></body></html>"
            )
        hosts.append(pages)
    found = texts(spark, [(f"http://h{h}.example/{i}", p) for h, pages in enumerate(hosts) for i, p in enumerate(pages)])
    assert found == [t for pages in hosts for t in slow_main_text(pages)]
    for i, text in enumerate(found):
        lines = text.split("\n")
        assert lines[0] == f"Title {i % 12}" and all(t.startswith("Sentence") for t in lines[1 + (i % 12 == 3) :])
        assert ("Contact the editors" in lines) == (i % 12 == 3)  # the page's own text, though the template has it elsewhere
