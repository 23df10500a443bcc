"""Main text of web pages, by deducing the template that the pages of a host share.

Markup elements and fixed texts that the template puts on pages occur on the
same pages.  Tokens of one host with the same occurrence vector form an
equivalence class.  The most frequent class is the frame of the template: its tokens,
in the order that they have on the pages, cut every page into slots.  The other frequent classes are nested into the slots where
the host's pages have them, inside articles as well as around them.  Whatever else
stands in the slots outside menus and other furniture is the page's own text.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import free_name, lookup, stored, without

# Comments, tags (quoted attribute values may contain ">") and declarations, also where the page breaks off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z!?][^>]*(?:>|\Z)""",
    re.S,
)

# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select", "object"}

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Elements inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

# Elements that a new one of the same kind closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
CONTENT = {"article", "main"}

# Elements that hold the page's own text, whatever their class and id names say.
NEVER_FURNITURE = {"html", "body", *CONTENT}

# Words of class and id names that mark menus, notices, adverts and reader comments.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|widget"
    r"|related|share|sharing|social|cookies?|consent|notice|newsletter|subscribe|popup|modal|comments?|replies|respond|disqus)(?:$|[\s_-])",
    re.I,
)

# Names that tell a state of an element, such as has-sidebar, no-comments or menu-open, not what it is.
STATE_NAME = re.compile(
    r"(?<!\S)(?:\S*[_-])?(?:has|have|no|not|with|without|is|hide|show)[_-]\S+"
    r"|(?<!\S)\S+[_-](?:open|opened|closed|enabled|disabled|active|inactive|visible|hidden|collapsed|expanded)(?!\S)",
    re.I,
)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Share of a host's pages on which a class must occur to belong to the template, and the fewest pages that show one.
SUPPORT = 0.5
MIN_PAGES = 3

# Share of a story's text that its copies have in common.
COPIED = 0.5

# The same where the text may include the template's, and the share of pages that such a text is on.
COPIED_WITH_TEMPLATE = 0.75
EVERYWHERE = 0.9

# Characters of an element path that are kept as they are; unclosed elements can nest without end.
LONGEST_PATH = 1000

# Fewest tokens of a class that can be a template's.
MIN_CLASS = 3

# A text belongs to a slot if it stands there on this share of the pages that have it in its most usual slot.
PLACED = 0.2


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=10).hexdigest()


class Block(NamedTuple):
    """A run of text without a block boundary: the path of its element, what that is part of, the text, and how many paths came before."""

    path: str
    content: bool
    furniture: bool
    text: str
    after: int


def parse_blocks(page: str | None) -> tuple[list[Block], Counter]:
    """Blocks of a page in order, and how often each element path occurs."""
    page = page or ""
    blocks: list[Block] = []
    elements: Counter = Counter()
    open_elements = [("", "", False, False)]  # tag, path, part of the content, part of the furniture
    number_open: Counter = Counter()  # by tag, so that an end tag without a start is no search
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append(Block(*open_elements[-1][1:], text, len(elements)))

    position = 0
    while match := MARKUP.search(page, position):
        parts.append(html.unescape(page[position : match.start()]))
        position = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3)
        names = " ".join(filter(None, chain.from_iterable(NAME.findall(attributes)))) if attributes else ""
        marked = bool(names and tag not in NEVER_FURNITURE and FURNITURE_NAME.search(STATE_NAME.sub("", names)))
        if not tag or tag in VOID:
            parts.append(" " if tag in ("br", "hr") else "")
        elif tag in RAW:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, position)
                position = end.end() if end else len(page)
        elif tag in INLINE and not marked and open_elements[-1][0] != tag:
            pass
        elif closing:
            end_block()
            while number_open[tag]:
                closed = open_elements.pop()[0]
                number_open[closed] -= 1
                if closed == tag:
                    break
        else:
            end_block()
            if tag in SELF_CLOSING and open_elements[-1][0] == tag:
                open_elements.pop()
                number_open[tag] -= 1
            _, path, content, furniture = open_elements[-1]
            path += f"/{tag}" + (f".{re.sub('[0-9/]+', '0', names)}" if names else "")
            if len(path) > LONGEST_PATH:
                path = f"/{digest(path)}"
            number_open[tag] += 1
            open_elements.append((tag, path, content or tag in CONTENT, furniture or marked or tag in FURNITURE))
            elements[path] += 1
    parts.append(html.unescape(page[position:]))
    end_block()
    return blocks, elements


def text_token(block: Block) -> str:
    """Name of a text: whether it is furniture (~), in a content element (=) or neither (#), and a digest of where it stands and what it says."""
    kind = "~" if block.furniture else "=" if block.content else "#"
    return kind + digest(f"{block.path}\n{block.text}")


def ordered_tokens(page: str | None) -> list[tuple[str, int, Block | None]]:
    """Tokens a template could consist of, in page order, with their numbers and blocks.

    An element path comes once, where it first opens, with the number of its elements.
    A text comes wherever it stands; its first token has number 1 and its repeats 0.
    """
    blocks, elements = parse_blocks(page)
    paths = [("/" + digest(path), number, None) for path, number in elements.items()]
    tokens: list[tuple[str, int, Block | None]] = []
    seen: set[str] = set()
    opened = 0
    for block in blocks:
        token = text_token(block)
        tokens += [*paths[opened : block.after], (token, int(token not in seen), block)]
        opened = block.after
        seen.add(token)
    return tokens + paths[opened:]


def slots_of(tokens: list[str], frame: list[str]) -> Iterator[str]:
    """For each token of a page, its slot: the frame token that last cut the page before it, or an empty name at the start.

    The page is cut at the longest run of tokens that come in the frame's order, so
    a story that repeats words of the frame doesn't shift the slots.
    """
    rank = {token: i for i, token in enumerate(frame)}
    ranks: list[int] = []  # smallest last rank of a run of each length, and its place on the page
    places: list[int] = []
    previous: dict[int, int] = {}
    for place, token in enumerate(tokens):
        if token in rank:
            length = bisect_left(ranks, rank[token])
            previous[place] = places[length - 1] if length else -1
            ranks[length : length + 1] = [rank[token]]
            places[length : length + 1] = [place]
    cuts, last = set(), places[-1] if places else -1
    while last >= 0:
        cuts.add(last)
        last = previous[last]
    slot = ""
    for place, token in enumerate(tokens):
        yield slot
        if place in cuts:
            slot = token


def share_of(common: set[str], texts: dict[str, int]) -> float:
    """Share of the texts, by number and by length, that are in ``common``."""
    known = [n for t, n in texts.items() if t in common]
    return min(len(known) / len(texts), sum(known) / sum(texts.values())) if known else 0.0


def is_copy(texts: dict[str, int], common: set[str], everywhere: set[str]) -> bool:
    """Whether a page repeats a story of its host, judged by the texts that are on many of the host's pages.

    In content elements half of the text tells a copy.  On a page without them, texts that
    are on nearly all pages may be the template's, and tell one only if they leave little else.
    """
    story = {t: n for t, n in texts.items() if t[:1] == "="}
    if story:
        return share_of(common, story) >= COPIED
    outside = {t: n for t, n in texts.items() if t[:1] == "#"}
    rest = {t: n for t, n in outside.items() if t not in everywhere}
    return share_of(common, rest) >= COPIED or share_of(common, outside) >= COPIED_WITH_TEMPLATE


def deduce_templates(pages: DataFrame, host: str, page: str) -> DataFrame:
    """One row per host with a template: the tokens of its ``frame``, and its ``fixed`` texts as slot and token.

    A token's occurrence vector, one number per page of the host, is compared by
    its fingerprint: the sum of the hashes of (page, number).  Sums are formed
    before the shuffle, so a host with a third of all pages is no bottleneck.
    Tokens of a class are on the same pages, so the sums of their places tell their order.
    All copies of a host's stories together count as one page, so that
    fixed texts are those of pages which otherwise differ.  A second pass over the
    tokens finds the slots that the fixed texts stand in.
    """
    rows = pages.select(F.col(host).alias("host"), F.xxhash64(host, page, F.monotonically_increasing_id()).alias("page"), F.col(page).alias("html"))

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[("", 1, None), *ordered_tokens(h.as_py())] for h in batch.column("html")]  # the empty token counts pages
            yield pa.RecordBatch.from_pydict({
                "host": batch.column("host"), "page": batch.column("page"),
                "token": pa.array([[t for t, _, _ in f] for f in found], pa.list_(pa.string())),
                "number": pa.array([[n for _, n, _ in f] for f in found], pa.list_(pa.int32())),
                "length": pa.array([[len(b.text) if b else 0 for _, _, b in f] for f in found], pa.list_(pa.int32())),
            })

    @F.arrow_udf("boolean")
    def copied(token: pa.Array, length: pa.Array, common: pa.Array, everywhere: pa.Array) -> pa.Array:
        rows = zip(token, length, common, everywhere)
        return pa.array(
            [is_copy(dict(zip(t.as_py(), n.as_py())), set(c.as_py() or ()), set(e.as_py() or ())) for t, n, c, e in rows], pa.bool_()
        )

    @F.arrow_udf("array<struct<token:string,slot:string>>")
    def places(token: pa.Array, frame: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for t, f, known in zip(token.to_pylist(), frame.to_pylist(), map(set, texts.to_pylist())):
            found.append([{"token": a, "slot": b} for a, b in {p for p in zip(t, slots_of(t, f)) if p[0] in known}])
        return pa.array(found, pa.list_(pa.struct([("token", pa.string()), ("slot", pa.string())])))

    def frequent(supports: DataFrame, name: str) -> DataFrame:
        supports = stored(supports.filter(F.col("support") >= MIN_PAGES), name)
        sizes = supports.filter("token = ''").select("host", F.col("support").alias("pages"))
        return lookup(supports.filter("token != ''"), sizes, ["host"]).filter(F.col("support") >= F.col("pages") * SUPPORT)

    tokens = stored(
        rows.mapInArrow(tokens_of, "host string, page long, token array<string>, number array<int>, length array<int>"), "page-tokens"
    )
    texts = tokens.select("host", F.explode(F.array_distinct("token")).alias("token")).filter("token = '' OR token LIKE '=%' OR token LIKE '#%'")
    common = (
        frequent(texts.groupBy("host", "token").agg(F.count("*").alias("support")), "common-texts")
        .groupBy("host").agg(
            F.collect_list("token").alias("common"),
            F.collect_list(F.when(F.col("support") >= F.col("pages") * EVERYWHERE, F.col("token"))).alias("everywhere"),
        )
    )
    marked = lookup(tokens, stored(common, "common-texts-by-host"), ["host"])
    classes = (
        frequent(
            marked.withColumn("copy", copied("token", "length", "common", "everywhere").cast("int"))
            .select("host", "page", "copy", F.posexplode(F.arrays_zip("token", "number")).alias("place", "found"))
            .filter("found.number > 0")
            .groupBy("host", "found.token")
            .agg(
                (F.sum(1 - F.col("copy")) + F.max("copy")).alias("support"),
                F.sum(F.xxhash64("page", "found.number").cast("decimal(38,0)")).alias("vector"),
                F.sum("place").alias("place"),
            ),
            "token-supports",
        )
        .groupBy("host", "support", "vector").agg(F.array_sort(F.collect_list(F.struct("place", "token")))["token"].alias("tokens"))
        .filter(F.size("tokens") >= MIN_CLASS)
    )
    frames = stored(
        classes.groupBy("host").agg(
            F.max(F.struct("support", F.size("tokens"), "tokens"))["tokens"].alias("frame"),
            F.filter(F.flatten(F.collect_list("tokens")), lambda t: t.startswith("#") | t.startswith("=")).alias("texts"),
        ),
        "template-frames",
    )
    placed = (
        lookup(tokens.select("host", "token"), frames, ["host"]).filter(F.size("texts") > 0)
        .select("host", F.explode(places("token", "frame", "texts")).alias("place"))
        .groupBy("host", "place").agg(F.count("*").alias("n"))
        .groupBy("host", "place.token").agg(F.max("n").alias("most"), F.collect_list(F.struct("n", "place.slot")).alias("slots"))
        .select("host", "token", F.explode(F.filter("slots", lambda s: s["n"] >= F.col("most") * PLACED)["slot"]).alias("slot"))
        .groupBy("host").agg(F.collect_list(F.concat("slot", "token")).alias("fixed"))
    )
    return lookup(frames.select("host", "frame"), stored(placed, "placed-texts"), ["host"]).select(
        "host", "frame", F.coalesce("fixed", F.array().cast("array<string>")).alias("fixed")
    )


def fill_of_slots(page: str | None, frame: list[str] | None, fixed: list[str] | None) -> str:
    """Text that a page puts into the slots of its host's template.

    ``frame`` is None for a host without a template.  The page's content elements
    are used then, or else everything that is no furniture.
    """
    chosen = []
    if frame is None:
        blocks = parse_blocks(page)[0]
    else:
        tokens, known = ordered_tokens(page), set(fixed or ())
        blocks = [b for _, _, b in tokens if b]
        slots = slots_of([t for t, _, _ in tokens], frame)
        chosen = [b for (t, _, b), slot in zip(tokens, slots) if b and not b.furniture and slot + t not in known]
    blocks = [b for b in blocks if not b.furniture]
    chosen = chosen or [b for b in blocks if b.content] or blocks
    return "\n".join(b.text for b in chosen)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text`` (main text, one line per block) and ``n_chars`` (its code points) to every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, character references are decoded, and white
    space inside a block becomes one space.

    A null or empty page gives an empty text.  Pages without a URL form one host.
    A host with too few pages for a template is read by element names alone.
    Input columns named ``text`` or ``n_chars`` are replaced.
    """
    host, frame, fixed = (free_name(pages, n) for n in ("host", "frame", "fixed"))
    address = F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    hosted = pages.withColumn(host, F.lower(address))
    templates = stored(deduce_templates(hosted, host, page).toDF(host, frame, fixed), "templates")

    @F.arrow_udf("string")
    def main_text(page: pa.Array, frame: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([fill_of_slots(*(v.as_py() for v in row)) for row in zip(page, frame, fixed)], pa.string())

    return (
        without(lookup(hosted, templates, [host]), "text", "n_chars")
        .withColumn("text", main_text(F.col(f"`{page}`"), frame, fixed))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(host, frame, fixed)
    )
