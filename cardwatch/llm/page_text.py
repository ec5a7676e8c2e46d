"""Main text of web pages by template deduction over the pages of a host.

Pages of one site are filled from templates.  Elements of a template occur
equally often on each of its pages, so they share an occurrence vector.  The
vector is held as a fingerprint that can be summed in any order, so a host may
have any number of pages.  Elements with the same vector form a class; classes
that occur once on most pages nest into the template, and the innermost one
that holds most of the text is the slot of the article.  Text that most pages
of a host share at the edge of this slot, such as a notice under each article,
belongs to the template too and is left out.  Headings, and text between parts
that only this page has, always stay.

Elements that are named as menus, adverts, forms, comments and the like are
left out, unless they are wrapped around the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardwatch.llm import scratch

MIN_TEXT_SHARE = 0.6
MIN_PAGES = 3
# A slot stands once on most pages that have it; others may hold several.
MIN_ONCE_SHARE = 0.6
# Text is part of the template from this number and share of a host's pages.
MIN_SHARED_PAGES, SHARED_SHARE = 5, 0.5
# Less than this share of a text is no article: what would leave so little is a
# wrapper, or a copy of other pages, and not the template.
LEAST_SHARE = 0.2

# Elements without text of the page, or without an end tag.  In the first ones
# nothing but their own end tag is markup.
RAW = {"script", "style", "title", "textarea", "iframe"}
UNREAD = RAW | {"noscript", "template", "svg", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that can be a slot of the template.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that start and end a block of text.
BLOCKS = CONTAINERS | HEADINGS | {
    "p", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "caption", "pre",
    "blockquote", "figure", "figcaption", "address", "hr", "nav", "header", "footer", "aside", "form", "details", "summary"}
ASIDES = {"nav", "footer", "aside", "button", "dialog", "menu"}
ASIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsored|promo|nav|navbar|navigation|menu|breadcrumbs?|header|footer"
    r"|masthead|sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related"
    r"|recommended|comments?|replies|respond|disqus|widget|pagination|pager)(?:$|[\s_-])")
COMMENT_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])")

_NODE = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([A-Za-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>?|[^<]+|<", re.S)
_NAME = re.compile(r"""(?i)\b(id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


class Element(NamedTuple):
    place: int
    tag: str
    signature: str | None  # of a container
    out: bool  # left out with all it holds
    aside: bool  # left out unless it is wrapped around the article
    comments: bool


class Block(NamedTuple):
    """A readable block with the signatures of the containers around it,
    outermost first."""
    around: tuple[str, ...]
    text: str
    heading: bool = False


def text_blocks(page: str) -> list[Block]:
    """The readable blocks of a page in order."""
    blocks = list(_all_blocks(page))
    wrappers = _wrappers(blocks)
    return [Block(tuple(e.signature for e in around if e.signature), block, any(e.tag in HEADINGS for e in around))
            for around, block in blocks
            if all(e.place in wrappers for e in around if e.aside)]


def _wrappers(blocks: list[tuple[tuple[Element, ...], str]]) -> set[int]:
    """The places of elements that are named like asides but hold the article."""
    if not any(e.aside for around, _ in blocks for e in around):
        return set()
    wrappers: set[int] = set()
    asides = lambda around: [e for e in around if e.aside and e.place not in wrappers]

    def free_share(blocks: list) -> float:
        return sum(len(b) for around, b in blocks if not asides(around)) / max(1, sum(len(b) for _, b in blocks))

    articles, above = Counter(), {}
    for around, block in blocks:
        at = next((k for k, e in enumerate(around) if e.tag in ("article", "main")), None)
        if at is not None:
            articles[around[at].place] += len(block)
            above[around[at].place] = asides(around[:at])
    free = {place for place in articles if not above[place]}
    if articles and not free:
        place = max(articles, key=articles.get)
        if not any(e.comments for e in above[place]) or free_share(blocks) < LEAST_SHARE:
            wrappers |= {e.place for e in above[place]}
            free = {place}
    if free:
        blocks = [(around, block) for around, block in blocks if any(e.place in free for e in around)]
    while free_share(blocks) < LEAST_SHARE:
        held = Counter()
        for around, block in blocks:
            for e in asides(around)[:1]:
                held[e.place] += 0 if e.comments else len(block)
        if not held or not max(held.values()):
            break
        wrappers.add(max(held, key=held.get))
    return wrappers


def _all_blocks(page: str) -> Iterator[tuple[tuple[Element, ...], str]]:
    """The blocks of a page with the elements around them, without those that
    never hold an article."""
    stack: list[Element] = []
    n_elements = 0
    held: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        block = " ".join("".join(held).split())
        held.clear()
        if block:
            yield tuple(e for e in stack if e.signature or e.aside or e.tag in HEADINGS), block

    while node := _NODE.search(page, at):
        at = node.end()
        tag = node[2] and node[2].lower()
        if tag == "head":  # holds nothing readable, and its end tag may be left out
            continue
        if not tag:
            if not node[0].startswith(("<!", "<?")) and not any(e.out for e in stack[-1:]):
                held.append(html.unescape(node[0]))
            continue
        if tag in BLOCKS:
            yield from flush()
        elif tag == "br":
            held.append(" ")
        if node[1]:
            for place in range(len(stack) - 1, -1, -1):
                if stack[place].tag == tag:
                    del stack[place:]
                    break
                if stack[place].signature and tag not in BLOCKS:
                    break  # an inline end tag closes nothing outside its container
        elif tag in UNREAD:
            end = None if node[0].endswith("/>") else re.compile(f"</{tag}(?![\\w:-])[^>]*>?", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in RAW and not node[0].endswith("/>"):
                break
        elif tag not in VOID:
            names = {k.lower(): a or b or c for k, a, b, c in _NAME.findall(node[3])}
            inside_article = any(e.tag in ("article", "main") for e in stack)
            named = tag not in ("html", "body", "article", "main") and not (tag == "header" and inside_article)
            aside = tag == "form" or (tag == "header" and not inside_article) or (
                named and any(ASIDE_NAMES.search(n) for n in names.values()))
            signature = f"{tag}#{names.get('id', '')}.{names.get('class', '')}" if tag in CONTAINERS else None
            n_elements += 1
            stack.append(Element(n_elements, tag, signature, bool(stack and stack[-1].out) or tag in ASIDES, aside,
                                 aside and any(COMMENT_NAMES.search(n) for n in names.values())))
    yield from flush()


def text_key(block: str) -> str:
    """Stands for a block of text among the elements of a host."""
    return "=" + hashlib.blake2b(block.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def page_facts(page: str) -> list[tuple[str, int, int, int, int]]:
    """For each container signature of a page: how often it holds text, its
    depth, the text it holds and the text of the page.  The same for each
    block of text, by its key."""
    times, depth, mass, total = Counter(), {}, Counter(), 0
    last: tuple[str, ...] = ()
    keys = set()
    for around, block, heading in text_blocks(page):
        total += len(block)
        if not heading:
            keys.add(text_key(block))
        for place, signature in enumerate(around):
            if around[:place + 1] != last[:place + 1]:
                times[signature] += 1
            depth[signature] = max(place, depth.get(signature, 0))
        for signature in set(around):
            mass[signature] += len(block)
        last = around
    return [*((s, times[s], depth[s], mass[s], total) for s in times), *((k, 1, 0, 0, total) for k in keys)]


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:\w+:)?//([^/?#]*)", 1))


def article_slots(pages: DataFrame) -> DataFrame:
    """For each ``host`` the ``slots`` that can hold its articles, best first,
    and the keys of the text blocks that its pages ``shared``."""
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, p, *f) for h, p, page in zip(*[batch.column(c).to_pylist() for c in ("host", "page", "html")])
                    for f in page_facts(page or "")]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("host", "page", "element", "times", "depth", "mass", "total"), row)) for row in rows],
                schema=pa.schema([("host", pa.string()), ("page", pa.int64()), ("element", pa.string()), ("times", pa.int64()),
                                  ("depth", pa.int64()), ("mass", pa.int64()), ("total", pa.int64())]))

    pages = pages.select(host(F.col("url")).alias("host"), F.xxhash64("url", "html").alias("page"), "html")
    found = pages.mapInArrow(
        facts, "host string, page long, element string, times long, depth long, mass long, total long")
    elements = found.groupBy("host", "element").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.avg((F.col("times") == 1).cast("int")).alias("once"), F.count("*").alias("n_pages"),
        F.max("depth").alias("depth"), (F.sum("mass") / F.sum("total")).alias("share"))
    counts = pages.groupBy("host").agg(F.count("*").alias("n"))
    elements = scratch.written(elements.join(counts, "host").filter(
        F.col("n_pages") >= F.least(F.lit(MIN_PAGES), "n")), "page-elements")
    is_text = F.col("element").startswith("=")
    shared = elements.filter(is_text & (F.col("n_pages") >= F.greatest(F.lit(MIN_SHARED_PAGES), SHARED_SHARE * F.col("n"))))
    # Elements of one class stand on the same pages; the innermost that still
    # holds most of the text is the class's slot.
    named = F.col("element").rlike("^(article|main)#")
    classes = (
        elements.filter(~is_text & (F.col("once") >= MIN_ONCE_SHARE) & (F.col("share") >= MIN_TEXT_SHARE))
        .groupBy("host", "vector").agg(F.max(F.struct(named.alias("named"), "depth", "n_pages", "element")).alias("slot"))
    )
    slots = classes.groupBy("host").agg(
        F.transform(F.sort_array(F.collect_set("slot"), asc=False), lambda s: s["element"]).alias("slots"))
    return slots.join(shared.groupBy("host").agg(F.collect_set("element").alias("shared")), "host", "full")


def main_text(page: str | None, slots: list[str] | None, shared: list[str] | None = None) -> str:
    """The blocks of the best slot that the page has, one a line; all readable
    blocks if it has none.  Text that the host's pages share is left out at
    both ends, unless little else would remain."""
    blocks = text_blocks(page or "")
    present = {s for block in blocks for s in block.around}
    slot = next((s for s in slots or [] if s in present), None)
    held = [block for block in blocks if slot is None or slot in block.around]
    known = set(shared or [])
    own = [k for k, block in enumerate(held) if block.heading or text_key(block.text) not in known] if known else []
    inner = held[own[0]:own[-1] + 1] if own else held
    mass = lambda blocks: sum(len(block.text) for block in blocks)
    return "\n".join(block.text for block in (inner if mass(inner) >= LEAST_SHARE * mass(held) else held))


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text, to ``pages`` (``url``, ``html``).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  A null or empty page has an
    empty text, and an empty table stays empty; pages without a URL share one
    nameless host; repeated rows get the same text.  Pages of any length are
    read whole.  Other columns pass through, and one named ``text`` is replaced.
    """
    rows = pages.drop("text")
    slots = scratch.written(article_slots(pages), "page-slots")
    joined = (rows.select(F.struct("*").alias("row"), host(F.col("url")).alias("host")).join(slots, "host", "left")
              .select("row", "slots", "shared"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            html = row.field("html")
            texts = [main_text(*(x.as_py() for x in found)) for found in zip(html, batch.column("slots"), batch.column("shared"))]
            yield pa.RecordBatch.from_arrays([*row.flatten(), pa.array(texts, pa.string())],
                                             names=[*(field.name for field in row.type), "text"])

    return joined.mapInArrow(extract, StructType([*rows.schema, StructField("text", StringType())]))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
