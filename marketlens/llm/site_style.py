"""Main text of web pages, with the help of a style tree per site.

The pages of a host are merged into one tree.  A node is the chain of block
elements (with their classes) that leads to a piece of text, and its place
among the pieces with that chain, counted from the top of a page and from its
end.  For every node, the entropy of the texts found there over all pages
measures its content, and that of the inline markup its presentation.  Where
both hardly vary the node is boilerplate, and each page of the host loses the
texts that others repeat there.

Before that go elements that are page furniture on any site, such as menus,
footers and scripts.  A class, id or role that names furniture, and a form,
are hints only: they don't count for an element that holds most of a page's
text, unless an article or main element stands outside it.

Where a page would have no text left, it keeps what it had.  A null or empty
page has empty text.  Pages without a host count as one site.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import work_folder

#: Nodes seen less often than this are kept: their entropy says little.
MIN_SEEN = 8
#: Weight of content against presentation, and the importance below which a node is boilerplate.
CONTENT_WEIGHT = 0.9
LOW_IMPORTANCE = 0.2

MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?)""",
                    re.S)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "meter output picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
                   "wbr link meta base area track embed param".split())
EMPTY = frozenset("hr col".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
NOISE = frozenset("head nav footer aside button select dialog menu noscript template svg canvas object audio "
                  "video iframe script style textarea title".split())
#: Words in classes, ids and roles of page furniture.
NOISE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                        "cookie cookies consent gdpr notice notices alert popup modal overlay nav navbar navigation "
                        "menu menubar breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead "
                        "comment comments respond replies disqus related share sharing social newsletter subscribe "
                        "signup login search toolbar pagination pager widget copyright disclaimer".split())
#: Words that leave a name's meaning as it is: "sidebar-left" and "main-menu" name furniture, "share-price" doesn't.
PLAIN_NAMES = frozenset("left right top bottom upper lower main primary secondary site page post posts entry article "
                        "articles global user users reader readers item items list links link text body slot bar box "
                        "block wrap wrapper container inner outer section area buttons icons unit zone panel title "
                        "header heading content group row col column sticky fixed mobile desktop".split())
#: First words of names that say what an element has, not what it is: "has-sidebar".
STATES = frozenset("has with no is not without".split())
#: An element that an opening tag of the same group ends.
CLOSES = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def names_furniture(names: list[str]) -> bool:
    """Whether one of these classes, ids and roles is a name of page furniture."""
    for name in names:
        words = [word.lower() for word in NAME.findall(name)]
        if words and words[0] not in STATES:
            telling = [word for word in words if word not in PLAIN_NAMES]
            if telling and NOISE_NAMES.issuperset(telling):
                return True
    return False


def page_blocks(page: str) -> list[tuple[int, int, str, str]]:
    """The text blocks of a page outside its furniture: their two nodes (by
    place from the top and from the end), inline markup and text."""
    # Element, its chain, whether it is furniture, whether in an article, and the last hint above.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    is_open: Counter[str] = Counter()
    texts: list[str] = []
    inline: list[str] = []
    blocks: list[tuple[int, bool, int, str, str]] = []
    above = [0]  # for each hint, the one above it; hint 0 is the page
    at = 0

    def block() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            _, chain, _, main, hint = stack[-1]
            blocks.append((chain, main, hint, " ".join(inline), text))
        texts.clear()
        inline.clear()

    while found := MARKUP.search(page, at):
        if not stack[-1][2] and found.start() > at:
            texts.append(page[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                texts.append(" ")
            elif not closing:
                inline.append(name)
            continue
        if texts:
            block()
        if closing:
            while is_open[name]:
                last = stack.pop()[0]
                is_open[last] -= 1
                if last == name:
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in EMPTY:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ()):
            is_open[stack.pop()[0]] -= 1
        is_open[name] += 1
        _, chain, noise, main, hint = stack[-1]
        main = main or name in ("article", "main")
        names = " ".join(value for group in CLASS.findall(attributes) for value in group).split() if attributes else []
        noise = noise or name in NOISE or (name == "header" and not main)
        if not noise:
            chain = _hash(f"{chain} {name} {' '.join(sorted(names))}")
            if name == "form" or (name not in ("html", "body", "article", "main") and names_furniture(names)):
                above.append(hint)
                hint = len(above) - 1
        stack.append((name, chain, noise, main, hint))
    if not stack[-1][2]:
        texts.append(page[at:])
    block()
    return _placed(_outside_hints(blocks, above))


def _outside_hints(blocks: list[tuple[int, bool, int, str, str]], above: list[int]) -> list[tuple[int, bool, int, str, str]]:
    """``blocks`` without those in elements that hints rightly call furniture."""
    held, in_main = [0] * len(above), [0] * len(above)
    for _, main, hint, _, text in blocks:
        held[hint] += len(text)
        in_main[hint] += len(text) * main
    for hint in range(len(above) - 1, 0, -1):
        held[above[hint]] += held[hint]
        in_main[above[hint]] += in_main[hint]
    stays = [True]
    for hint in range(1, len(above)):
        stays.append(stays[above[hint]] and 2 * held[hint] > held[0] and in_main[hint] == in_main[0])
    return [block for block in blocks if stays[block[2]]]


def _placed(blocks: list[tuple[int, bool, int, str, str]]) -> list[tuple[int, int, str, str]]:
    left, seen = Counter(chain for chain, *_ in blocks), Counter()
    placed = []
    for chain, _, _, inline, text in blocks:
        seen[chain] += 1
        placed.append((_hash(f"{chain} {seen[chain]}"), _hash(f"{chain} -{left[chain]}"), inline, text))
        left[chain] -= 1
    return placed


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w[\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def page_nodes(pages: DataFrame) -> DataFrame:
    """What each page (``host``, ``page``, ``html``) has at its nodes:
    ``host``, ``page``, ``node``, ``markup`` and ``value``, hashes of the inline
    markup and the text."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, content in zip(*(column.to_pylist() for column in batch.columns)):
                for top, end, inline, text in page_blocks(content or ""):
                    markup, value = _hash(inline), _hash(text)
                    rows += (host, page, top, markup, value), (host, page, end, markup, value)
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64() if n else pa.string())
                                              for n, column in enumerate(columns)],
                                             ["host", "page", "node", "markup", "value"])

    return pages.select("host", "page", "html").mapInArrow(
        nodes, "host string, page long, node long, markup long, value long")


def style_tree(nodes: DataFrame) -> DataFrame:
    """One row per host and node: ``seen``, how many texts stand there, and
    ``importance`` from 0 (always the same) to 1 (never the same twice)."""
    kinds = F.array(F.struct(F.lit(1).alias("kind"), F.col("markup").alias("value")),
                    F.struct(F.lit(2).alias("kind"), F.col("value")))
    counts = nodes.select("host", "node", F.inline(kinds)).groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
    # Entropy in units of the most that so many observations can have.
    spread = counts.groupBy("host", "node", "kind").agg(
        F.sum("n").alias("seen"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    entropy = F.when(F.col("seen") > 1, 1 - F.col("repeats") / (F.col("seen") * F.log("seen"))).otherwise(1.0)
    weight = F.when(F.col("kind") == 2, CONTENT_WEIGHT).otherwise(1 - CONTENT_WEIGHT)
    return (spread.withColumn("part", entropy * weight).groupBy("host", "node")
            .agg(F.max("seen").alias("seen"), F.sum("part").alias("importance")))


def boilerplate(pages: DataFrame) -> DataFrame:
    """For each page with boilerplate, ``host``, ``page`` and ``low``: the
    texts at nodes of low importance that other pages repeat there."""
    spark, nodes, folder = pages.sparkSession, page_nodes(pages), work_folder(pages.sparkSession, "boilerplate")

    def written(rows: DataFrame, name: str) -> DataFrame:
        # Written tables have a known size, by which Spark chooses how to join them.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    low = written(style_tree(nodes).where((F.col("importance") < LOW_IMPORTANCE) & (F.col("seen") >= MIN_SEEN))
                  .select("host", "node"), "nodes")
    texts = written(nodes.join(low, ["host", "node"]).select("host", "page", "node", "value"), "texts")
    repeated = texts.groupBy("host", "node", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return written(texts.join(repeated, ["host", "node", "value"]).groupBy("host", "page")
                   .agg(F.collect_set(F.struct("node", "value")).alias("low")), "pages")


def _main_text(page: str | None, low: frozenset[tuple[int, int]]) -> str:
    blocks = page_blocks(page or "")
    own = blocks if not low else [block for block in blocks
                                  if low.isdisjoint(((block[0], _hash(block[3])), (block[1], _hash(block[3]))))]
    return "\n".join(text for *_, text in own or blocks)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, the blocks of the
    article in page order, one per line."""
    sited = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"),
                         F.col(f"`{page}`").alias("html"), _host(F.col(f"`{url}`")).alias("host"),
                         F.xxhash64(F.col(f"`{page}`")).alias("page"))
    @F.arrow_udf("string")
    def text(contents: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array([_main_text(content, frozenset((pair["node"], pair["value"]) for pair in pairs or ()))
                         for content, pairs in zip(contents.to_pylist(), low.to_pylist())], pa.string())

    return (sited.join(boilerplate(sited), ["host", "page"], "left")
            .select("page_id", "url", text("html", "low").alias("text")))
