"""Extract the main text of web pages.

Scripts, menus, footers, adverts and the like go by their markup, and so do articles among the
reader comments or teasers. The blocks that are left of every page are compared with those of the page
with the nearest URL on the same host that is not a copy: blocks that both share, in the same order,
may belong to the site's template. On pages without a marked article they are deleted. In a marked
article, different articles may quote the same lines, so only shared boxes go: elements such as
``div`` whose class or id marks nothing but shared blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.rows import packed
from reelstar.session import shared_dir

#: Elements that hold no running text, or text that is not the page's own.
DROPPED = frozenset(
    "head title nav footer aside form button select option dialog iframe object svg canvas audio video menu".split()
)
#: Words in class, id or role that mark furniture of the site, adverts, notices and reader comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo"
    " cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice pagination popup"
    " promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that tell an article of others, such as a reader's comment, from the page's own.
NOT_OWN = frozenset("ad ads advert adverts advertisement comment comments disqus promo related sponsor sponsored".split())
#: Words that say nothing by themselves and only name a part of what stands beside them.
PARTS = frozenset("area bar block box container inner item items links list post posts section slot wrap wrapper".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: A comment, an element of raw text with its content, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
#: Elements that a template puts into an article as a whole.
BOXES = frozenset("details div dl fieldset ol section table ul".split())
#: Pages that share more of their text than this may be copies of each other, not two uses of a template.
COPY_SHARE = 0.8
#: Different pages before and after a page, in the order of URLs, that it may be compared with.
NEIGHBOURS = 4
#: Pages of up to this many with deleted blocks are broadcast.
BROADCAST_PAGES = 200_000


def _is_furniture(name: str, attributes: str, marks: frozenset[str] = FURNITURE) -> bool:
    if name in DROPPED:
        return True
    named = NAMED.findall(attributes) if "=" in attributes else ()
    tokens = [set(WORD.findall(token)) for values in named for token in "".join(values).lower().split()]
    # All words count: "cookie-notice" and "ad-slot" are furniture, "with-sidebar" and "category-social" are not.
    return any(words & marks and words <= FURNITURE | PARTS for words in tokens)


def _article_holders(page: str) -> set[int]:
    """Where the elements start that are, or hold, the page's own article or main element.

    Articles named as comments, teasers or adverts, or within such elements, are not the page's own.
    If all are within such elements, the wrapper has a misleading name, and the longest one counts.
    """
    own: set[int] = set()
    doubtful: list[list] = []  # start, end, elements around it
    waiting: dict[str, list[int]] = {}
    around: set[int] = set()
    furniture, nested, open_ = "", 0, []
    for tag in MARKUP.finditer(page):
        if not tag[3] or (name := tag[3].lower()) in VOID:
            continue
        ends, article = bool(tag[2]), name in ("article", "main")
        if not ends:
            waiting.setdefault(name, []).append(tag.start())
        elif waiting.get(name):
            waiting[name].pop()
        if article and not ends and not _is_furniture(name, tag[4], NOT_OWN):
            around = {start for starts in waiting.values() for start in starts}
            if not furniture:
                own |= around
            else:
                doubtful.append([tag.start(), len(page), around])
                open_.append(doubtful[-1])
        elif article and ends and open_:
            open_.pop()[1] = tag.start()
        if furniture == name:
            nested += -1 if ends else 1
            furniture = furniture if nested else ""
        elif not furniture and not ends and _is_furniture(name, tag[4]) and name not in ("html", "body"):
            furniture, nested = name, 1
    if own or not doubtful:
        return own
    return max(doubtful, key=lambda found: found[1] - found[0])[2]


def blocks(page: str | None) -> tuple[list[str], bool]:
    """The text blocks of a page in order, and whether they come from a marked article.

    Character references are decoded and white space is collapsed; a block ends at any tag that
    is not inline. Null and empty pages have no blocks.
    """
    return _parsed(page)[:2]


def _parsed(page: str | None) -> tuple[list[str], bool, list[tuple[str, int, int]]]:
    """``blocks`` and the main headings and named boxes of the article: name, first block and the one after the last."""
    inside: list[str] = []
    outside: list[str] = []
    parts: list[str] = []
    dropped, nested, inner, article, marked, done = "", 0, 0, 0, False, 0
    open_: list[tuple[str, str, int]] = []
    boxes: list[tuple[str, int, int]] = []

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            (inside if article else outside).append(text)
        parts.clear()

    page = page or ""
    holders = _article_holders(page)
    for tag in MARKUP.finditer(page):
        if not dropped:
            parts.append(page[done : tag.start()])
        done = tag.end()
        if not tag[3]:
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        main = name in ("article", "main")
        box = name in BOXES or name == "h1"
        if dropped:
            if name == dropped:
                nested += -1 if ends else 1
            elif main:
                inner += -1 if ends else 1
            if not nested or (inner < 0 and article):  # the end of an article around it closes what was left open
                box = box and nested > 0  # the end of a dropped element ends no other
                dropped = ""
            else:
                continue
        elif (
            not ends and name not in VOID and name not in ("html", "body")
            and tag.start() not in holders and _is_furniture(name, tag[4])
        ):
            close()
            dropped, nested, inner = name, 1, 0
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if box and article and not ends:
            named = " ".join("".join(values) for values in NAMED.findall(tag[4]))
            open_.append((name, "h1" if name == "h1" else named and f"{name} {named}", len(inside)))
        elif box and open_ and open_[-1][0] == name:
            _, named, first = open_.pop()
            if named and first < len(inside):
                boxes.append((named, first, len(inside)))
        if main:
            article = max(0, article + (-1 if ends else 1))
            marked = True
        elif name == "header" and not article and not ends and tag.start() not in holders:
            dropped, nested, inner = name, 1, 0
    if not dropped:
        parts.append(page[done:])
    close()
    boxes += [(named, first, len(inside)) for _, named, first in open_ if named]
    return (inside, True, boxes) if marked and inside else (outside, False, [])


def shared_blocks(own: list[int], other: list[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``, in order."""
    start, end = 0, 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    common = set(own) & set(other)
    middle = [i for i in range(start, len(own) - end) if own[i] in common]
    found = _common([own[i] for i in middle], [value for value in other[start : len(other) - end] if value in common])
    return [*range(start), *(middle[i] for i in found), *range(len(own) - end, len(own))]


def _common(own: list[int], other: list[int]) -> list[int]:
    places: dict[int, int] = {}
    for place, value in enumerate(other):
        places[value] = places.get(value, 0) | 1 << place
    # Bit j of a row is 0 where the common subsequence of both beginnings grows at j.
    full = (1 << len(other)) - 1
    rows = [full]
    for value in own:
        met = rows[-1] & places.get(value, 0)
        rows.append(((rows[-1] + met) | (rows[-1] - met)) & full)
    found, i, j = [], len(own), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i - 1] >> (j - 1) & 1:
            i, j = i - 1, j - 1
            found.append(i)
        else:
            i -= 1
    return found[::-1]


def _outline(pages: DataFrame) -> DataFrame:
    """Host, path, and checksums and lengths of the blocks of every page."""

    @F.pandas_udf("struct<sums:array<long>,lengths:array<int>>")
    def outline(texts: pd.Series) -> pd.DataFrame:
        found = [blocks(text)[0] for text in texts]
        return pd.DataFrame({
            "sums": [[crc32(b.encode()) << 20 ^ len(b) for b in page] for page in found],
            "lengths": [[len(b) for b in page] for page in found],
        })

    address = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    return pages.where("url is not null").select(
        "page_id", F.lower(F.substring_index(address, "/", 1)).alias("host"),
        F.regexp_replace(address, r"^[^/]*/?", "").alias("path"), outline("html").alias("outline"),
    ).select("page_id", "host", "path", "outline.*").where(F.size("sums") > 0)


def _neighbours(outlines: DataFrame) -> DataFrame:
    """Each different outline of a host with those around it, the page whose path starts most alike first.

    Outlines are numbered in the order of host and path, so that they are joined by number and no
    host has to fit into a task. Pages with equal blocks count as one.
    """
    different = outlines.groupBy("host", "sums", "lengths").agg(F.min("path").alias("path"))
    ordered = different.orderBy("host", "path", "sums").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # One row for each partition: the number of rows before it.
    parts = ordered.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count("*").alias("rows"))
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    numbered = ordered.join(F.broadcast(before), F.shiftright("id", 33) == F.col("part")).withColumn(
        "number", F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    ).select("number", "host", "path", "sums", "lengths")
    left = numbered.select(*[F.col(c).alias(f"left_{c}") for c in numbered.columns]).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(NEIGHBOURS)))
    )
    pairs = numbered.join(left, (F.col("number") == F.col("left_number") + F.col("step")) & (F.col("host") == F.col("left_host")))
    alike = F.size(F.filter(F.sequence(F.lit(1), F.least(F.length("path"), F.length("left_path")) + 1),
                            lambda n: F.left("path", n) == F.left("left_path", n)))
    rank = [(-alike).alias("unlike"), "step", (F.col("path") == F.col("left_path")).alias("same_path")]
    sides = pairs.select("number", F.struct(*rank, F.col("left_sums").alias("sums")).alias("other")).unionByName(
        pairs.select(F.col("left_number").alias("number"), F.struct(*rank, "sums").alias("other"))
    )
    others = sides.groupBy("number").agg(F.sort_array(F.collect_list("other")).alias("others"))
    return numbered.join(others, "number").select("host", "sums", "lengths", "others.same_path", F.col("others.sums").alias("others"))


def template_of(own: list[int], lengths: list[int], others: list[list[int]], same_path: list[bool]) -> list[int]:
    """Positions of the blocks shared with the first other page that is not a copy.

    If all share very much, the article is short and the template long: then the page that shares
    least decides, unless it has the same path and so may be the same article.
    """
    total = least = sum(lengths)
    template: list[int] = []
    for other, same in zip(others, same_path, strict=True):
        shared = shared_blocks(own, other)
        size = sum(lengths[i] for i in shared)
        if size <= COPY_SHARE * total:
            return shared
        if size < least and not same:
            template, least = shared, size
    return template


def template_blocks(pages: DataFrame) -> DataFrame:
    """``page_id`` and the positions of the blocks that a page shares with its nearest neighbour."""

    @F.pandas_udf("array<int>")
    def shared(sums: pd.Series, lengths: pd.Series, others: pd.Series, same_path: pd.Series) -> pd.Series:
        rows = zip(sums, lengths, others, same_path, strict=True)
        return pd.Series([template_of(list(a), list(b), [list(o) for o in c], list(d)) for a, b, c, d in rows], dtype=object)

    outlines = _outline(pages).checkpoint()
    templates = _neighbours(outlines).withColumn("template", shared("sums", "lengths", "others", "same_path"))
    found = templates.where(F.size("template") > 0).select("host", "sums", "lengths", "template")
    return outlines.join(found.hint("rebalance"), ["host", "sums", "lengths"]).select("page_id", "template")


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages, all columns kept, with their main text as ``main_text`` (empty if there is none).

    Pages without URL, or alone on their host, have no neighbour and keep all their blocks.
    Rows with the same page_id are expected to be the same page.
    """
    shared_dir(pages.sparkSession)
    template = template_blocks(pages).select(F.col("page_id").alias("template_page"), "template").checkpoint()
    few = template.limit(BROADCAST_PAGES + 1).count() <= BROADCAST_PAGES
    template = template.dropDuplicates(["template_page"])
    rows = packed(pages, without=("main_text",), page_id=F.col("page_id"))
    joined = rows.join(F.broadcast(template) if few else template, F.col("page_id") == F.col("template_page"), "left")
    return joined.select("row.*", _text(F.col("row.html"), F.col("template")).alias("main_text"))


def _text(page: Column, template: Column) -> Column:
    @F.pandas_udf("string")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, templates in batches:
            yield pd.Series([_without(t, x) for t, x in zip(texts, templates, strict=True)], dtype=object)

    return kept(page, template)


def _without(page: str | None, template: object) -> str:
    found, marked, boxes = _parsed(page)
    gone = set() if template is None else set(template)
    if marked and gone:
        gone = _shared_boxes(found, gone, boxes)
    return "\n".join(block for place, block in enumerate(found) if place not in gone)


def _shared_boxes(found: list[str], shared: set[int], boxes: list[tuple[str, int, int]]) -> set[int]:
    """Blocks in boxes of an article whose name marks nothing but shared blocks.

    A box with the article's main heading stays, and so does everything if the other page may be a copy.
    """
    if sum(len(found[i]) for i in shared) > COPY_SHARE * sum(map(len, found)):
        return set()
    shared = shared - {i for name, first, end in boxes if name == "h1" for i in range(first, end)}
    own = list(accumulate((place not in shared for place in range(len(found))), initial=0))
    kept = {name for name, first, end in boxes if own[end] > own[first]}
    return {i for name, first, end in boxes if name not in kept for i in range(first, end)}


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its URL, main text and the length of that text."""
    pages = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
