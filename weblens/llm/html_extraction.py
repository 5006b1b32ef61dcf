"""Main text of web pages: by markup where a page marks its article, else by what its host repeats."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import fresh_folder

#: Words in a row that several pages of a host must share to count as boilerplate.
RUN_WORDS = 6
#: Pages of a host that one task compares; the runs of a host with more are dealt over all tasks.
GROUP_PAGES = 2000

_HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>|<svg\b.*?</svg\s*>|<(script|style|template|noscript|iframe)\b.*?(?:</\1\s*>|$)", re.S | re.I)
#: A page's head, once scripts and styles are gone. It ends where something else than its own elements begins.
_HEAD = re.compile(r"<head\b(?:[^<]|<(?:/?(?:title|meta|link|base)\b|!))*(?:</head\s*>)?|<title\b.*?</title\s*>", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
#: Elements that never hold the article's text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "object", "video", "audio"}
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_NAME_PARTS = re.compile(r"[-_\d]+|(?<=[a-z])(?=[A-Z])")
#: A class, id or role marks such an element if it is one of these words, or joins one with words for containers:
#: "related" and "related-posts" do, "related-work" doesn't.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner cookie cookies consent notice alert popup "
    "modal nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead comment comments disqus replies share sharing social related "
    "newsletter subscribe login search contentinfo complementary".split())
_CONTAINER_WORDS = set(
    "area articles bar block bottom box button buttons container form global icons inner item items left links list main outer panel posts primary right "
    "secondary section signup site slot stories thread top unit user widget wrap wrapper".split())
_BLOCK = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_SPACE = {"br", "td", "th", "img", "input", "option"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are followed throughout a page; others only while they are left out.
_FOLLOWED = (_BLOCK | _ASIDE | {"td", "th", "caption"}) - _VOID
_CELL = {"td", "th", "caption", "table"}
_ROW = {"tr", "td", "th", "caption"}
#: What a start tag ends, as end tags may be omitted, and what keeps elements around it open.
_ENDS = {
    **dict.fromkeys(
        (_FOLLOWED | {"hr"}) - {"html", "body", "caption", "button", "select", "textarea", "object", "video", "audio"}, ({"p"}, _FOLLOWED - {"p"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"} | _CELL), "dt": ({"dt", "dd", "p"}, {"dl"} | _CELL), "dd": ({"dt", "dd", "p"}, {"dl"} | _CELL),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}), "tr": (_ROW, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_ROW | {"tbody", "thead", "tfoot"}, {"table"}))}


def _is_aside(attributes: str) -> bool:
    """Whether a tag's class, id or role says that the element isn't part of the text."""
    for values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = {w.lower() for w in _NAME_PARTS.split(name) if w}
            if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _CONTAINER_WORDS:
                return True
    return False


def _still_open(elements: list[str], end: str, name: str) -> int:
    """How many of the open ``elements``, outermost first, stay open at the start or end tag ``name``."""
    if end:
        return len(elements) - 1 - elements[::-1].index(name) if name in elements else len(elements)
    ended, kept = _ENDS.get(name, (set(), _FOLLOWED))
    stay = len(elements)
    for i in range(len(elements) - 1, -1, -1):
        if elements[i] in ended:
            stay = i
        elif elements[i] in kept:
            break
    return stay


def read_page(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside menus, adverts and the like, and whether they are those of a marked article."""
    html = _HEAD.sub("", _HIDDEN.sub("", html))
    blocks: dict[bool, list[str]] = {True: [], False: []}
    parts: list[str] = []
    elements: list[str] = []
    inside, skipped, at = 0, None, 0  # skipped: place in elements of the one that is left out

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks[inside > 0].append(text)
        parts.clear()

    for tag in _TAG.finditer(html):
        if skipped is None:
            parts.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:  # a declaration
            continue
        end, name = tag[1], tag[2].lower()
        followed = name in _FOLLOWED or (skipped is not None and name == elements[skipped])
        if followed or name == "hr":
            stay = _still_open(elements, end, name)
            own_end = end and stay == skipped
            del elements[stay:]
            if skipped is not None and stay <= skipped:
                skipped = None
                if own_end:
                    continue
        if skipped is not None:
            if followed and not end and not tag[0].endswith("/>"):
                elements.append(name)
            continue
        if followed and not end:
            elements.append(name)
        if not end and name not in _VOID and (name in _ASIDE or ("=" in tag[3] and name not in ("html", "body", "article", "main") and _is_aside(tag[3]))):
            close()
            if not followed:
                elements.append(name)
            skipped = len(elements) - 1
        elif name in _BLOCK:
            close()
            if name in ("article", "main"):
                inside = max(0, inside + (-1 if end else 1))
        elif name in _SPACE:
            parts.append(" ")
    if skipped is None:
        parts.append(html[at:])
    close()
    return (blocks[True], True) if blocks[True] else (blocks[False], False)


def repeated_words(pages: list[list[str]], run: int = RUN_WORDS) -> list[np.ndarray]:
    """For each page's words whether they lie in ``run`` words that a page with other content has too.

    The streams of all pages are joined, each ended by a word of its own, and
    their suffixes are ordered by doubling the length that counts. Pages equal
    in every word count as one.
    """
    copies = {tuple(p): i for i, p in reversed(list(enumerate(pages)))}
    numbers: dict[str, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for i, p in enumerate(pages) for w in (*p, f" {i}")], dtype=np.int64)
    ends = np.cumsum([len(p) + 1 for p in pages])
    page = np.repeat([copies[tuple(p)] for p in pages], [len(p) + 1 for p in pages])
    rank, length = words, 1
    while length < run:
        step = min(length, run - length)
        after = np.append(rank[step:], np.full(step, -1))
        rank = np.unique(rank * (int(rank.max()) + 2) + after + 1, return_inverse=True)[1]
        length += step
    order = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    several = np.maximum.reduceat(page[order], starts) != np.minimum.reduceat(page[order], starts)
    again = np.flatnonzero(several[rank])
    cover = np.bincount(again, minlength=len(words) + 1) - np.bincount(np.minimum(again + run, len(words)), minlength=len(words) + 1)
    covered = np.cumsum(cover)[:-1] > 0
    return [covered[e - 1 - len(p) : e - 1] for e, p in zip(ends, pages)]


def _without(blocks: list[str], gone: np.ndarray) -> str:
    """The text of a page's blocks without those of which every word is ``gone``; no sentence is cut."""
    kept, at = [], 0
    for block in blocks:
        end = at + block.count(" ") + 1
        if not gone[at:end].all():
            kept.append(block)
        at = end
    return "\n".join(kept)


def _unique_text(pages: pd.DataFrame) -> pd.DataFrame:
    """The texts of a host's pages without the blocks that its pages repeat."""
    words = [[w for b in page for w in b.split(" ")] for page in pages["blocks"]]
    texts = [_without(page, gone) for page, gone in zip(pages["blocks"], repeated_words(words))]
    return pd.DataFrame({"page_id": pages["page_id"], "url": pages["url"], "text": texts})


def _unique_text_of_large_hosts(pages: DataFrame, kind: str) -> DataFrame:
    """What ``_unique_text`` gives for each host of ``pages`` (page_id, url, host, blocks), with no host in one task.

    The suffixes of all pages are dealt by host and first RUN_WORDS words, so
    equal runs meet wherever their pages are. Equal ones are combined in each
    task before that, and only the places of repeated runs return to a page.
    Pages equal in every word count as one.
    """
    pages = pages.withColumn("content", F.unhex(F.md5(F.array_join("blocks", " "))))
    words = pages.groupBy("host", "content").agg(F.first(F.array_join("blocks", " ")).alias("text")).select("host", "content", F.split("text", " ").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - RUN_WORDS + 1)
    suffixes = (
        words.where(F.size("words") >= RUN_WORDS).select("host", "content", "words", F.explode(starts).alias("start"))
        .select("host", "content", "start", F.unhex(F.md5(F.array_join(F.slice("words", F.col("start"), RUN_WORDS), " "))).alias("run"))
    )
    repeated = suffixes.groupBy("host", "run").agg(F.min("content").alias("one"), F.max("content").alias("other")).where("one <> other").select("host", "run")
    places = suffixes.join(repeated, ["host", "run"], "left_semi").groupBy("host", "content").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for blocks, found in zip(batch["blocks"], batch["starts"]):
                gone = np.zeros(sum(b.count(" ") + 1 for b in blocks), dtype=bool)
                if found is not None:
                    gone[(np.asarray(found)[:, None] - 1 + np.arange(RUN_WORDS)).ravel()] = True
                texts.append(_without(blocks, gone))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return pages.join(places, ["host", "content"], "left").select("page_id", "url", "blocks", "starts").mapInPandas(cut, kind)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each row of ``pages`` (page_id, url, html).

    The text is that of the page's article or main element, without menus,
    forms, adverts and the like inside it: a line for each block, character
    references decoded, white space as single spaces. Pages that mark no such
    element are compared with others of their host, and blocks are left out if
    all their words lie in long runs that those have too. A null or empty page has an empty text.
    All rows are returned, repeated ones too; other columns are ignored.
    """
    spark = pages.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_page(h.as_py() or "") for h in batch.column("html")]
            texts = ["\n".join(b) if sure or not b else None for b, sure in found]
            blocks = [None if sure or not b else b for b, sure in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(blocks, pa.list_(pa.string()))],
                names=["page_id", "url", "text", "blocks"])

    kind = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    folder = fresh_folder(spark, "pages")
    pages.select("page_id", "url", "html").mapInArrow(read, f"{kind}, blocks array<string>").write.parquet(folder)
    read_pages = spark.read.parquet(folder)
    unmarked = read_pages.where("text is null").withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)))
    large = unmarked.groupBy("host").count().where(F.col("count") > GROUP_PAGES).select("host")
    compared = (
        unmarked.join(large, "host", "left_anti").groupBy("host").applyInPandas(_unique_text, kind)
        .unionByName(_unique_text_of_large_hosts(unmarked.join(large, "host", "left_semi"), kind))
    )
    return read_pages.where("text is not null").select("page_id", "url", "text").unionByName(compared)


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` of ``folder``, with its length in characters."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
