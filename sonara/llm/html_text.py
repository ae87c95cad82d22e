"""Main text of web pages by deducing each host's template.

Pages of one host come from a few templates.  Every element (by its path of tags, and by each
of its names) and every text block has an occurrence vector: how often it is on each of the
host's pages.  Tokens with equal vectors form an equivalence class.  A class with elements
that many different pages share was printed by a template, and so were its texts: those on all
pages of the host, those of one layout only, and those nested in a part that repeats.

What the template did not print is the page's own.  It also fills menus, adverts and reader
comments, which no vector tells from an article; these are known by their tags and names.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that must share a class before it counts as template.
HOST_PAGES = 12

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"[0-9]+")

CONTAINERS = set("html body main article section div nav header footer aside form table tr td ul ol dl blockquote".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd br hr pre figure figcaption thead tbody tfoot th caption address "
                          "fieldset legend details summary option button label".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in class, id or role, that mark what is not the article.
ASIDE_TAGS = set("nav footer aside form button menu dialog head".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices "
                  "alert newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header comment "
                  "comments reply replies related share sharing social popup modal complementary contentinfo search login".split())
#: Names among these that no article part has as its subject.
ALWAYS_ASIDE = set("nav navbar navigation sidebar breadcrumb breadcrumbs footer contentinfo complementary".split())
#: Words that may follow one of the other names.  Before any other word it is a subject, as in ``share-price``.
PARTS = set("area articles bar block box button buttons card container content count form group icons inner item items "
            "left line link links list main message module now outer overlay panel post posts right row section signup "
            "slot stories thread title toolbar top bottom unit widget widgets wrap wrapper zone".split())
#: Words before one of these names that make it say what a layout has, or that it heads the article.
LAYOUT_WORDS = set("no has with without hide show".split())
HEADED = set("article entry post content story page".split())


@lru_cache(100_000)
def names_aside(names: str, in_article: bool) -> bool:
    """Whether class, id or role say that an element is not part of the article."""
    for name in names.split():
        words = [word.lower() for word in _WORD.findall(name)]
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word in ASIDE_NAMES and before not in LAYOUT_WORDS and not (
                    word == "header" and (in_article or before in HEADED)) and (
                    word in ALWAYS_ASIDE or not after or after in PARTS or after in ASIDE_NAMES):
                return True
    return False


class Block(NamedTuple):
    """A text block: whether it is aside, whether it is a heading, and where its container begins."""

    text: str
    aside: bool
    heading: bool
    container: int


def read_blocks(page: str) -> tuple[list[Block], Counter[str]]:
    """Text blocks in page order, and how often each element is there.

    Unclosed and stray tags are tolerated: a closing tag ends everything opened inside its
    element, and does nothing if that is not open.  An element that is aside by its name only,
    but holds the main heading and most of the text, is a layout and not aside; so is a form
    that holds most of the text.
    """
    texts: list[str] = []
    asides: list[int] = []  # elements around the text that are aside
    places: list[tuple[bool, int]] = []  # heading, container
    elements: Counter[str] = Counter()
    open_: list[tuple[str, str, int, int, bool, int]] = []  # tag, path, asides, first text, maybe a layout, place in the page
    layouts: list[tuple[int, int]] = []
    depth: dict[str, int] = {}
    pieces: list[str] = []
    headings: list[int] = []
    in_heading = False

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            texts.append(text)
            asides.append(open_[-1][2] if open_ else 0)
            places.append((in_heading, open_[-1][5] if open_ else 0))

    def close() -> str:
        tag, _, _, first, maybe, _ = open_.pop()
        depth[tag] -= 1
        if maybe and (tag == "form" or headings and headings[-1] >= first):
            layouts.append((first, len(texts)))
        return tag

    for match in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = match.groups()
        if text:
            pieces.append(html.unescape(text) if "&" in text else text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS or tag in ASIDE_TAGS:
            end_block()
            in_heading = not closing and tag in HEADINGS
        if closing:
            while depth.get(tag) and close() != tag:
                pass
            continue
        if tag in ("h1", "main"):
            headings.append(len(texts))
        if (tag in CONTAINERS or tag in ASIDE_TAGS) and not attributes.endswith("/"):
            names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))) if attributes else ""
            in_article = bool(depth.get("article"))
            by_tag = tag in ASIDE_TAGS or (tag == "header" and not in_article)
            by_name = not by_tag and tag not in ("html", "body", "main") and names_aside(names, in_article)
            path = f"{open_[-1][1] if open_ else ''}/{tag}"[-200:]
            elements[path] += 1
            for name in set(_DIGITS.sub("", names).split()):
                elements[f"{tag}.{name}"] += 1
            open_.append((tag, path, (open_[-1][2] if open_ else 0) + (by_tag or by_name), len(texts),
                          by_name or tag == "form", match.start()))
            depth[tag] = depth.get(tag, 0) + 1
    end_block()
    while open_:
        close()
    if layouts:
        half = sum(map(len, texts)) / 2
        for first, last in layouts:
            if sum(map(len, texts[first:last])) > half:
                asides[first:last] = [n - 1 for n in asides[first:last]]
    return [Block(text, n > 0, *place) for text, n, place in zip(texts, asides, places)], elements


def text_id(text: str) -> int:
    """Repeatable 62-bit number of a text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") >> 2


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, token``: text that the host's templates print.

    Occurrence vectors are compared by a sum of random numbers, one per page, times counts.
    Copies of one article share its texts too, so the pages of a class must differ in their
    longest text; 64 bits, one set by each such text, tell about how many there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, list] = {}
            for host, number, page in zip(*(batch[c].to_pylist() for c in ("host", "number", "html"))):
                blocks, elements = read_blocks(page or "")
                own = Counter(block.text for block in blocks if not block.aside)
                if not own:
                    continue
                bit = 1 << text_id(max(own, key=lambda text: (len(text), text))) % 64
                for is_text, tokens in ((True, own), (False, elements)):
                    for token, n in tokens.items():
                        row = seen.setdefault((host, token, is_text), [0, 0, 0])
                        row[0] += 1
                        row[1] = (row[1] + number * n) % 2**61
                        row[2] |= bit
            columns = [list(c) for c in zip(*((host, text_id(token), is_text, n, vector, bits - (bits >> 63 << 64))
                                              for (host, token, is_text), (n, vector, bits) in seen.items()))] or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (
                pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()))],
                ["host", "token", "is_text", "pages", "vector", "longest"])

    numbered = pages.select("host", "html", F.pmod(F.xxhash64("page_id", "url"), F.lit(2**40)).alias("number"))
    tokens = (numbered.mapInArrow(run, "host string, token long, is_text boolean, pages long, vector long, longest long")
              .groupBy("host", "token", "is_text").agg(
                  F.sum("pages").alias("pages"), F.pmod(F.sum(F.col("vector").cast("decimal(38,0)")), F.lit(2**61).cast(
                      "decimal(38,0)")).alias("vector"), F.bit_or("longest").alias("longest")))
    shared = tokens.where((F.col("pages") >= HOST_PAGES) & (F.bit_count("longest") >= HOST_PAGES // 2))
    # The texts of a class are all on the same pages, so a page's length bounds the list.
    return shared.groupBy("host", "pages", "vector").agg(
        F.bool_or(~F.col("is_text")).alias("has_elements"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts")
    ).where("has_elements").select("host", F.explode("texts").alias("token"))


def main_text(page: str, printed: set[int]) -> str:
    """All text blocks that are neither aside nor printed by the template, joined by spaces.

    A heading that many pages share, such as ``Ingredients``, belongs to the article if text of
    the page's own follows it in the same container and other such text comes before it.
    """
    blocks = [block for block in read_blocks(page)[0] if not block.aside]
    if not printed:
        return " ".join(block.text for block in blocks)
    own = [text_id(block.text) not in printed for block in blocks]
    kept, begun = [], False
    for i, block in enumerate(blocks):
        heads = block.heading and begun and any(own[i + 1:i + 2]) and blocks[i + 1].container == block.container
        if own[i] or heads:
            kept.append(block.text)
        begun = begun or own[i]
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out.  Character references are decoded, white space in a block becomes
    one space, and blocks are joined by one space; nothing else is dropped.  A null or empty
    page gives an empty text.  Pages without a host in their ``url`` form one group.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = host_templates(pages)

    # A host with more pages than an average task is dealt out to several, each with its template.
    # There are fewer such hosts than tasks.
    usual = max(1, pages.count() // int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    large = F.broadcast(pages.groupBy("host").count().where(F.col("count") > usual).select(
        "host", F.ceil(F.col("count") / usual).alias("shares")))
    shares = F.coalesce("shares", F.lit(1))
    pages = pages.join(large, "host", "left").withColumn("share", F.pmod(F.xxhash64("page_id", "url"), shares))
    templates = templates.join(large, "host", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))

    # Each task reads a host's template once, ahead of the pages.
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in pages.select("page_id", "url", "html").dtypes]
    rows = pages.select("host", "share", F.lit(None).cast("long").alias("token"), "page_id", "url", "html").union(
        templates.select("host", "share", "token", *nothing))
    rows = rows.repartition("host", "share").sortWithinPartitions("host", "share", F.col("token").asc_nulls_last())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template_of, printed = None, set()
        for batch in batches:
            places, texts = [], []
            for i, (host, token, page) in enumerate(zip(*(batch[c].to_pylist() for c in ("host", "token", "html")))):
                if host != template_of:
                    template_of, printed = host, set()
                if token is None:
                    places.append(i)
                    texts.append(main_text(page or "", printed))
                else:
                    printed.add(token)
            kept = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept["page_id"], kept["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
