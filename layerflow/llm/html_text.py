"""The main text of web pages, by what the pages of a host have in common.

Tokens are opening tags and text blocks, each in its place of the markup.
Tokens of one host with equal occurrence vectors (the same pages, as often on
each) form a class. A class is valid when it is large, spans at least half of
the host's pages, and keeps its order on them, nested in the slots of other
classes. Valid classes are the host's template. What is left between its tokens
are the slots; their text is the page's main text, except in regions such as
menus, footers, adverts and comments. A page that marks its article keeps all
of it, however many pages of the host share it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text; a header or footer of the page, not of the article's title.
APART = frozenset("head nav footer aside form button select menu dialog".split())
#: Whole names in class, id or role of menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
NAMES_APART = frozenset(
    "ad ads adbox ad-box ad-container ad-slot advert advertisement advertising adverts alert announcement banner breadcrumb breadcrumbs comment comments "
    "comment-form comment-list commentlist comments-area complementary consent contentinfo cookie cookie-banner cookie-consent cookie-notice cookies dialog "
    "disqus feedback footer form gdpr login main-menu main-navigation masthead menu modal nav nav-menu navbar navigation newsletter notice "
    "notification popup promo promoted promotion recommended related related-posts replies reply respond search share share-buttons sharing sidebar signup "
    "site-footer site-navigation social social-share sponsor sponsored subscribe subscription teaser toolbar topbar widget".split()
)
#: Of these, the ones that an id may state inside an article; other ids there are anchors of its sections.
NAMES_COMMENTS = frozenset("comment-form comment-list commentlist comments comments-area disqus respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMES_MAIN = frozenset("main main-content maincontent".split())
#: What a place in the markup is in: an element apart from main text, one named so, one that holds main text.
IN_APART, IN_NAMED, IN_MAIN = 1, 2, 4
#: A valid class has at least so many tags and words, on at least so many different pages and this share of the host's.
LEAST_TOKENS, LEAST_PAGES, SHARE = 3, 3, 0.5
#: The share of its pages on which a valid class may be out of order.
DISORDER = 0.1


@lru_cache(1 << 16)
def region(tag: str, attributes: str, around: int) -> int:
    """What the inside of an element is in, given what is ``around`` it.

    Names decide neither about article, main, heading and inline elements nor about the whole page.
    """
    if tag in INLINE or tag in HEADINGS or tag in ("html", "body"):
        return around
    if tag in APART or tag == "header" and not around & IN_MAIN:
        return around | IN_APART
    if tag == "main":
        return around & ~IN_NAMED | IN_MAIN
    if tag == "article":
        return around | IN_MAIN
    apart, names = set(), set()
    for name, *values in ATTRIBUTES.findall(attributes):
        own = set("".join(values).lower().split())
        names |= own
        apart |= own & (NAMES_COMMENTS if around & IN_MAIN and name.lower() == "id" else NAMES_APART)
    return around | (IN_NAMED if apart else 0) | (IN_MAIN if names & NAMES_MAIN else 0)


@lru_cache(1 << 16)
def tag_token(role: str) -> int:
    return token(role, "")


def token(role: str, words: str) -> int:
    value = xxhash.xxh3_64_intdigest(f"{role}\n{words}".encode("utf-8", "replace"))
    return value - (value >> 63 << 64)


def parsed(page: str) -> tuple[list[tuple[int, int]], list[tuple[int, str]], bool]:
    """Read a page.

    Returns its tokens in their order, each with its number of words (0: a
    tag), every block of main text with the place of its token, and whether the
    page marks its main text as such.

    If a page marks its main text as such, only blocks there count. A header
    inside marked main text belongs to it, others do not. An article in a region
    named as apart counts only on a page without any other text.
    """
    open_tags: list[tuple[str, int, str]] = []
    found: list[tuple[int, str, int]] = []
    tokens: list[tuple[int, int]] = []
    text: list[str] = []
    place, role, at = 0, "", 0

    def end_block() -> None:
        if text and (words := " ".join(html.unescape("".join(text)).split())):
            found.append((len(tokens), words, place))
            tokens.append((token(role, words), words.count(" ") + 1))
        text.clear()

    def close(to: int) -> None:
        nonlocal place, role
        _, before, above = open_tags[to - 1] if to else ("", 0, "")
        if before != place:
            end_block()
        place, role = before, above
        del open_tags[to:]

    for m in MARKUP.finditer(page):
        if not place & IN_APART and m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            text.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if m[2]:
            if (to := next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)) is not None:
                close(to)
        elif tag not in VOID:
            if tag not in INLINE:
                if (to := next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] not in INLINE), None)) is not None:
                    if open_tags[to][0] == "p" or open_tags[to][0] == tag == "li":
                        close(to)
                place = region(tag, m[4], place)
                role = f"{role}/{tag}"
                tokens.append((tag_token(role), 0))
            open_tags.append((tag, place, role))
    if not place & IN_APART:
        text.append(page[at:])
    end_block()
    for wanted in (IN_MAIN, 0, IN_MAIN | IN_NAMED):
        if own := [(i, words) for i, words, place in found if place == wanted]:
            return tokens, own, bool(wanted & IN_MAIN)
    return tokens, [], False


def occurrences(pages: DataFrame) -> DataFrame:
    """Each token of each page once: how often it occurs there, where first, and its number of words."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            row, found = [], [(np.zeros(0, np.int64),) * 4]
            for i, (tokens, words) in enumerate(zip(batch.column("tokens"), batch.column("words"), strict=True)):
                own, first, times = np.unique(tokens.values.to_numpy(), return_index=True, return_counts=True)
                found.append((own, first, times, words.values.to_numpy()[first]))
                row.append(np.full(len(own), i))
            rows = pa.array(np.concatenate([np.zeros(0, np.int64), *row]))
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host").take(rows), batch.column("page").take(rows), *columns], ["host", "page", "token", "first", "times", "words"])

    return pages.mapInArrow(batches, "host string, page long, token long, first long, times long, words long")


def classes(pages: DataFrame) -> DataFrame:
    """host, class, n_pages and tokens (in their order, with their words) of all large classes that span enough of their host.

    The exclusive or of a hash for each page and number of occurrences stands for the vector.
    """
    sizes = pages.groupBy("host").agg(F.count("*").alias("of")).where(F.col("of") >= LEAST_PAGES)
    vector = F.bit_xor(F.xxhash64("page", "times")).alias("class")
    tokens = occurrences(pages).groupBy("host", "token").agg(F.count("*").alias("n_pages"), vector, F.avg("first").alias("place"), F.max("words").alias("words"))
    wide = tokens.where(F.col("n_pages") >= LEAST_PAGES).join(sizes, "host").where(F.col("n_pages") >= SHARE * F.col("of"))
    found = wide.groupBy("host", "class", "n_pages").agg(F.sort_array(F.collect_list(F.struct("place", "token", "words"))).alias("tokens"), F.sum(F.greatest("words", F.lit(1))).alias("size"))
    return found.where(F.col("size") >= LEAST_TOKENS).drop("size")


def out_of_order(tokens: list[int], places: dict[int, tuple[int, int]], sizes: dict[int, int]) -> set[int]:
    """Classes whose tokens a page does not hold in their order, within one slot of every class around them.

    ``places`` gives the class of a token and its place there, ``sizes`` the number of tokens of a class.
    """
    bad: set[int] = set()
    around: list[list[int]] = []
    for own, place in (places[t] for t in tokens if t in places):
        at = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == own), len(around))
        bad.update(c for c, _ in around[at + 1 :])
        del around[at + 1 :]
        if at == len(around):
            around.append([own, 0])
        if place != around[at][1]:
            bad.add(own)
        around[at][1] = place + 1
        if place + 1 == sizes[own]:
            around.pop()
    return bad | {c for c, _ in around}


def templates(pages: DataFrame) -> DataFrame:
    """host and template: the text tokens of its valid classes.

    Of a class out of order, texts that are large by themselves remain as classes of their own.
    """
    found = saved(classes(pages), "token-classes")
    with_text = found.where(F.exists("tokens", lambda t: t["words"] > 0)).select("host").distinct()
    frames = found.join(with_text, "host", "left_semi").groupBy("host").agg(F.collect_list(F.struct("class", F.col("tokens.token").alias("tokens"))).alias("frame"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[dict, dict]] = {}
        for batch in source:
            hosts, bad = [], []
            for i, host in enumerate(batch.column("host").to_pylist()):
                if host not in known:
                    frame = batch.column("frame")[i].as_py()
                    known[host] = {t: (c["class"], n) for c in frame for n, t in enumerate(c["tokens"])}, {c["class"]: len(c["tokens"]) for c in frame}
                own = out_of_order(batch.column("tokens")[i].as_py(), *known[host])
                hosts += [host] * len(own)
                bad += own
            yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "class": pa.array(bad, pa.int64())})

    bad = pages.select("host", "tokens").join(frames, "host").mapInArrow(batches, "host string, class long").groupBy("host", "class").agg(F.count("*").alias("bad"))
    valid = F.coalesce("bad", F.lit(0)) <= DISORDER * F.col("n_pages")
    texts = found.join(bad, ["host", "class"], "left").select("host", valid.alias("valid"), F.explode("tokens").alias("t"))
    return texts.where((F.col("t.words") >= LEAST_TOKENS) | F.col("valid") & (F.col("t.words") > 0)).groupBy("host").agg(F.collect_set("t.token").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by line feeds; character references are decoded and
    white space inside a block becomes one space. A null page, and one without
    main text, has an empty text. Pages without a host in their url have no
    template. Rows that repeat are pages of their own, but equal markup counts
    once for the template of its host.
    """
    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]+)", 1))
    source = pages.select("page_id", "url", F.nullif(host, F.lit("")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def texts(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [parsed(page) for page in batch.column("html").to_pylist()]
            columns = {n: batch.column(n) for n in ("page_id", "url", "host", "page")}
            columns["text"] = pa.array(["\n".join(words for _, words in own) for _, own, _ in found], pa.string())
            columns["places"] = pa.array([[i for i, _ in own] for _, own, _ in found], pa.list_(pa.int32()))
            columns["marked"] = pa.array([marked for _, _, marked in found], pa.bool_())
            columns["tokens"] = pa.array([[t for t, _ in tokens] for tokens, _, _ in found], pa.list_(pa.int64()))
            columns["words"] = pa.array([[n for _, n in tokens] for tokens, _, _ in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, host string, page long, text string, places array<int>, marked boolean, tokens array<long>, words array<int>"
    extracted = saved(source.withColumn("page", F.xxhash64("html")).mapInArrow(texts, schema), "page-texts")
    different = extracted.where("host is not null").select("host", "page", "tokens", "words").dropDuplicates(["host", "page"])
    template = saved(templates(saved(different, "different-pages")), "templates")
    blocks = F.arrays_zip(F.split("text", "\n").alias("words"), F.col("places"))
    slots = F.filter(blocks, lambda b: ~F.array_contains("template", F.get("tokens", b["places"])))
    text = F.when(F.col("template").isNull() | F.col("marked") | (F.col("text") == ""), F.col("text")).otherwise(F.array_join(F.transform(slots, lambda b: b["words"]), "\n"))
    return extracted.join(template, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
