"""Secrets in texts, judged by who else owns them.

Patterns find credentials with a known shape or next to a telling word. Other
long random-looking tokens are candidates too. Every value is counted over the
whole corpus by the distinct repositories and owners that hold it: a value that
many owners copied is an example from some documentation; one that stays with
few owners looks live. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.common import saved

ASSIGN = """(?i:(password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
BARE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "bare")
#: A value with this many owners is a copied example.
WIDELY_COPIED = 3
MASK = "[secret]"
#: So many matches of a text are placed together; appending to one array for all would copy it at every match.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, kind: str, pattern: str, value_group: int = 0) -> Column:
    """All matches in order, as structs of start, rank of the kind, end, kind and value.

    Positions are code points. They add up the lengths of what lies between
    the matches and of the matches before, block by block.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"),
        found.alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    blocks = bound(pieces, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda first: F.slice(all_, first, BLOCK)))
    spans = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(spans).alias("spans")), add)
        return bound(placed, lambda own: F.struct(own["at"].alias("at"), F.concat(state["blocks"], F.array(own["spans"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("blocks"))
    placed = F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(spans))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def candidates(docs: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    """doc_id, row, owner, repository, base (credentials by pattern) and bare (other random-looking tokens) of every row."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(owner_col).cast("string").alias("owner"), F.col(repository_col).cast("string").alias("repository"))
    found = rows.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("text").alias("text_hash"),
        "owner",
        "repository",
        F.filter(matches(F.col("text"), "assign", ASSIGN, 2), lambda s: F.length(s["value"]) >= 8).alias("assign"),
        matches(F.col("text"), "access", ACCESS).alias("access"),
        matches(F.col("text"), "hex", HEX).alias("hex"),
        F.filter(matches(F.col("text"), "bare", BARE), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]")).alias("bare"),
    )
    found = saved(found, "secret-candidates").withColumn("base", F.concat("assign", "access", "hex"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.withColumn("bare", F.filter("bare", apart))


def judged_values(found: DataFrame, widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """doc_id, text_hash, row, span, owners, repositories and live for every candidate of ``found``."""
    spans = found.select("doc_id", "text_hash", "row", "owner", "repository", F.explode(F.concat("base", "bare")).alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
    holders = (
        spans.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    live = F.greatest("owners", "repositories") < widely_copied
    return spans.join(holders, "value_hash").select("doc_id", "text_hash", "row", "span", "owners", "repositories", live.alias("live"))


def scan(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """Report the secrets of every row of ``docs`` (doc_id, text, owner, repository).

    Credentials found by pattern are always reported; other tokens only if
    they look live. Rows without an owner or repository count as held by
    nobody. A null text has no secrets. Returns doc_id, n_assign, n_access,
    n_hex, base_sha256 (of the pattern spans as kind:start:end), spans (all),
    n_live and n_copied (candidates by judgement).
    """
    found = candidates(docs, owner_col, repository_col)
    judged = judged_values(found).groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == "bare"), F.col("span"))).alias("added"),
        F.count_if("live").alias("n_live"),
        F.count_if(~F.col("live")).alias("n_copied"),
    )
    size = lambda name: F.size(name).cast("long").alias(f"n_{name}")
    return found.join(judged, "row", "left").select(
        "doc_id",
        size("assign"),
        size("access"),
        size("hex"),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def masked(docs: DataFrame, owner_col: str = "source", repository_col: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced by a mark, where it was found.

    Copied examples and all other text stay as they are, also where a word
    equals some secret. Rows that repeat are masked alike, a null text stays
    null, and an empty table gives an empty one. Only texts in which a pattern
    matches are joined with the secrets.
    """
    suspect = F.coalesce(F.col("text").rlike("|".join((ASSIGN, ACCESS, HEX, BARE))), F.lit(False))
    live = judged_values(candidates(docs.where(suspect), owner_col, repository_col)).where("live")
    key = ["doc_id", "text_hash"]
    value = live.select(*key, (F.col("span.end") - F.length("span.value")).alias("start"), F.col("span.end").alias("end")).distinct()
    before = F.max("end").over(Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    pieces = value.withColumn("from", F.coalesce(before, F.lit(0)))
    apart = F.when(F.col("start") >= F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("length")))
    marks = pieces.groupBy(F.struct(*key).alias("key")).agg(F.array_sort(F.collect_list(apart)).alias("gaps"), F.max("end").alias("tail"))
    rows = docs.where(suspect).select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    text = F.col("doc.text")
    kept = F.transform("gaps", lambda g: F.concat(F.substring(text, g["from"] + 1, g["length"]), F.lit(MASK)))
    clean = F.concat(F.array_join(kept, ""), F.substring(text, F.col("tail") + 1, F.length(text)))
    both = rows.join(marks, rows["key"].eqNullSafe(marks["key"]), "left")
    found = both.select(F.col("doc").withField("text", F.when(F.col("tail").isNull(), text).otherwise(clean)).alias("doc")).select("doc.*")
    return docs.where(~suspect).union(found)
