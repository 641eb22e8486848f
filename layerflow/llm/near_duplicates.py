"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

All shingles have one global order, rare ones first. Two sets that are similar
enough must share a shingle among the first few of each (the prefix), so only
documents that meet there are compared. To compare them, the order is cut into
fragments: each pair's overlap is counted in every fragment on its own and
summed. Documents with equal sets are one class throughout.

Where a crowd of classes meets at one shingle (many near copies of one text,
say), they are not compared with each other but with one pivot, the class that
has most in common with the others. Classes linked to the pivot are connected.
Any other link in the crowd has an overlap that the pivot's shingles cannot
explain, so both sides also meet at a shingle that the pivot lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import bit_filter, identified_texts, in_groups, in_slices, saved
from layerflow.llm.components import components
from layerflow.llm.words import hashed_words, mixed, shingles

FREQUENCY_CELLS = 1 << 20
FILTER_BITS = 1 << 23
FRAGMENTS = 4
CROWD = 100


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles are linked from ``percent`` per cent of Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def linked(self, overlap: Column, a: Column, b: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (a + b)

    def prefix(self, size: int) -> int:
        return size - (self.percent * size + 99) // 100 + 1


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words has one, of all its words."""
    for _, group in in_groups(texts):
        words, bounds = hashed_words([x.lower() for x in group])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingles(words[a:b], min(size, b - a))) if b > a else words[:0]


def class_of(shingle_set: np.ndarray) -> int:
    """A number for the set as a whole."""
    return int((mixed(shingle_set).sum(dtype=np.uint64) ^ np.uint64(len(shingle_set))).astype(np.int64))


def classes_and_frequencies(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Read all texts once for two results.

    One is doc_id, n_shingles and class of every document; equal sets have
    equal classes. The other tells in how many documents, about, the shingles
    of each of ``FREQUENCY_CELLS`` hash ranges occur: the order of shingles
    needs no exact counts, only the same ones everywhere.
    """
    slices = 64
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, class long, slice long, counts binary"

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, np.uint32)
        id_type = None
        for batch in in_slices(source):
            numbers, classes, id_type = [], [], batch.column(0).type
            for s in shingle_sets(batch.column(1).to_pylist(), size):
                total[cell_of(s)] += 1
                numbers.append(len(s))
                classes.append(class_of(s))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_shingles": pa.array(numbers, pa.int64()), "class": pa.array(classes, pa.int64()), "slice": pa.nulls(len(classes), pa.int64()), "counts": pa.nulls(len(classes), pa.binary())})
        if id_type:
            none = pa.nulls(slices, pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": pa.nulls(slices, id_type), "n_shingles": none, "class": none, "slice": np.arange(slices), "counts": [x.tobytes() for x in np.split(total, slices)]})

    def added(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS // slices, np.uint32)
        for part in parts:
            for x in part.column("counts"):
                total += np.frombuffer(x.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    both = saved(docs.select("doc_id", "text").mapInArrow(batches, schema), "document-classes")
    counts = both.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(added, "slice long, counts binary")
    rows = sorted(counts.collect())
    frequencies = np.frombuffer(b"".join(bytes(r["counts"]) for r in rows), np.uint32) if rows else np.zeros(FREQUENCY_CELLS, np.uint32)
    return both.where("slice is null").select("doc_id", "n_shingles", "class"), frequencies


def cell_of(shingle_set: np.ndarray) -> np.ndarray:
    return (shingle_set >> np.uint64(44)).astype(np.int64)


def rarity_ranks(frequencies: np.ndarray) -> np.ndarray:
    """The rank of each cell when those with the fewest documents come first.

    A passage of a few dozen documents already lifts its cells above most
    others, however many documents there are, so it stays out of prefixes.
    """
    ranks = np.empty(len(frequencies), np.int64)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies))
    return ranks


def places(shingle_set: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The set's sorted places in the global order: by the rank of the cell, then by hash."""
    within = (shingle_set & np.uint64((1 << 44) - 1)) >> np.uint64(1)
    return np.sort(ranks[cell_of(shingle_set)] << 43 | within.view(np.int64))


def prefixes(docs: DataFrame, rule: Similarity, ranks: np.ndarray) -> DataFrame:
    """place, class, n: the first shingles of every distinct set."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(source):
            found, classes, sizes = [np.zeros(0, np.int64)], [], []
            for s in unseen(shingle_sets(batch.column(0).to_pylist(), rule.words), classes, seen):
                found.append(places(s, shared.value)[: rule.prefix(len(s))])
                sizes.append(len(s))
            counts = [len(x) for x in found[1:]]
            yield pa.RecordBatch.from_pydict({"place": np.concatenate(found), "class": np.repeat(np.array(classes, np.int64), counts), "n": np.repeat(np.array(sizes, np.int64), counts)})

    return docs.select("text").mapInArrow(batches, "place long, class long, n long")


def unseen(sets: Iterator[np.ndarray], classes: list[int], seen: set[int], wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Sets with words whose class is new to this task, as far as its memory of classes goes, and wanted."""
    for s in sets:
        own = class_of(s)
        if len(s) and own not in seen and (wanted is None or wanted[own % FILTER_BITS]):
            if len(seen) < 1 << 20:
                seen.add(own)
            classes.append(own)
            yield s


def fragments(docs: DataFrame, rule: Similarity, ranks: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """class, fragment, part: the places of wanted classes, cut where the global order is cut."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, wanted))
    cuts = np.arange(1, FRAGMENTS) * ((1 << 63) // FRAGMENTS)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(source):
            rows: list[tuple[int, int, np.ndarray]] = []
            classes: list[int] = []
            for s in unseen(shingle_sets(batch.column(0).to_pylist(), rule.words), classes, seen, shared.value[1]):
                own = places(s, shared.value[0])
                rows += [(classes[-1], k, part) for k, part in enumerate(np.split(own, np.searchsorted(own, cuts))) if len(part)]
            numbers, pieces, parts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"class": pa.array(numbers, pa.int64()), "fragment": pa.array(pieces, pa.int64()), "part": pa.array(parts, pa.list_(pa.int64()))})

    found = docs.select("text").mapInArrow(batches, "class long, fragment long, part array<long>")
    return saved(found.groupBy("class", "fragment").agg(F.first("part").alias("part")), "fragments")


def wanted_classes(classes: DataFrame) -> np.ndarray:
    return bit_filter(classes.select(F.col("class").alias("value")), FILTER_BITS)


def in_fragments(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` with part_a and part_b, a row for each fragment that holds any of b."""
    of_a = parts.select(F.col("class").alias("a"), "fragment", F.col("part").alias("part_a"))
    of_b = parts.select(F.col("class").alias("b"), "fragment", F.col("part").alias("part_b"))
    return pairs.join(of_b, "b").join(of_a, ["a", "fragment"], "left")


def overlap() -> Column:
    return F.sum(F.coalesce(F.size(F.array_intersect("part_a", "part_b")), F.lit(0)))


def members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("class"))


def prefix_length(rule: Similarity, n: Column) -> Column:
    return n - F.floor((rule.percent * n + 99) / 100) + 1


def class_links(docs: DataFrame, rule: Similarity, ranks: np.ndarray) -> DataFrame:
    """Links (a, b) between classes that connect all that belong together."""
    # A window, not a join with the places of several classes: the texts are read and their prefixes shuffled only once.
    there = Window.partitionBy("place")
    firsts = prefixes(docs, rule, ranks).select("*", F.min("class").over(there).alias("least"), F.max("class").over(there).alias("most"))
    met = saved(firsts.where("least <> most").select("place", "class", "n").distinct(), "met-prefixes")
    crowds = saved(met.groupBy("place").agg(F.count("*").alias("size")).where(F.col("size") > CROWD), "crowds")
    rest = F.col("n") - prefix_length(rule, F.col("n"))
    if not crowds.limit(1).count():
        return compared(docs, rule, ranks, met.select(F.lit(0).cast("long").alias("scope"), "place", "class", "n", rest.alias("rest"), F.lit(False).alias("near")))
    crowded = saved(met.join(crowds, "place"), "crowded-prefixes")
    links, scoped, small = crowd_links(docs, rule, ranks, crowded)
    hidden = crowded.groupBy("class").agg(F.count("*").alias("hidden"))
    plain = met.join(crowds, "place", "left_anti").join(hidden, "class", "left")
    plain = plain.select(F.lit(0).cast("long").alias("scope"), "place", "class", "n", (rest + F.coalesce("hidden", F.lit(0))).alias("rest"), F.lit(False).alias("near"))
    return links.union(compared(docs, rule, ranks, plain.union(scoped), small))


def compared(docs: DataFrame, rule: Similarity, ranks: np.ndarray, meetings: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Links among classes that meet at a place of one scope: rows scope, place, class, n, rest, near.

    ``rest`` says how many shingles two sets can share beyond the places where
    they meet. Classes that are both ``near`` the scope's pivot are connected
    already. ``more`` has further pairs (a, b, na, nb) to compare.
    """
    side = lambda x: meetings.select("scope", "place", F.col("class").alias(x), F.col("n").alias(f"n{x}"), F.col("rest").alias(f"rest_{x}"), F.col("near").alias(f"near_{x}"))
    alike = 100 * F.least("na", "nb") >= rule.percent * F.greatest("na", "nb")
    met = side("a").join(side("b"), ["scope", "place"]).where("a < b and not (near_a and near_b)").where(alike)
    pairs = met.groupBy("scope", "a", "b", "na", "nb", F.greatest("rest_a", "rest_b").alias("rest")).agg(F.count("*").alias("met"))
    pairs = pairs.where(rule.linked(F.col("met") + F.col("rest"), F.col("na"), F.col("nb"))).select("a", "b", "na", "nb")
    pairs = saved((pairs.union(more) if more else pairs).distinct(), "pairs")
    parts = fragments(docs, rule, ranks, wanted_classes(members(pairs)))
    sums = in_fragments(pairs, parts).groupBy("a", "b", "na", "nb").agg(overlap().alias("overlap"))
    return sums.where(rule.linked(F.col("overlap"), F.col("na"), F.col("nb"))).select("a", "b")


def crowd_links(docs: DataFrame, rule: Similarity, ranks: np.ndarray, crowded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare the classes of each crowd (place, class, n) with its pivot.

    Returns the links found, the places at which classes can still meet that
    the pivot does not connect (for ``compared``), and the pairs whose overlap
    the pivot may explain because one side is smaller than the pivot.
    """
    parts = fragments(docs, rule, ranks, wanted_classes(crowded.select("class")))
    exploded = parts.select("class", F.explode("part").alias("place"))
    common = exploded.groupBy("place").agg(F.count("*").alias("size")).where(F.col("size") > CROWD)
    central = exploded.join(common, "place").groupBy("class").agg(F.count("*").alias("common"))
    pivots = crowded.join(central, "class").groupBy("place").agg(F.max(F.struct("common", (-F.col("n")).alias("less"), "class")).alias("pivot"))
    pairs = crowded.join(pivots, "place").select(F.col("pivot.class").alias("a"), F.col("class").alias("b"), (-F.col("pivot.less")).alias("na"), F.col("n").alias("nb"))
    pairs = in_fragments(saved(pairs.where("a <> b").distinct(), "pivot-pairs"), parts)
    lacking = F.array_except("part_b", F.coalesce("part_a", F.array().cast("array<long>")))
    sums = pairs.groupBy("a", "b", "na", "nb").agg(overlap().alias("overlap"), F.array_sort(F.flatten(F.collect_list(lacking))).alias("lacking"))
    near = rule.linked(F.col("overlap"), F.col("na"), F.col("nb"))
    sums = saved(sums.select("a", "b", "na", "nb", "overlap", near.alias("near"), F.slice("lacking", 1, prefix_length(rule, F.col("nb")).cast("int")).alias("lacking")), "pivot-overlaps")
    scoped = sums.select(F.col("a").alias("scope"), F.explode("lacking").alias("place"), F.col("b").alias("class"), F.col("nb").alias("n"), (F.col("nb") - F.size("lacking")).alias("rest"), "near")
    smaller = sums.where("nb < na").select("a", F.col("b").alias("c"), F.col("nb").alias("nc"))
    least = smaller.groupBy("a").agg(F.min("nc").alias("least"))
    explained = lambda n: rule.linked(F.col("overlap"), F.col("nb"), F.col(n))
    open_ones = sums.where("not near").join(least, "a").where(explained("least")).select("a", "b", "nb", "overlap")
    small = open_ones.join(smaller, "a").where("b <> c").where(explained("nc")).select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("nb").alias("na"), F.col("nc").alias("nb"))
    return sums.where("near").select("a", "b"), scoped, small


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are connected by links of Jaccard similarity.

    A document's set holds the distinct shingles of its words, with A to Z in
    lower case; words are runs of characters other than ASCII white space. A
    document of fewer words has one shingle, of all of them. Documents without
    words (null or empty texts too) are linked with nothing.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the group). A null doc_id belongs to a group but never
    names it unless the group has no other.
    """
    docs = identified_texts(docs, id_col, text_col)
    classes, frequencies = classes_and_frequencies(docs, rule.words)
    groups = components(class_links(docs, rule, rarity_ranks(frequencies)))
    rooted = classes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least_id")).join(groups, F.col("class") == F.col("node"), "left")
    rooted = saved(rooted.select("class", "least_id", F.coalesce("root", "class").alias("root")), "rooted-classes")
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(names, "root").select("class", "component_id")
    wordless = classes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return classes.where("n_shingles > 0").join(named, "class").select("doc_id", "n_shingles", "component_id").union(wordless)


def one_of_each_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` whose doc_id names its group, with all their columns; rows without a doc_id stay."""
    groups = near_duplicate_groups(docs, rule)
    dropped = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
