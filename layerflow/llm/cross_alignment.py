"""Align the tokens that two tokenizers make of the same texts.

The tokens of both are intervals of a text's bytes. Sorted by where they
start, a running maximum of their ends tells where nothing reaches across:
there a group of tokens that cover the same bytes begins. Within a group
tokens are linked where their bytes overlap. How often two ids are linked
in the whole corpus then tells the usual partner of an id from a chance one.

No token reaches across a single space, so texts are cut there. Most of these
stretches occur again and again: each is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.byte_words import SPACES, byte_letters, parts, splitter
from layerflow.llm.common import identified_texts, in_groups, saved
from layerflow.llm.pieces import SPACE, piece_bytes

COUNTS = "n_a long, n_b long, n_groups long, n_links long"
#: A pair of ids is common if it makes up at least this part of all links, so there are no more common pairs than 2**18.
COMMON = 1 / (1 << 18)


#: A space that white space or the end follows; in texts without any, every space begins a stretch.
LOOSE = re.compile(f" (?![^{SPACES}])")
#: Where neither tokenizer has a token that reaches across, in any text.
BETWEEN = re.compile(f"(?<=[^{SPACES}{SPACE}])(?= [^{SPACES}{SPACE}])")


def stretches(text: str) -> list[str]:
    """Parts of a text whose tokens don't depend on the others, each without the space before it."""
    if not text:
        return []
    if SPACE in text or text[0] == " " or LOOSE.search(text):
        return [part[1:] for part in BETWEEN.split(" " + text)]
    return text.split(" ")


class ByteTokens(dict):
    """Token ids of words as little-endian bytes, up to ``limit`` words; special tokens' strings are plain text."""

    def __init__(self, path: str, limit: int = 100_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.limit, self.split, self.tokenize = limit, splitter(tokenizer.pre_tokenizer), tokenizer.model.tokenize
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        letters = set(byte_letters().values())
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.sizes = np.array([len(n) if letters.issuperset(n) else len(n.encode()) for n in names])

    def __missing__(self, word: str) -> bytes:
        ids = array("I", [token.id for token in self.tokenize(word.encode().decode("latin-1").translate(self.letters))]).tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, self.split(part))) for part in parts(text))


class Alignment(NamedTuple):
    """The tokens of a stretch; one that B doesn't give back has no groups."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    written: bytes = b""
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    links: bytes = b""
    """The number of each linked pair of ids, a * (size of B) + b, as 64-bit integers."""


SEPARATORS = (b"", b",", b"|", b";")


class Alignments(dict):
    """The alignment of each stretch of text.

    Twice ``limit`` of them are remembered: those met since the last time that so many were new, and those before.
    """

    def __init__(self, path_a: str, path_b: str, limit: int = 150_000):
        from sentencepiece import SentencePieceProcessor

        self.limit, self.a, self.b = limit, ByteTokens(path_a), SentencePieceProcessor(model_file=path_b)
        self.earlier: dict[str, Alignment] = {}
        self.bytes_b = piece_bytes(self.b)
        self.sizes = self.a.sizes, np.array([*map(len, self.bytes_b)])
        ids = range(max(map(len, self.sizes)))
        self.written = [s + b"%d" % i for s in SEPARATORS for i in ids]

    def of(self, texts: list[str]) -> list[Alignment]:
        found = [*map(self.get, texts)]
        new = []
        for i, text in enumerate(texts):
            if found[i] is None:
                if earlier := self.earlier.get(text):
                    self[text] = found[i] = earlier
                else:
                    new.append(i)
        for i, alignment in zip(new, self.aligned([texts[i] for i in new]), strict=True):
            found[i] = alignment
            if len(texts[i]) < 100:
                self[texts[i]] = alignment
        if len(self) > self.limit:
            self.earlier = dict(self)
            self.clear()
        return found

    def aligned(self, texts: list[str]) -> list[Alignment]:
        found = [Alignment()] * len(texts)
        # B puts the space before a stretch itself.
        of_b = self.b.encode(texts, num_threads=1)
        whole = [i for i, ids in enumerate(of_b) if b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + texts[i].encode()]
        if whole:
            of_a = [self.a.encode(" " + texts[i]) for i in whole]
            of_b = [of_b[i] for i in whole]
            ids = np.frombuffer(b"".join(of_a), np.uint32).astype(np.int64), np.fromiter(chain.from_iterable(of_b), np.int64)
            counts = [len(x) // 4 for x in of_a], [*map(len, of_b)]
            for i, alignment in zip(whole, align(ids, counts, self.sizes, self.written), strict=True):
                found[i] = alignment
        return found


@cache
def alignments(path_a: str, path_b: str) -> Alignments:
    """One pair of models for each Python worker; its memory of stretches outlives a task."""
    return Alignments(path_a, path_b)


def align(ids: tuple[np.ndarray, np.ndarray], counts: tuple[list[int], list[int]], sizes: tuple[np.ndarray, np.ndarray], written: list[bytes]) -> Iterator[Alignment]:
    """Align many texts at once: the ids of all on each side, and how many each text has; both cover the same bytes."""
    bytes_of = [own[side] for own, side in zip(sizes, ids, strict=True)]
    end = np.concatenate([*map(np.cumsum, bytes_of)])
    start = end - np.concatenate(bytes_of)
    of_b = np.repeat([False, True], [*map(len, ids)])
    text = np.concatenate([np.repeat(np.arange(len(n)), n) for n in counts])
    order = np.lexsort((of_b, start))
    start, end, of_b, text, token = start[order], end[order], of_b[order], text[order], np.concatenate(ids)[order]

    reach = np.maximum.accumulate(end)
    opens = np.append(True, start[1:] >= reach[:-1])
    group = np.cumsum(opens) - 1
    # Every start begins a stretch of bytes that one token of each side covers: the last one of that side so far.
    places = np.arange(len(start))
    last_a, last_b = (np.maximum.accumulate(np.where(own, places, 0)) for own in (~of_b, of_b))
    covered = np.append(start[1:] != start[:-1], True)
    links = (token[last_a[covered]] * len(sizes[1]) + token[last_b[covered]]).tobytes()
    link_ends = (np.cumsum(np.bincount(text[covered])) * 8).tolist()

    by_side = np.lexsort((of_b, group))
    new_side = np.append(True, of_b[by_side][1:] != of_b[by_side][:-1])
    own_text = text[by_side]
    first = np.append(True, own_text[1:] != own_text[:-1])
    separator = np.where(first, 0, np.where(~new_side, 1, np.where(of_b[by_side], 2, 3)))
    strings = [*map(written.__getitem__, (separator * (len(written) // len(SEPARATORS)) + token[by_side]).tolist())]
    ends = np.append(np.flatnonzero(first)[1:], len(strings)).tolist()
    at = link_at = 0
    for n_a, n_b, n_groups, until, link_until in zip(*counts, np.bincount(text[opens]).tolist(), ends, link_ends, strict=True):
        yield Alignment(n_a, n_b, n_groups, b"".join(strings[at:until]), links[link_at:link_until])
        at, link_at = until, link_until


def linked(docs: DataFrame, path_a: str, path_b: str, with_groups: bool) -> DataFrame:
    """Align every text: doc_id, the counts, groups_sha256, and its linked pairs of ids with their number of links."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        known, n = alignments(path_a, path_b), len(texts)
        cut = [stretches(text.decode()) for text in texts]
        bounds = np.cumsum([0, *map(len, cut)])
        distinct = pa.array(chain.from_iterable(cut), pa.large_string()).dictionary_encode()
        at = distinct.indices.to_numpy()
        found = known.of(distinct.dictionary.to_pylist()) or [Alignment()]
        *numbers, written, links = zip(*found, strict=True)
        numbers = np.array([*numbers, [len(x) // 8 for x in links]], np.int64)
        sums = lambda values: np.diff(np.append(0, np.cumsum(values))[bounds])
        whole = sums(numbers[2][at] == 0) == 0
        counts = [sums(own[at]) * whole for own in numbers]
        groups = [b";".join(map(written.__getitem__, at[i:j].tolist())) if own else b"" for i, j, own in zip(bounds, bounds[1:], whole, strict=False)]

        # The links of all stretches of the texts that have tokens, each with its text.
        text = np.repeat(np.arange(n), np.diff(bounds))
        text, at = text[whole[text]], at[whole[text]]
        sizes = numbers[3][at]
        first = np.cumsum(numbers[3]) - numbers[3]
        places = np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        size = len(known.sizes[0]) * len(known.sizes[1])
        keys, uses = np.unique(np.repeat(text, sizes) * size + np.frombuffer(b"".join(links), np.int64)[places], return_counts=True)
        owners, pairs = np.divmod(keys, size)
        lists = {"pairs": pairs, "uses": uses.astype(np.int32)}
        ends = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": ids,
                **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts, strict=True)),
                "groups_sha256": [hashlib.sha256(own).hexdigest() if own else "" for own in groups],
                "groups": [own.decode() if with_groups else "" for own in groups],
                **{name: pa.ListArray.from_arrays(ends, values) for name, values in lists.items()},
            }
        )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for first, texts in in_groups(batch.column(1).to_pylist()):
                yield rows(batch.column(0).slice(first, len(texts)), texts)

    return docs.mapInArrow(batches, f"doc_id {kind}, {COUNTS}, groups_sha256 string, groups string, pairs array<long>, uses array<int>")


def pair_counts(links: DataFrame, size_b: int) -> DataFrame:
    """How many links of the corpus hold each pair of ids, and whether no pair of its B id has more."""
    counts = (
        links.select(F.explode(F.arrays_zip("pairs", "uses")).alias("link"))
        .groupBy(F.col("link.pairs").alias("pair"))
        .agg(F.sum("link.uses").alias("count"))
    )
    counts = saved(counts, "pair-counts").withColumn("b", F.col("pair") % size_b)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def cross_aligned(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text, and weigh the links by the whole corpus.

    ``path_a`` is a byte-level BPE tokenizer of the tokenizers library, which
    gets a space before each text; ``path_b`` is a SentencePiece BPE model,
    which adds that space itself. Strings of special tokens are plain text. A
    text that is null or empty, or that B doesn't give back byte by byte, has no
    tokens: its numbers are 0 and its groups ''. Repeated rows are aligned each
    on its own and all count. An empty table gives an empty result.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose ids are
    linked as often as any pair with the same B id), count_sum (over the links,
    how often their ids are linked in the corpus), groups_sha256, and with
    ``with_groups`` also groups.

    Common pairs, of which there can't be many, are looked up in each task; the
    links of the other pairs are matched by a join, in which no pair is frequent.
    """
    from sentencepiece import SentencePieceProcessor

    spark = docs.sparkSession
    size_b = SentencePieceProcessor(model_file=path_b).vocab_size()
    links = saved(linked(identified_texts(docs, id_col, text_col), path_a, path_b, with_groups).withColumn("row", F.monotonically_increasing_id()), "linked-ids")
    counts = saved(pair_counts(links, size_b), "judged-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") >= max(2, total * COMMON)).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(common[name].to_numpy() for name in ("pair", "count", "best")))

    def look_up(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, best = (np.append(column, np.array(-1, column.dtype)) for column in shared.value)
        for batch in source:
            pairs, uses = (batch.column(name).flatten().to_numpy() for name in ("pairs", "uses"))
            bounds = batch.column("pairs").offsets.to_numpy() - batch.column("pairs").offsets[0].as_py()
            at = np.searchsorted(known[:-1], pairs)
            there = known[at] == pairs
            sums = [np.append(0, np.cumsum(there * values[at] * uses.astype(np.int64))) for values in (best, often)]
            rest = np.append(0, np.cumsum(~there))[bounds].astype(np.int32)
            lists = {name: pa.ListArray.from_arrays(rest, values[~there]) for name, values in (("pairs", pairs), ("uses", uses))}
            n_best, count_sum = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "n_best": n_best, "count_sum": count_sum, **lists})

    looked_up = saved(links.select("row", "pairs", "uses").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, uses array<int>"), "common-links")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "uses")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.uses").alias("uses"))
    found = rare.join(counts, "pair").select("row", (F.col("best").cast("long") * F.col("uses")).alias("n_best"), (F.col("count") * F.col("uses")).alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").unionAll(found).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else [])]
    return links.drop("pairs", "uses").join(sums, "row").select(names)
