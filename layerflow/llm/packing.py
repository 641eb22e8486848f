"""Pack tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a plan, so the plan is
made from at most ``capacity`` counts. It takes the longest length left and
looks up one, two or three lengths that exactly fill the gap, in indexes of all
sums of available lengths; where nothing fits exactly, the longest piece that
fits goes in first. Each combination is repeated as often as the counts allow.
Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.common import identified_texts, saved

PIECES = "piece int, start long, length long, ids_crc32 long"


#: Words of these characters (no controls, no white space, up to Latin-1) split into tokens' parts by ``PARTS``.
PLAIN = re.compile("[!-~¡-¬®-ÿ]+")
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordIds(dict):
    """Token ids of words as little-endian bytes, for a tokenizer that drops white space.

    Such a tokenizer handles each word on its own, so a word is tokenized once
    and then looked up. If the tokenizer also lowers the case, splits words by
    ``SPLIT`` and marks where a part ends, new plain words are split here and
    only their new parts are tokenized, all in one go. Beyond ``limit`` words
    the memory starts anew.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        mark = described["model"].get("end_of_word_suffix")
        rules = json.dumps([described["normalizer"], described["pre_tokenizer"]])
        self.in_parts = bool(mark) and json.dumps(SPLIT) in rules and "Lowercase" in rules
        if self.in_parts:
            self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(mark) for i in range(self.tokenizer.get_vocab_size())])

    def of_text(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").split()
        if new := {w for w in words if w not in self}:
            if len(self) + len(new) > self.limit:
                self.clear()
                new = set(words)
            self.learn(new)
        return b"".join(map(self.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        split, whole = {}, []
        for word in words:
            text = word.decode()
            if self.in_parts and "<|" not in text and PLAIN.fullmatch(text):
                split[word] = [part.encode() for part in PARTS.findall(text.lower())]
            else:
                whole.append(word)
        parts = list({part for own in split.values() for part in own if part not in self})
        ids = np.array(self.tokenizer.encode(b" ".join(parts).decode(), add_special_tokens=False).ids if parts else [], "<u4")
        bounds = [0, *(np.flatnonzero(self.ends[ids]) + 1)] if parts else [0]
        if len(bounds) == len(parts) + 1:
            self.update((part, ids[a:b].tobytes()) for part, a, b in zip(parts, bounds, bounds[1:], strict=False))
            for word, own in split.items():
                self[word] = b"".join(map(self.__getitem__, own))
        else:
            whole += split
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        self.update(zip(whole, (np.array(e.ids, "<u4").tobytes() for e in encoded), strict=True))


_KNOWN: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One memory of words for each Python worker; it outlives a task."""
    if path not in _KNOWN:
        _KNOWN[path] = WordIds(path)
    return _KNOWN[path]


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it where it exceeds ``capacity``.

    Adds task and rank: the piece is the task's rank-th of its length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, seen = word_ids(tokenizer_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in source:
            rows, documents = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = ids_of.of_text(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((k, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    documents.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            names = ("piece", "start", "length", "ids_crc32", "task", "rank")
            found = dict(zip(names, map(pa.array, columns), strict=True))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).take(pa.array(documents, pa.int64())), **found, "piece": found["piece"].cast(pa.int32())})

    return docs.mapInArrow(batches, f"doc_id {kind}, {PIECES}, task long, rank long")


def filling(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``."""
    if gap == 0 or left[gap]:
        return [gap] * (gap > 0)
    there = left[: gap + 1] > 0
    size = 1 << int(2 * gap + 1).bit_length()
    spectrum = np.fft.rfft(there, size)
    sums_of_two = np.fft.irfft(spectrum**2, size)[: gap + 1] > 0.5
    for first in np.flatnonzero(there & there[::-1])[::-1] if sums_of_two[gap] else ():
        if 2 * first != gap or left[first] > 1:
            return [int(first), int(gap - first)]
    for first in np.flatnonzero(there & sums_of_two[::-1])[::-1]:
        rest = gap - first
        for second in np.flatnonzero(there[: rest + 1] & there[: rest + 1][::-1])[::-1]:
            found = [int(first), int(second), int(rest - second)]
            if all(left[n] >= uses for n, uses in Counter(found).items()):
                return found
    return None


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first rank, uses, first sequence, offset.

    From its first rank on, ``uses`` pieces of a length stand side by side in
    one sequence, the next ``uses`` in the next one, and so on.
    """
    left, taken, sequences, steps = counts.copy(), np.zeros_like(counts), 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap and (exact := filling(left, gap)) is None:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    exact = []
                    break
                chosen.append(int(fitting[-1]))
                left[chosen[-1]] -= 1
                gap -= chosen[-1]
            chosen += exact if gap else []
            np.add.at(left, chosen[: len(chosen) - len(exact if gap else [])], 1)
            uses = Counter(chosen)
            times = min(left[n] // k for n, k in uses.items())
            offset = 0
            for n, k in uses.items():
                steps.append((n, taken[n], k, sequences, offset))
                offset += n * k
                taken[n] += k * times
                left[n] -= k * times
            sequences += times
    return np.array(sorted(steps), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    The tokenizer (a file of the tokenizers library) must drop white space. A
    null or empty text is a document of the end token alone. Repeated rows are
    packed each on its own. Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    found = saved(pieces(identified_texts(docs, id_col, text_col), tokenizer_path, capacity, end_id), "pieces")
    by_task = found.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = saved(by_task.withColumn("before", before), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    steps = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first_ranks, uses, sequences, offsets = steps.value.T
        keys = lengths << 48 | first_ranks
        for batch in source:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            step = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            turn, slot = np.divmod(rank - first_ranks[step], uses[step])
            kept = {n: batch.column(n) for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict({**kept, "sequence_id": sequences[step] + turn, "offset": offsets[step] + slot * length})

    ranked = found.join(starts.select("length", "task", "before"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank")
    )
    kind = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(batches, f"doc_id {kind}, {PIECES}, sequence_id long, offset long")
