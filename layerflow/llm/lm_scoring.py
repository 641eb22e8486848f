"""Score texts with two language models learnt from the corpus.

The base model is the smoothed frequency of whole words. The other is a causal
self-attention model over subword ids (``attention``). Both rest on counts of
all training texts. The attention weights are learnt in rounds: every task
trains on all blocks of its share of these texts, starting from common weights,
and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.attention import WIDTH, AttentionModel, digit_chances, initial_weights, windows
from layerflow.llm.common import in_groups, saved
from layerflow.llm.packing import word_ids
from layerflow.llm.words import hashed_words

ROUNDS = 2
#: Words in the table that every task holds; the counts of rarer ones are joined.
FREQUENT_WORDS = 1 << 17
#: Stands for the end of a text among the hashes of words.
END = 1


@dataclass(frozen=True)
class Tokenizer:
    """A file of the tokenizers library that drops white space, and the ids put before and after a text."""

    path: str
    size: int
    start: int
    end: int

    @property
    def kind(self) -> str:
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def encode(self, text: str | None) -> bytes:
        return np.append(np.frombuffer(word_ids(self.path).of_text(text or ""), "<u4"), self.end).astype(self.kind).tobytes()

    def ids(self, encoded: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(x, self.kind).astype(np.int64) for x in encoded]


def words_with_ends(texts: list[bytes]) -> pa.ListArray:
    """The hashes of each text's words in lower case (A to Z only), and an end after them."""
    words, bounds = hashed_words([t.lower() for t in texts])
    with_ends = np.insert(words.view(np.int64), bounds[1:], END)
    return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(with_ends))


def runs(texts: list[np.ndarray], ids: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Cut a list of texts where about ``ids`` ids are full, so that arrays over a run stay small."""
    full = np.cumsum([len(t) for t in texts]) // ids
    return pairwise([0, *(np.flatnonzero(np.diff(full)) + 1), len(texts)] if texts else [])


def tokenized(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` (doc_id, text, in_training) with ids and hashed words for texts, written once for both later passes."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            own = batch.column(1).to_pylist()
            for first, texts in in_groups(own):
                part = batch.slice(first, len(texts))
                ids = [tokenizer.encode(t) for t in own[first : first + len(texts)]]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(ids, pa.binary()), words_with_ends(texts)], ["doc_id", "in_training", "ids", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.mapInArrow(batches, f"doc_id {kind}, in_training boolean, ids binary, words array<long>"), "tokenized-texts")


def gathered(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Counts of words (kind word) and ids (kind id) by batch, of all texts."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros(tokenizer.size, np.int64)
        for batch in source:
            own = tokenizer.ids(batch.column(1).to_pylist())
            for first, end in runs(own):
                ids += np.bincount(np.concatenate(own[first:end]), minlength=len(ids))
            yield rows("word", *np.unique(batch.column(0).flatten().to_numpy(), return_counts=True))
        used = np.flatnonzero(ids)
        yield rows("id", used, ids[used])

    def rows(kind: str, values, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(values), pa.string()), "value": pa.array(values, pa.int64()), "n": pa.array(counts, pa.int64())})

    return saved(docs.select("words", "ids").mapInArrow(batches, "kind string, value long, n long"), "language-counts")


def averaged(docs: DataFrame, model: AttentionModel, tokenizer: Tokenizer) -> AttentionModel:
    """One round: train on all texts in every task, then average the weights.

    An id's embedding counts by how often the id was seen, all else by the number of blocks.
    """
    slices = 16
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel({n: x.copy() for n, x in shared.value.weights.items()}, shared.value.chances)
        squares, seen, times = own.no_squares(), 0, np.zeros(tokenizer.size, np.int64)
        for batch in source:
            texts = tokenizer.ids(batch.column(0).to_pylist())
            for first, end in runs(texts):
                inputs, targets, _ = windows(texts[first:end], tokenizer.start)
                own.train(inputs, targets, squares)
                seen += len(inputs)
                times += np.bincount(inputs.ravel(), minlength=len(times))
        if seen:
            rows = np.concatenate([x.reshape(-1, WIDTH) for x in own.weights.values()])
            times = np.append(times, np.full(len(rows) - len(times), seen))
            yield pa.RecordBatch.from_pydict({"slice": np.arange(slices), "times": [x.tobytes() for x in np.array_split(times, slices)], "part": [x.tobytes() for x in np.array_split(rows, slices)]})

    def mean(key: tuple, found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for batch in found:
            for n, part in zip(batch.column("times").to_pylist(), batch.column("part").to_pylist(), strict=True):
                n, part = np.frombuffer(n, np.int64), np.frombuffer(part, np.float32).reshape(-1, WIDTH)
                total, seen = total + part * n[:, None].astype(float), seen + n
        # what no task has seen is the same in all of them
        mean = np.where(seen[:, None] > 0, total / np.maximum(seen, 1)[:, None], part)
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "times": [seen.tobytes()], "part": [mean.astype(np.float32).tobytes()]})

    schema = "slice long, times binary, part binary"
    rows = sorted(docs.select("ids").mapInArrow(batches, schema).groupBy("slice").applyInArrow(mean, schema).collect())
    if not rows:
        return model
    flat = np.frombuffer(b"".join(bytes(r["part"]) for r in rows), np.float32)
    ends = np.cumsum([x.size for x in model.weights.values()])
    parts = np.split(flat, ends[:-1])
    return AttentionModel({n: p.reshape(x.shape).copy() for (n, x), p in zip(model.weights.items(), parts, strict=True)}, model.chances)


def attention_model(docs: DataFrame, found: DataFrame, tokenizer: Tokenizer) -> AttentionModel:
    counts = np.zeros(tokenizer.size, np.int64)
    for row in found.where("kind = 'id'").groupBy("value").agg(F.sum("n").alias("n")).collect():
        counts[row["value"]] = row["n"]
    model = AttentionModel(initial_weights(tokenizer.size), digit_chances(counts))
    for _ in range(ROUNDS):
        model = averaged(docs, model, tokenizer)
    return model


def score(docs: DataFrame, in_training: Column, tokenizer: Tokenizer) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows where ``in_training`` holds.

    Tokens of the base model are words (runs of characters other than ASCII
    white space, A to Z in lower case) and one end for each text. A null text
    is an empty one: an end alone. Returns one row per row of ``docs``: doc_id,
    n_tokens, n_known (seen in training), train_tokens, base_score and score,
    both log10 probabilities.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), in_training.alias("in_training"))
    docs = tokenized(docs, tokenizer)
    learnt = docs.where("in_training")
    found = gathered(learnt, tokenizer)
    counts = saved(found.where("kind = 'word'").groupBy(F.col("value").alias("word")).agg(F.sum("n").alias("c")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    sizes = {r["size"]: r["n"] for r in counts.groupBy(F.floor(F.log2("c")).alias("size")).agg(F.count("*").alias("n")).collect()}
    least = next((s for s in sorted(sizes) if sum(n for k, n in sizes.items() if k >= s) <= FREQUENT_WORDS), 62)
    frequent = counts.where(F.col("c") >= 2**least).toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["c"].to_numpy(np.int64), attention_model(learnt, found, tokenizer)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, c, model = shared.value
        logs = np.log10(np.append(c, 0) + 0.5)
        row = TaskContext.get().partitionId() << 40
        for batch in source:
            ids = tokenizer.ids(batch.column(2).to_pylist())
            for first, end in runs(ids):
                own, size = batch.column(1).slice(first, end - first), end - first
                words, text = own.flatten().to_numpy(), np.repeat(np.arange(size), own.value_lengths())
                at = np.searchsorted(known, words)
                there = np.append(known, 0)[at] == words if len(known) else np.zeros(len(words), bool)
                bounds = np.searchsorted(text[~there], np.arange(size + 1))
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": row + np.arange(size),
                        "doc_id": batch.column(0).slice(first, size),
                        "n_tokens": np.bincount(text, minlength=size),
                        "n_known": np.bincount(text[there], minlength=size),
                        "logs": np.bincount(text[there], logs[at[there]], size).astype(float),
                        "score": model.log_probabilities(ids[first:end], tokenizer.start),
                        "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words[~there])),
                    }
                )
                row += size

    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, logs double, score double, rare array<long>"
    scored = saved(docs.select("doc_id", "words", "ids").mapInArrow(batches, schema), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("c") < 2**least), "word", "left")
    rest = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("c").alias("rare_known"))
    per_token = float(np.log10(total["tokens"] + 0.5 * (total["distinct"] + 1)))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        "score",
    )
