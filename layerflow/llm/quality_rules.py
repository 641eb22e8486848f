"""Quality rules: counts from each text, and how much it resembles trusted text.

The resemblance is a log-likelihood ratio. Words and word pairs are hashed
into a fixed number of buckets; one multinomial over the buckets comes from
trusted documents, another from the whole corpus. A text scores the mean of
log(trusted / corpus) over its words and pairs, and stays if the score reaches
a threshold taken from the trusted documents' own scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import identified_texts, in_groups, map_texts
from layerflow.llm.words import hashed_words, shingles

BUCKETS = 1 << 16
#: The trusted multinomial's share; the corpus's own makes up the rest, so that no bucket is impossible.
BLEND = 0.95
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"


@dataclass(frozen=True)
class TargetModel:
    ratios: np.ndarray
    """log(trusted / corpus) of every bucket."""
    threshold: float


def buckets_of(words: np.ndarray) -> np.ndarray:
    return (np.concatenate([words, shingles(words, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count words and pairs of all texts by bucket: one row per bucket and task is shuffled."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in source:
            for _, texts in in_groups(batch.column(0).to_pylist()):
                words, bounds = hashed_words(texts)
                found = [buckets_of(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = docs.select("text").mapInArrow(batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy()] = rows["n"]
    return out


def middle(values: np.ndarray, counts: np.ndarray) -> float:
    """The median of ``values``, of which each occurs ``counts`` times."""
    order = np.argsort(values)
    ends = np.cumsum(counts[order])
    halves = np.searchsorted(ends, [(ends[-1] - 1) // 2, ends[-1] // 2], side="right")
    return float(values[order][halves].mean())


def fit(docs: DataFrame, trusted_ids: DataFrame, strictness: float = 7.0) -> TargetModel:
    """Build both multinomials and the threshold.

    The corpus side counts every whole text of ``docs`` (doc_id, text), the
    trusted side every one that ``trusted_ids`` (doc_id) names. One half of the
    trusted documents, by the hash of their ids, makes the multinomial. The
    other half shows how unseen good text scores: the threshold lies
    ``strictness`` robust standard deviations below its median, with scores
    counted to four decimals. With fewer than two trusted documents every text
    passes.
    """
    # Only ids travel to the texts; a shuffle would write every text to disk, twice.
    trusted = docs.join(F.broadcast(trusted_ids.select("doc_id")), "doc_id", "left_semi")
    learned = F.xxhash64("doc_id") % 2 == 0
    corpus, target = bucket_counts(docs), bucket_counts(trusted.where(learned))
    if not target.sum():
        return TargetModel(np.zeros(BUCKETS), -np.inf)
    ratios = np.log(1 - BLEND + BLEND * (target / target.sum()) / np.maximum(corpus / corpus.sum(), 1e-300))
    unseen = measure(trusted.where(~learned), TargetModel(ratios, -np.inf)).where("not base_failed")
    found = unseen.groupBy(F.round("score", 4).alias("score")).agg(F.count("*").alias("n")).toPandas()
    if found.empty:
        return TargetModel(ratios, -np.inf)
    scores, counts = found["score"].to_numpy(), found["n"].to_numpy()
    usual = middle(scores, counts)
    return TargetModel(ratios, usual - strictness * 1.4826 * middle(np.abs(scores - usual), counts))


def measured(texts: list[str | None], model: TargetModel) -> dict[str, list]:
    """The measures of each text, as lists by column."""
    out: dict[str, list] = {x.split()[0]: [] for x in MEASURES.split(", ")}
    for first, group in in_groups(texts):
        words, bounds = hashed_words(group)
        for k, data in enumerate(group):
            text, own = texts[first + k] or "", words[bounds[k] : bounds[k + 1]]
            lines = [x for x in data.split(b"\n") if x.strip()]
            n, repeated = len(own), repeated_words(own)
            failed = n < 50 or 100 * repeated > 50 * n
            score = float(model.ratios[buckets_of(own)].mean()) if n else 0.0
            row = (
                n,
                len(text) - sum(map(text.count, " \t\n\v\f\r")),
                sum(map(text.count, "#*$%&|<>")),
                len(lines) - len(set(lines)),
                repeated,
                failed,
                score,
                not failed and score >= model.threshold,
            )
            for values, value in zip(out.values(), row, strict=True):
                values.append(value)
    return out


def repeated_words(words: np.ndarray) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    windows = shingles(words, 3)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for k in range(3):
            twice[found + k] = True
    return int(twice.sum())


def measure(docs: DataFrame, model: TargetModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its doc_id and measures.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words and fails the base rules (under 50 words, or over half
    of the words in repeated three-word windows).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), lambda ids, texts: {"doc_id": ids, **measured(texts, model)}, f"doc_id {kind}, {MEASURES}")


def accepted(docs: DataFrame, model: TargetModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns; nothing is shuffled."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                yield batch.filter(pa.array(measured(batch.column(at).to_pylist(), model)["kept"]))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(batches, docs.schema)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled as good."""
    return labels.where("quality = 1").select("doc_id")


def fit_labelled(docs: DataFrame, labels: DataFrame) -> TargetModel:
    return fit(identified_texts(docs), trusted_documents(labels))
