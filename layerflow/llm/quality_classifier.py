"""A quality classifier made of two compression dictionaries.

One dictionary holds passages of good texts, the other of bad ones. A text is
compressed with each, piece by piece, so that only the dictionary and the piece
itself help. The difference of the two sizes over the larger one tells which
kind of text it resembles. A logistic curve turns this into a probability; it
also takes how well the text compresses and how long it is, because repetition
shrinks a text with either dictionary and short texts say little.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import identified_texts, map_texts, saved

PIECE = 1024
PASSAGE = 256
PASSAGES = 256
FEATURES = ("difference", "ratio", "log_size")


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        return out

    def __getstate__(self) -> dict:
        return {"bad": self.bad, "good": self.good}

    def features(self, text: str | None) -> tuple[float, float, float]:
        data = (text or "").encode("utf-8", "replace")
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self.compressors)
        return (bad - good) / max(bad, good, 1), good / max(len(data), 1), float(np.log(max(len(data), 1)))


@dataclass(frozen=True)
class Classifier:
    dictionaries: Dictionaries
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(expanded((features - self.mean) / self.spread) @ self.weights, -30, 30)))


def expanded(z: np.ndarray) -> np.ndarray:
    """A constant, the standardised features within four deviations, and their products."""
    z = np.clip(z, -4, 4)
    products = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
    return np.column_stack([np.ones(len(z)), z, *products])


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curvature, x.T @ (y - p) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Classifier | None:
    """Learn from at most ``max_labelled`` rows of ``labels`` (doc_id, quality 0 or 1), those with the smallest hashes.

    A quarter of them gives the dictionaries' passages: up to ``PASSAGES``
    documents of each label, one passage of each, from a place set by the
    document's hash. The others calibrate the curve. Returns None unless both
    labels occur in both parts.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id").alias("place"))
    chosen = chosen.distinct().orderBy("place", "doc_id", "quality").limit(max_labelled)
    texts = saved(identified_texts(docs).join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    begin = F.pmod(F.shiftright("place", 2), F.greatest(F.length("text") - PASSAGE + 1, F.lit(1))).cast("int") + 1
    passages = texts.where("pmod(place, 4) = 0 and text <> ''").select("quality", "place", F.substr("text", begin, F.lit(PASSAGE)).alias("passage"))
    found = [
        [r["passage"] for r in passages.where(F.col("quality") == q).orderBy("place", "passage").limit(PASSAGES).collect()] for q in (0, 1)
    ]
    if not all(found):
        return None
    dictionaries = Dictionaries(*("\n".join(x).encode("utf-8", "replace").ljust(8) for x in found))
    rest = texts.where("pmod(place, 4) <> 0")
    rows = compared(rest.select(F.col("quality").alias("doc_id"), "text"), dictionaries).toPandas()
    if rows["doc_id"].nunique() < 2:
        return None
    x = rows[list(FEATURES)].to_numpy()
    mean, spread = x.mean(0), x.std(0) + 1e-9
    return Classifier(dictionaries, mean, spread, logistic_weights(expanded((x - mean) / spread), rows["doc_id"].to_numpy(float)))


def compared(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """The features of every text of ``docs`` (doc_id, text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(ids, texts: list[str | None]) -> dict:
        features = pd.DataFrame([dictionaries.features(t) for t in texts], columns=FEATURES)
        return {"doc_id": ids, **{n: features[n].to_numpy() for n in FEATURES}}

    return map_texts(docs, rows, f"doc_id {kind}, {', '.join(f'{n} double' for n in FEATURES)}")


def score(docs: DataFrame, classifier: Classifier | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the probability that the text is good, for every row of ``docs``.

    Whole texts are compressed. A null text is an empty one, which scores as
    its features say. Without a classifier every text scores 0.5.
    """
    docs = identified_texts(docs, id_col, text_col)
    if classifier is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(ids, texts: list[str | None]) -> dict:
        features = np.array([classifier.dictionaries.features(t) for t in texts])
        return {"doc_id": ids, "score": classifier.probabilities(features)}

    return map_texts(docs, rows, f"doc_id {kind}, score double")
