import hashlib
import random
from collections import Counter

import pytest

from layerflow.llm import queries, repeated_spans
from layerflow.llm.repeated_spans import without_repeats


def brute_force(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    out = []
    for t in data:
        covered = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                covered[i : i + size] = b"\1" * size
        kept = bytes(b for b, c in zip(t, covered, strict=True) if not c)
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((len(t), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed, size):
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "the", "ab", "x", "日本", "lorem", "7"])
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(size // 2) for _ in range(3)]
    texts = [None, "", "short", "short", "a" * (3 * size), "ab" * size, prose(size), prose(4000)]
    for _ in range(40):
        texts.append(prose(rng.randrange(size)) + rng.choice(passages)[rng.randrange(20) :] + prose(rng.randrange(size)))
    texts += [texts[-1], texts[-1], texts[-2] + "!"]
    return texts


@pytest.mark.parametrize("crowd", [2, repeated_spans.CROWD])
@pytest.mark.parametrize("size", [12, 60, 400])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, size, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    texts = made_up_texts(size, size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: tuple(r)[1:] for r in without_repeats(docs, size).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, size)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = without_repeats(spark.createDataFrame([(None, "x" * 10), (None, "y" * 10 + "é")], schema), 10, with_text=True).collect()
    assert sorted(r["kept"] for r in rows) == ["x" * 10, "y" * 10 + "é"]


def test_long_periodic_texts(spark):
    texts = ["a" * 1_000_000, "ab" * 300_000 + "tail", "once " + "xyz" * 200]
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_text=True)
    assert [(r["n_removed"], r["kept"]) for r in sorted(found.collect())] == [(1_000_000, ""), (600_000, "tail"), (600, "once ")]


def test_query_returns_what_remains(spark, tmp):
    passage = "".join(f"{i} " for i in range(200))
    texts = ["one " + passage, "two " + passage, "alone"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp}/documents.parquet")
    found = sorted(queries.texts_without_repeats(spark, tmp).select("doc_id", "kept").collect())
    assert [tuple(row) for row in found] == [(0, "one"), (1, "two"), (2, "alone")]
