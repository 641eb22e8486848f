import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from layerflow.llm import lm_scoring
from layerflow.llm.attention import AttentionModel, digit_chances, initial_weights, windows
from layerflow.llm.queries import text_likelihoods


def plain_base_scores(rows):
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total = sum(counts.values())
    log = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    return {i: (len(own), sum(counts[w] > 0 for w in own), total, sum(map(log, own))) for i, own in tokens.items()}


@pytest.mark.parametrize("frequent", [50, lm_scoring.FREQUENT_WORDS])
def test_scores_of_a_whole_table(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want, found = plain_base_scores(rows), text_likelihoods(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3])
        assert r["score"] < 0


def test_attention_learns_and_scores_each_id_once():
    rng = np.random.default_rng(1)
    texts = [np.cumsum(rng.integers(1, 3, n)) % 50 + 50 for n in rng.integers(1, 90, 400)]
    counts = np.bincount(np.concatenate(texts), minlength=101)
    model = AttentionModel(initial_weights(101), digit_chances(counts))
    unigram = model.log_probabilities(texts[300:], 100)
    chances = np.log10((counts + 0.1) / (counts + 0.1).sum())
    assert np.allclose(unigram, [chances[t].sum() for t in texts[300:]], rtol=1e-3)
    inputs, targets, _ = windows(texts[:300], 100)
    for _ in range(5):
        model.train(inputs, targets)
    assert model.log_probabilities(texts[300:], 100).sum() > 0.7 * unigram.sum()
    changed = [np.append(t, 60) for t in texts[300:]]
    assert (model.log_probabilities(changed, 100) < model.log_probabilities(texts[300:], 100)).all()


def test_every_block_is_learnt_from(spark):
    tokenizer = lm_scoring.Tokenizer("", 101, 99, 100)
    texts = [np.arange(i, i + 40) % 90 for i in range(30)]
    docs = spark.createDataFrame([(bytearray(t.astype(tokenizer.kind).tobytes()),) for t in texts], "ids binary").coalesce(1)
    start = AttentionModel(initial_weights(101), digit_chances(np.bincount(np.concatenate(texts), minlength=101)))
    start.weights["output"] += 0.1 * np.random.default_rng(2).normal(size=start.weights["output"].shape).astype(np.float32)
    found = lm_scoring.averaged(docs, start, tokenizer)
    changed = (found.weights["embedding"] != start.weights["embedding"]).any(1)
    assert set(np.flatnonzero(changed)) >= {int(i) for t in texts for i in t[:-1]}


def test_rare_ids_keep_what_one_task_learnt(spark):
    tokenizer = lm_scoring.Tokenizer("", 101, 99, 100)
    start = AttentionModel(initial_weights(101), digit_chances(np.ones(101)))
    start.weights["output"] += 0.1
    start.weights["output"][:, ::2] -= 0.2
    rare, common = (bytearray(np.array(x).astype(tokenizer.kind).tobytes()) for x in ([7, 8] * 20, [1, 2] * 20))
    one_a_task = lambda rows: spark.createDataFrame(spark.sparkContext.parallelize([(x,) for x in rows], len(rows)), "ids binary")
    alone, among = (lm_scoring.averaged(one_a_task(rows), start, tokenizer) for rows in ([rare], [rare] + [common] * 3))
    assert (alone.weights["embedding"][7] != start.weights["embedding"][7]).any()
    assert np.allclose(among.weights["embedding"][7], alone.weights["embedding"][7], atol=1e-6)
    assert (among.weights["embedding"][50] == start.weights["embedding"][50]).all()


def test_odd_rows(spark):
    from pyspark.sql import functions as F

    tokenizer = lm_scoring.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 49408, 49406, 49407)
    schema = "doc_id long, text string, score string"
    assert lm_scoring.score(spark.createDataFrame([], schema), F.lit(True), tokenizer).count() == 0
    rows = [(None, "a b"), (1, None), (1, None), (2, ""), (3, "a " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], schema)
    assert sorted(r["n_tokens"] for r in lm_scoring.score(docs, F.lit(True), tokenizer).collect()) == [1, 1, 1, 3, 50_001]
    assert {r["n_known"] for r in lm_scoring.score(docs, F.lit(False), tokenizer).collect()} == {0}
