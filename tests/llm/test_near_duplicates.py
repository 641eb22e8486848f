import random
import re

import numpy as np
import pytest

from layerflow.llm import near_duplicates
from layerflow.llm.near_duplicates import FREQUENCY_CELLS, Similarity, near_duplicate_groups, one_of_each_group, places, rarity_ranks


def brute_force(rows, rule):
    """Groups by comparing every pair of word-shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(rule.words, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= rule.percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                for k, g in group.items():
                    if g == max(a, b):
                        group[k] = min(a, b)
    return {i: (len(sets[i]), group[i]) for i in ids}


def made_up_rows(seed=5):
    rng = random.Random(seed)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    shared = [rng.choice(vocabulary) for _ in range(30)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one\x0btwo"), (5, "one two three"), (6, "x " * 60), (7, "x " * 90)]
    for base in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([5, 20, 80, 300]))]
        words[3:3] = shared if base % 3 == 0 else []
        for _ in range(rng.choice([1, 2, 6, 20])):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowd", [3, near_duplicates.CROWD])
@pytest.mark.parametrize("rule", [Similarity(4, 85), Similarity()])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, crowd, rule):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rows = made_up_rows()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), rule)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_force(rows, rule)


def test_other_columns_survive_and_null_ids_stay(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([("x", 1, text), ("y", 2, text), ("z", None, text), ("v", 3, None)], "class string, doc_id long, text string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["class"] for r in kept.collect()) == ["v", "x", "z"]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_of_a_few_dozen_documents_comes_late_in_the_order():
    rng = np.random.default_rng(3)
    frequencies = rng.poisson(120, FREQUENCY_CELLS)
    own, passage = rng.integers(0, 1 << 64, (2, 400), dtype=np.uint64)
    passage = passage[:60]
    frequencies[(passage >> np.uint64(44)).astype(int)] += 80
    ranks = rarity_ranks(frequencies)
    first = places(np.union1d(own, passage), ranks)[:75]
    assert not np.isin(places(passage, ranks), first).any()
    assert len(places(own, ranks)) == len(np.unique(places(own, ranks))) == 400
