import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from layerflow.llm.packing import pack, plan


def first_fit_decreasing(counts, capacity):
    gaps = []
    for n in np.repeat(np.arange(capacity + 1), counts)[::-1]:
        at = next((i for i, gap in enumerate(gaps) if gap >= n), None)
        if at is None:
            gaps.append(capacity - n)
        else:
            gaps[at] -= n
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = 64
    counts = np.zeros(capacity + 1, np.int64)
    counts[1:] = rng.integers(0, [1, 2, 5, 50, 500, 3][seed] + 1, capacity)
    steps = plan(counts, capacity)
    filled = {}
    for n in range(1, capacity + 1):
        own = steps[steps[:, 0] == n]
        for rank in range(counts[n]):
            _, first, uses, sequence, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            turn, slot = divmod(rank - first, uses)
            filled.setdefault(sequence + turn, []).append((offset + slot * n, n))
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
    assert len(filled) <= 1.002 * first_fit_decreasing(counts, capacity)


def test_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    odd = ["é", "J̌", "Σίσυφος", "it's", "<|endoftext|>x", "a\x1cb", " ", "ﬁ1234", "don't!!", "日本語", "İ"]
    texts = [None, "", " \n ", "one", *(rng.choice([" ", "\n", "\t"]).join(rng.choice(odd) for _ in range(rng.choice([3, 40, 900]))) for _ in range(40))]
    rows = [(i if i % 9 else None, t, 7) for i, t in enumerate(texts)] * 2
    capacity = 256
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i, k, at, len(ids[at : at + capacity]), zlib.crc32(np.array(ids[at : at + capacity], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:5]) for r in found)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in found)
    for (s, a, n), (t, b, _) in zip(places, places[1:], strict=False):
        assert b == (a + n if s == t else 0) and a + n <= capacity


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
