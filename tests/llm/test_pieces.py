import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from layerflow.llm.pieces import PieceModel, encoded

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "e", "th", " ", "  ", "     ", "é", "日", "本", "▁", "\n", "\t", "<s>", "\x00", "ion", "Ab", "1", "2024", "😀", "ñ", "ing", "!", "...", "=", "́"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_ids_and_text_equal_the_librarys(library):
    model, rng = PieceModel(PATH, limit=50), random.Random(1)
    for _ in range(6000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(14)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert model.encode(text).tolist() == ids, repr(text)
        assert model.decode(np.array(ids)).decode() == library.decode(ids), repr(text)


def test_rows_with_nulls_repeats_and_long_texts(spark, library):
    rows = [(None, "x y"), (1, None), (2, ""), (2, ""), (3, "ab" * 20_000), (4, "the end " * 9000)]
    found = encoded(spark.createDataFrame(rows, "doc_id long, text string"), PATH, with_ids=True).collect()
    want = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in rows]
    assert sorted(map(repr, want)) == sorted(repr((r["doc_id"], r["ids"])) for r in found)
    for r in found:
        assert r["ids_sha256"] == hashlib.sha256(np.array(r["ids"], "<u4").tobytes()).hexdigest()
        assert r["decoded"] == library.decode(r["ids"]) and r["n_tokens"] == len(r["ids"])
        assert r["decoded_sha256"] == hashlib.sha256(r["decoded"].encode()).hexdigest()
