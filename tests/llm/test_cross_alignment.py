import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from layerflow.llm import cross_alignment
from layerflow.llm.byte_words import byte_letters


def plain_alignment(rows, path_a, path_b):
    """Groups and links found by comparing every token with every other, text by text."""
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    found = []
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, [], [], [], []))
            continue
        spans = []
        for tokens in (bytes_a, bytes_b):
            ends = [sum(map(len, tokens[: n + 1])) for n in range(len(tokens))]
            spans.append([(end - len(token), end) for token, end in zip(tokens, ends, strict=True)])
        links = [(i, j) for i, x in zip(ids_a, spans[0], strict=True) for j, y in zip(ids_b, spans[1], strict=True) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(i) for i, s in zip(ids, own, strict=True) if start <= s[0] < end) for ids, own in zip((ids_a, ids_b), spans, strict=True)))
        found.append((doc_id, ids_a, ids_b, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for doc_id, ids_a, ids_b, groups, links in found:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        yield doc_id, len(ids_a), len(ids_b), len(groups), len(links), best, sum(counts[link] for link in links), digest, ";".join(groups)


@pytest.mark.parametrize("common", [1 / (1 << 18), 0.01, 2])
def test_equals_plain_comparison(spark, monkeypatch, common):
    """The result is the same whether most pairs are common, few or none."""
    monkeypatch.setattr(cross_alignment, "COMMON", common)
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rng = random.Random(5)
    pieces = ["the ", "token", "ization", " ", "  ", "\n", "é", "日本語", "🙂", "can't", "1234", "<|endoftext|>", "<s>", "antidis", "...", "\t", "xq"]
    texts = [None, "", " ", "one", "one", "a ▁ b", "<0x0A>", *("".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(60))]
    rows = [(i if i % 11 else None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, row int, pairs string").repartition(3)
    found = cross_alignment.cross_aligned(docs, *paths, with_groups=True).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_alignment(rows, *paths)))


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cross_alignment.cross_aligned(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_texts_are_aligned_where_white_space_varies(spark):
    """Stretches between single spaces are aligned on their own; runs of white space must not be cut."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rng = random.Random(6)
    pieces = ["a", "the", "word,", " ", " ", "\n", "\t", "\u00a0", "\u2003", "'s", "é", "▁"]
    rows = [(i, "".join(rng.choices(pieces[: 8 + i % 5], k=rng.randint(1, 12)))) for i in range(600)]
    found = cross_alignment.cross_aligned(spark.createDataFrame(rows, "doc_id long, text string"), *paths, with_groups=True).collect()
    assert sorted(map(tuple, found)) == sorted(plain_alignment(rows, *paths))


def test_a_stretch_is_encoded_once(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    known = cross_alignment.Alignments(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    asked = []
    aligned = known.aligned
    monkeypatch.setattr(known, "aligned", lambda texts: asked.extend(texts) or aligned(texts))
    first, second = known.of(["twice", "once"]), known.of(["twice", "new"])
    assert asked == ["twice", "once", "new"] and first[0] == second[0]
