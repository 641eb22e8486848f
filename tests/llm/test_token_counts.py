import os
import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerflow.llm.byte_words import parts
from layerflow.llm.token_counts import counted, longest_prefix, prefix_counts, tokens_of_prefix

PIECES = ["<|endoftext|>", "<|endof", " ", "  ", "\n", " \n", "\t", "a", " the", "'re", "'ll", "'", "'s", "!", "...", "1234", "é", "日本", "　", "🙂", "\x85", "\x1c", "can't", "zzzzqx"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


tokenizer = cache(Tokenizer.from_file)


def lengths(path, texts):
    return [len(e.ids) for e in tokenizer(path).encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_has_the_librarys_count(path):
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14)))
        assert prefix_counts(path).of_text(text).tolist() == lengths(path, [text[:n] for n in range(len(text) + 1)]), text


def test_every_character_belongs_to_the_librarys_word(path):
    library, split = tokenizer(path).pre_tokenizer, prefix_counts(path).split
    for c in [*range(0xD800), *range(0xE000, 0x110000, 5)]:
        text = f"a{chr(c)}1{chr(c)}!{chr(c)}{chr(c)} x"
        assert [len(word) for word in split(text)] == [end - start for _, (start, end) in library.pre_tokenize_str(text)], hex(c)


def test_long_texts_are_cut_where_no_word_reaches_across(path):
    rng, split = random.Random(2), prefix_counts(path).split
    text = "".join(rng.choice([" ", "  ", "\n", "ab", "1", "'s", "."]) for _ in range(3000))
    found = list(parts(text, 50))
    assert "".join(found) == text and len(found) > 20
    assert [word for part in found for word in split(part)] == split(text)


def test_whole_texts(spark, path):
    long_text = "word " * 300_000 + "x" * 5000
    texts = [None, "", " ", "one", "one", "a <|endoftext|> b", "é日本", "tok en " * 600, long_text]
    docs = spark.createDataFrame([(i % 7, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    want = [(i % 7, len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, lengths(path, [t or "" for t in texts]), strict=True))]
    assert sorted(map(tuple, counted(docs, path, 1024).collect())) == sorted(want)
    assert counted(docs.limit(0), path, 1024).count() == 0


def test_budgets_are_answered_from_stored_counts(spark, path):
    text = "They'll re-read the   résumé, won't they?"
    found = counted(spark.createDataFrame([(1, text)], "doc_id long, text string"), path, 5, with_prefixes=True)
    by_prefix = lengths(path, [text[:n] for n in range(len(text) + 1)])
    for n in (0, 5, 22, len(text), 1000):
        assert found.select(tokens_of_prefix(F.col("prefix_tokens"), F.lit(n))).first()[0] == by_prefix[min(n, len(text))]
    for budget in (0, 1, 4, 9, 1000):
        assert found.select(longest_prefix(F.col("prefix_tokens"), budget)).first()[0] == max(n for n, c in enumerate(by_prefix) if c <= budget)
