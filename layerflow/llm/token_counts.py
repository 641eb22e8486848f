"""Count tokens at every prefix of a text, for a byte-level BPE tokenizer.

Dynamic programming over the prefixes of a word: the encoding of a prefix ends
with the one token that suits the last token of what precedes it, so a prefix
has one token more than what precedes its last token. Two tokens suit each
other if encoding their joined bytes gives the two again. Words build up the
counts of a text, so how many tokens any prefix of it has, or where a budget
of tokens ends, is read from the stored counts without encoding again.
"""

from __future__ import annotations

import os
import re
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.byte_words import SPACES, byte_letters, parts, splitter
from layerflow.llm.common import identified_texts, map_texts

#: Two spaces or more before something else. The last one belongs to what follows, but not while a prefix ends there.
RUN = re.compile(f"[{SPACES}]{{2,}}(?=[^{SPACES}])")


class PrefixCounts(dict):
    """The token counts of a word's prefixes, one 32-bit number after each character.

    Words are counted once and remembered, up to ``limit`` characters of them.
    """

    def __init__(self, path: str, limit: int = 4_000_000):
        import ahocorasick
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.limit, self.size, self.split = limit, 0, splitter(tokenizer.pre_tokenizer)
        added = tokenizer.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip or token.single_word for token in added):
            raise ValueError("added tokens that take in what stands beside them are not supported")
        self.special = re.compile("|".join(re.escape(t.content) for t in sorted(added, key=lambda t: -len(t.content))) or "(?!)")
        self.letters = {chr(b): letter for b, letter in byte_letters().items()}
        self.table = str.maketrans(self.letters)
        self.automaton = ahocorasick.Automaton()
        encode = tokenizer.model.tokenize
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if len(encode(token)) == 1:
                self.automaton.add_word(token, (len(token), token))
        self.automaton.make_automaton()
        self.suits = lru_cache(1 << 19)(lambda left, right: [t.value for t in encode(left + right)] == [left, right])

    def of_bytes(self, word: str) -> list[int]:
        """Counts after each byte of a word whose bytes are given as the vocabulary writes them."""
        last, counts, suits = [""] * (len(word) + 1), [0] * (len(word) + 1), self.suits
        for at, (size, token) in self.automaton.iter(word):
            at += 1
            before = at - size
            if not counts[at] and (not before or suits(last[before], token)):
                last[at], counts[at] = token, counts[before] + 1
        return counts[1:]

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        counts = np.array(self.of_bytes(data.decode("latin-1").translate(self.table)), np.int32)
        if len(data) > len(word):
            starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
            counts = counts[np.append(starts[1:], True)]
        if word in ("'re", "'ve", "'ll"):
            counts[1] = 2  # "'r" is no word yet, but two of them
        found = counts.tobytes()
        if len(word) < 100:
            self.size += len(word)
            if self.size > self.limit:
                self.clear()
                self.size = len(word)
            self[word] = found
        return found

    def of_words(self, text: str) -> np.ndarray:
        """Counts after 0, 1, 2 ... characters of a text without special tokens."""
        counts = [np.zeros(1, np.int32)]
        for part in parts(text):
            rows = [*map(self.__getitem__, self.split(part))]
            if not rows:
                continue
            within = np.frombuffer(b"".join(rows), np.int32)
            sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
            totals = within[np.cumsum(sizes) - 1]
            counts.append(within + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32) + counts[-1][-1])
        out = np.concatenate(counts)
        for run in RUN.finditer(text):
            out[run.end()] = out[run.start()] + np.frombuffer(self[run[0]], np.int32)[-1]
        return out

    def of_text(self, text: str) -> np.ndarray:
        """Counts after 0, 1, 2 ... characters; the strings of special tokens count as one token each."""
        counts, start = [np.zeros(1, np.int32)], 0
        for found in self.special.finditer(text):
            before = text[start : found.start()]
            own = self.of_words(before) + counts[-1][-1]
            # Inside its string a special token is plain text that may continue the last word.
            tail = (self.split(before) or [""])[-1]
            partly = self.of_words(tail + found[0][:-1])[len(tail) + 1 :] + own[len(before) - len(tail)]
            counts += [own[1:], partly, own[-1:] + np.int32(1)]
            start = found.end()
        counts.append(self.of_words(text[start:])[1:] + counts[-1][-1])
        return np.concatenate(counts)


@cache
def prefix_counts(path: str) -> PrefixCounts:
    """One memory of words for each Python worker; it outlives a task."""
    return PrefixCounts(path)


def counted(docs: DataFrame, tokenizer_path: str, limit: int, with_prefixes: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text, without any added around it.

    ``tokenizer_path`` is a byte-level BPE tokenizer of the tokenizers library.
    A null or empty text has no tokens; rows that repeat are counted each on
    its own; an empty table gives an empty result. Returns doc_id, n_bytes
    (UTF-8), n_tokens, over_limit (more than ``limit`` tokens), and with
    ``with_prefixes`` also prefix_tokens: the tokens of the text's first 0, 1,
    2 ... characters, for ``tokens_of_prefix`` and ``longest_prefix``.
    """
    docs = identified_texts(docs, id_col, text_col)

    def rows(ids: pa.Array, texts: list[str | None]) -> dict:
        of_text = prefix_counts(tokenizer_path).of_text
        n_tokens, prefixes = [], []
        for text in texts:
            counts = of_text(text or "")
            n_tokens.append(int(counts[-1]))
            if with_prefixes:
                prefixes.append(counts)
        found = {"doc_id": ids, "n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": n_tokens, "over_limit": [n > limit for n in n_tokens]}
        return {**found, "prefix_tokens": prefixes} if with_prefixes else found

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(docs, rows, schema + (", prefix_tokens array<int>" if with_prefixes else ""))


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """How many tokens the text has if it is cut after ``n_chars`` characters."""
    return F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """The most characters from the text's start that take no more than ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, so all are looked at.
    """
    return F.array_max(F.transform(prefix_tokens, lambda n, at: F.when(n <= budget, at)))
