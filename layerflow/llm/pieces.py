"""Encode and decode texts with a SentencePiece BPE model, exactly as its library does.

For every prefix of a word the table holds the last token of the prefix's
encoding. There is only one such token: of the pieces that end there (found by
an Aho-Corasick automaton) it is the one that is compatible with the last token
of what precedes it, which means that encoding the two together gives the two
again. Following the table backwards from the end yields the ids.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame

from layerflow.llm.common import identified_texts, map_texts

SPACE = "▁"
#: Larger than the rank of any merge.
NEVER = float("inf")


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece stands for; control and unknown pieces have none."""

    def surface(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return [*map(surface, range(model.vocab_size()))]


class PieceModel(dict):
    """Ids of words as little-endian bytes; words are encoded once and remembered, up to ``limit`` of them.

    No piece joins a space to what stands before it, nor holds a line feed, so
    texts fall into words there that are encoded independently.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.limit = limit
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(self.names))]
        self.ids = {name: i for i, name in enumerate(self.names) if not special[i]}
        self.ranks = {name: -model.get_score(i) for name, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            if self.merges(name)[-1][1] == name:
                self.automaton.add_word(name, (len(name), name))
        self.automaton.make_automaton()
        surfaces = piece_bytes(model)
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.sizes = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.compatible = lru_cache(1 << 20)(self._compatible)

    @cache
    def merges(self, name: str) -> list[tuple[float, str, str]]:
        """The merges that build a piece from its characters: rank, then the leftmost and the rightmost part so far."""
        parts, steps = list(name), [(-NEVER, name[0], name[-1])]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((rank, parts[0], parts[-1]))
        return steps

    __hash__ = object.__hash__

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the two while each is being built; of equal ranks the leftmost goes first."""
        a, b, i, j = self.merges(left), self.merges(right), 0, 0
        while True:
            of_left = a[i + 1][0] if i + 1 < len(a) else NEVER
            of_right = b[j + 1][0] if j + 1 < len(b) else NEVER
            across = self.ranks.get(a[i][2] + b[j][1], NEVER)
            if across < of_left and across <= of_right:
                return False
            if of_left == of_right == NEVER:
                return True
            if of_left <= of_right:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        last: list[str | None] = [None] * (len(word) + 1)
        compatible = self.compatible
        for at, (size, name) in self.automaton.iter(word):
            at += 1
            if last[at] is None and (size == at or (known := last[at - size]) is None or compatible(known, name)):
                last[at] = name
        ids: list[int] = []
        at = len(word)
        while at:
            if name := last[at]:
                ids.append(self.ids[name])
                at -= len(name)
            else:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at -= 1
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:
            line_feed = np.array([self.byte_ids[10]], "<u4").tobytes()
            return line_feed.join(self[part] if part else b"" for part in word.split("\n"))
        ids = array("I", self.encode_word(word)).tobytes()
        if len(self) >= self.limit:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, with begin and end."""
        words: list[str] = []
        if "  " in text or SPACE in text or text[:1] == " ":
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        elif text:
            words = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")
        return np.concatenate([[self.begin], ids, [self.end]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids that ``encode`` made; the space put before every text goes again."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.surface[places + np.arange(len(places))].tobytes()[1:]


@cache
def piece_model(path: str) -> PieceModel:
    """One model for each Python worker; its memory of words outlives a task."""
    return PieceModel(path)


def encoded(docs: DataFrame, model_path: str, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    A null or empty text has the begin and end ids alone. Returns one row per
    row of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256, and with
    ``with_ids`` also ids and decoded.
    """
    docs = identified_texts(docs, id_col, text_col)

    def rows(texts: list[str | None]) -> Iterator[tuple]:
        model = piece_model(model_path)
        for text in texts:
            ids = model.encode(text or "")
            decoded = model.decode(ids)
            found = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
            yield (*found, ids.astype(np.int32), decoded.decode()) if with_ids else found

    names = ["n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_ids else [])]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(
        docs,
        lambda ids, texts: {"doc_id": ids, **dict(zip(names, map(list, zip(*rows(texts), strict=True)), strict=True))},
        schema + (", ids array<int>, decoded string" if with_ids else ""),
    )
