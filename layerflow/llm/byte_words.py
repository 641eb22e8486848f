"""Split texts into the words that a byte-level BPE tokenizer encodes one by one."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import regex
from tokenizers.pre_tokenizers import PreTokenizer

#: The characters with Unicode's property White_Space.
SPACES = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A long text is cut here, where no word reaches across: before a single space between other characters.
CUT = re.compile(f"(?<=[^{SPACES}])(?= [^{SPACES}])")


def _ranges(inside: np.ndarray) -> str:
    """The characters at the true places as ranges for a regular expression."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return "".join(f"{chr(first)}-{chr(end - 1)}" for first, end in edges.reshape(-1, 2).tolist())


def splitter(pre_tokenizer: PreTokenizer) -> Callable[[str], list[str]]:
    """``findall`` of the pattern that byte-level BPE tokenizers split by.

    Libraries follow different versions of Unicode. Characters that are letters
    or numbers only in some of them are what ``pre_tokenizer`` takes them for.
    """
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    for found in regex.finditer(r"[\p{L}\p{N}]", "".join(chr(c) for c in np.flatnonzero(kinds == "C") if not 0xD800 <= c < 0xE000)):
        kinds[ord(found[0])] = next((kind for kind, sample in (("L", "a"), ("N", "1")) if len(pre_tokenizer.pre_tokenize_str(sample + found[0])) == 1), "C")
    letters, numbers = _ranges(kinds == "L"), _ranges(kinds == "N")
    words = [f" ?[{letters}]+", f" ?[{numbers}]+", f" ?[^{SPACES}{letters}{numbers}]+"]
    return re.compile("|".join(["'(?:s|t|re|ve|m|ll|d)", *words, f"[{SPACES}]+(?![^{SPACES}])", f"[{SPACES}]+"])).findall


def parts(text: str, chars: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``chars`` characters that split into the same words as the whole."""
    start = 0
    while len(text) - start > chars and (cut := CUT.search(text, start + chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{b: chr(b) for b in plain}, **{b: chr(256 + i) for i, b in enumerate(others)}}
