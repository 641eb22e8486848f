"""A small causal self-attention model over token ids, in numpy.

An id is written with a few digits; each is predicted by a softmax over its
values given the ones before it, so a token costs little. The model
raises or lowers the chances that the corpus's own token counts give: without
any weights it is the unigram distribution. Sequences are cut into blocks; a block is
predicted from itself, causally masked, and the block before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 16
#: An id has DIGITS digits in base RADIX.
DIGITS, RADIX = 3, 37
WIDTH = 16
#: 1 where one of the BLOCK queries may see one of the 2 * BLOCK inputs, else 0.
VISIBLE = (np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK).astype(np.float32)


def digit_chances(counts: np.ndarray) -> list[np.ndarray]:
    """Chances of each digit's values, one row for all digits before it, from the count of every id."""
    full = np.full(RADIX**DIGITS, 1e-6)
    full[: len(counts)] = counts + 0.1
    levels = [full.reshape(RADIX**n, RADIX, -1).sum(2) for n in range(DIGITS)]
    return [(x / x.sum(-1, keepdims=True)).astype(np.float32) for x in levels]


def initial_weights(ids: int, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    square = {n: draw(WIDTH, WIDTH) for n in ("query", "key", "value")}
    return {"embedding": draw(ids, WIDTH), "position": draw(2 * BLOCK, WIDTH), **square, "output": np.zeros((WIDTH, DIGITS * RADIX), np.float32)}


def windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (2 * BLOCK ids) and targets (BLOCK ids, -1 beyond the end) of every block, and the text of each block."""
    blocks = np.array([-(-len(t) // BLOCK) for t in texts], np.int64)
    ends = np.cumsum(blocks)
    size = int(ends[-1]) if len(texts) else 0
    targets = np.full((size, BLOCK), -1, np.int64)
    flat = targets.ravel()
    for t, first in zip(texts, (ends - blocks) * BLOCK, strict=True):
        flat[first : first + len(t)] = t
    text = np.repeat(np.arange(len(texts)), blocks)
    new = np.ones(size, bool)
    new[1:] = text[1:] != text[:-1]
    before = np.roll(targets, 1, axis=0)
    before[new] = start
    inputs = np.empty((size, 2 * BLOCK), np.int64)
    inputs[:, BLOCK + 1 :] = targets[:, :-1]
    inputs[:, 1 : BLOCK + 1] = before
    inputs[:, 0] = np.where(new, start, np.roll(before, 1, axis=0)[:, -1])
    return np.maximum(inputs, 0), targets, text


def flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]
    chances: list[np.ndarray]

    def attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden state before each target, and what ``gradients`` needs besides."""
        w, many = self.weights, len(inputs)
        x = np.take(w["embedding"], inputs, axis=0)
        x += w["position"]
        recent = np.ascontiguousarray(x[:, BLOCK:])
        q, k, v = (flat(z) @ w[n] for z, n in ((recent, "query"), (x, "key"), (x, "value")))
        q *= np.float32(WIDTH**-0.5)
        q, k, v = (z.reshape(many, -1, WIDTH) for z in (q, k, v))
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(a, 60, out=a), out=a)
        a *= VISIBLE
        a /= (flat(a) @ np.ones(2 * BLOCK, a.dtype)).reshape(many, BLOCK, 1)
        return recent + a @ v, x, q, k, v, a

    def digits(self, hidden: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each digit of ``ids``: weights of all its values, their sum, and the digit itself."""
        raised = hidden @ self.weights["output"]
        np.exp(np.clip(raised, -60, 60, out=raised), out=raised)
        out = []
        for n, chances in enumerate(self.chances):
            before, digit = np.divmod(ids // RADIX ** (DIGITS - 1 - n), RADIX)
            weights = np.take(chances, before, axis=0)
            weights *= raised[:, n * RADIX : (n + 1) * RADIX]
            out.append((weights, weights @ np.ones(RADIX, np.float32), digit))
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss of a target; the embedding's is a row for each input."""
        w, own = self.weights, targets >= 0
        h, x, q, k, v, a = self.attend(inputs)
        hidden = h[own]
        parts = []
        for weights, total, digit in self.digits(hidden, targets[own]):
            p = weights / total[:, None]
            p[np.arange(len(p)), digit] -= 1
            parts.append(p)
        g = np.hstack(parts) / np.float32(max(1, len(hidden)))
        gh = np.zeros(q.shape, np.float32)
        gh[own] = g @ w["output"].T
        ga = gh @ v.transpose(0, 2, 1)
        gs = a * (ga - (ga * a).sum(-1, keepdims=True))
        gq, gk, gv = gs @ k * np.float32(WIDTH**-0.5), gs.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ gh
        gx = gk @ w["key"].T + gv @ w["value"].T
        gx[:, BLOCK:] += gh + gq @ w["query"].T
        return {
            "embedding": flat(gx),
            "position": gx.sum(0),
            "query": flat(x[:, BLOCK:]).T @ flat(gq),
            "key": flat(x).T @ flat(gk),
            "value": flat(x).T @ flat(gv),
            "output": hidden.T @ g,
        }

    def no_squares(self) -> dict[str, np.ndarray]:
        """The sums of squared gradients before the first step."""
        return {n: np.full(x.shape, 1e-6, np.float32) for n, x in self.weights.items()}

    def train(self, inputs: np.ndarray, targets: np.ndarray, squares: dict[str, np.ndarray] | None = None, rate: float = 0.05, batch: int = 64) -> None:
        """One pass over all blocks with Adagrad steps, which go on from ``squares`` if given."""
        squares = squares or self.no_squares()
        for i in range(0, len(inputs), batch):
            for n, g in self.gradients(inputs[i : i + batch], targets[i : i + batch]).items():
                rows = slice(None)
                if n == "embedding":
                    ids = inputs[i : i + batch].ravel()
                    order = np.argsort(ids, kind="stable")
                    rows, first = np.unique(ids[order], return_index=True)
                    g = np.add.reduceat(g[order], first)
                squares[n][rows] += g * g
                self.weights[n][rows] -= np.float32(rate) * g / np.sqrt(squares[n][rows])

    def log_probabilities(self, texts: list[np.ndarray], start: int, batch: int = 64) -> np.ndarray:
        """The log10 probability of each sequence of ids; every id is scored once."""
        inputs, targets, text = windows(texts, start)
        sums = np.zeros(len(texts))
        for i in range(0, len(inputs), batch):
            own = targets[i : i + batch] >= 0
            hidden, ids = self.attend(inputs[i : i + batch])[0][own], targets[i : i + batch][own]
            chance, each = np.ones(len(ids)), np.arange(len(ids))
            for weights, total, digit in self.digits(hidden, ids):
                chance *= weights[each, digit] / total
            sums += np.bincount(np.repeat(text[i : i + batch], own.sum(1)), np.log10(chance), len(texts))
        return sums
