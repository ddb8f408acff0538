"""A small bidirectional gated recurrent network with attention pooling, in numpy.

A word's input is the sum of two embeddings: one of the whole word, one averaged over its runs of three
characters. Both are hashed into tables of fixed size, so any word has an input. The network
reads a window of words both ways, weighs the states by attention, and gives one number, the
log-odds of the positive class.
"""

from __future__ import annotations

import numpy as np

from driftwatch.llm.words import WordHasher

WINDOW = 32
STEP = 16
WORD_ROWS, CHAR_ROWS, INPUT, HIDDEN = 1 << 15, 1 << 14, 16, 8

# Lower case for A-Z, and a space for every other ASCII character that is neither letter nor digit.
_PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() and b < 128 else 32 for b in range(128)) + bytes(range(128, 256))


def plain(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN)


def window_starts(n_words: int) -> range:
    """Starts of the overlapping windows that cover a text; a short text has one."""
    return range(0, max(1, n_words - WINDOW + STEP), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Vocabulary:
    """Numbers words in the order in which they come, with their rows in the embedding tables."""

    def __init__(self) -> None:
        self._hash = WordHasher()
        self.known: dict[bytes, int] = {}
        self.fresh: list[bytes] = []

    def numbers(self, data: bytes) -> np.ndarray:
        words = data.split()
        known = self.known
        for w in set(words).difference(known):
            known[w] = len(known)
            self.fresh.append(w)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def rows_of_fresh(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the words since the last call: word rows, all their character rows, and how many each has."""
        data = b" " + b" ".join(self.fresh) + b" "
        self.fresh = []
        start, end = self._hash.bounds(data)
        d = np.frombuffer(data, np.uint8).astype(np.uint32)
        runs = (d[:-2] | d[1:-1] << 8 | d[2:] << 16) * np.uint32(2654435761) >> np.uint32(18)
        inside = d[1:-1] != 32  # the run's middle character belongs to a word
        return (self._hash(data) % np.uint64(WORD_ROWS)).astype(np.int64), runs[inside].astype(np.int64), end - start


class Network:
    """Weights, forward pass, gradients and Adam steps."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "word": normal(WORD_ROWS, INPUT) * 18, "char": normal(CHAR_ROWS, INPUT) * 12,
            "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.p |= {f"W{way}": normal(INPUT, 3 * HIDDEN), f"U{way}": normal(HIDDEN, 3 * HIDDEN), f"c{way}": np.zeros(3 * HIDDEN, np.float32)}
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self._steps = 0

    def inputs(self, word: np.ndarray, chars: np.ndarray, n: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(self.p["char"][chars], np.cumsum(n) - n) if len(n) else np.zeros((0, INPUT), np.float32)
        return self.p["word"][word] + total / n[:, None].astype(np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction, from inputs already multiplied by its W; (time, window, unit)."""
        u, h = self.p[f"U{way}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            hu = h @ u
            gates = 1 / (1 + np.exp(-(x[t, :, : 2 * HIDDEN] + hu[:, : 2 * HIDDEN])))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN :] + r * hu[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, hu[:, 2 * HIDDEN :]))
            h = (new + z * (h - new)) * mask[t][:, None]
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * mask
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return weight, pooled, pooled @ self.p["out"] + self.p["bias"]

    def projected(self, x: np.ndarray) -> np.ndarray:
        """Inputs of both directions side by side, computed once per different word."""
        return np.hstack([x @ self.p[f"W{way}"] + self.p[f"c{way}"] for way in "fb"])

    def scores(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Log-odds of windows of word numbers, -1 for none; `table` has projected inputs by number."""
        out = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), 2048):
            part = windows[at : at + 2048].T
            mask, x = (part >= 0).astype(np.float32), table[part]
            both = [self._read(x[:, :, i * 3 * HIDDEN : (i + 1) * 3 * HIDDEN], mask, way, None) for i, way in enumerate("fb")]
            out[at : at + 2048] = self._pool(np.concatenate(both, axis=2), mask)[2]
        return out

    def learn(self, rows: tuple, inverse: np.ndarray, mask: np.ndarray, y: np.ndarray, rate: float) -> float:
        """One Adam step on windows (time, window) of places in `rows`, the table rows of their words."""
        word, chars, n = rows
        base = self.inputs(*rows)
        x, p, g = base[inverse], self.p, {}
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(x @ p[f"W{w}"] + p[f"c{w}"], mask, w, kept[w]) for w in "fb"], axis=2)
        weight, pooled, logit = self._pool(states, mask)
        error = (_sigmoid(logit) - y).astype(np.float32) / len(y)
        g["out"], g["bias"] = pooled.T @ error, np.array([error.sum()])
        d_pool = error[:, None] * p["out"]
        through = np.einsum("tbh,bh->tb", states, d_pool)
        d_attend = weight * (through - (weight * through).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_attend, states)
        d_states = weight[:, :, None] * d_pool + d_attend[:, :, None] * p["attend"]
        dx = np.zeros_like(x)
        for i, way in enumerate("fb"):
            u, carry = p[f"U{way}"], 0
            g[f"U{way}"], d_in = np.zeros_like(u), np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
            for t, h, z, r, new, hu in reversed(kept[way]):
                dh = (d_states[t, :, i * HIDDEN : (i + 1) * HIDDEN] + carry) * mask[t][:, None]
                d_new = dh * (1 - z) * (1 - new**2)
                d_z, d_r = dh * (h - new) * z * (1 - z), d_new * hu * r * (1 - r)
                d_in[t] = np.hstack([d_z, d_r, d_new])
                d_u = np.hstack([d_z, d_r, d_new * r])
                g[f"U{way}"] += h.T @ d_u
                carry = dh * z + d_u @ u.T
            g[f"W{way}"] = np.einsum("tbi,tbk->ik", x, d_in, optimize=True)
            g[f"c{way}"] = d_in.sum(axis=(0, 1))
            dx += d_in @ p[f"W{way}"].T
        d_base = np.zeros_like(base)
        np.add.at(d_base, inverse.ravel(), (dx * mask[:, :, None]).reshape(-1, INPUT))
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], word, d_base)
        np.add.at(g["char"], chars, np.repeat(d_base / n[:, None], n, axis=0).astype(np.float32))
        self._steps += 1
        for k, grad in g.items():
            m, v = self._moments[k]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            p[k] -= rate * (m / (1 - 0.9**self._steps)) / (np.sqrt(v / (1 - 0.99**self._steps)) + 1e-7)
        return float(-np.log(np.maximum(np.where(y > 0, _sigmoid(logit), 1 - _sigmoid(logit)), 1e-9)).mean())


def cut_windows(numbers: np.ndarray) -> np.ndarray:
    """The overlapping windows of a text, -1 where it has no more words."""
    starts = window_starts(len(numbers))
    padded = np.full(starts[-1] + WINDOW, -1, np.int64)
    padded[: len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]
