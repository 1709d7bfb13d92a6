"""A character tagger: bidirectional LSTM with CRF transitions, in NumPy.

Characters enter as classes (lower-case letter, digit, at sign ...), so the model is small and
learns forms, not words.  Windows are arrays of class numbers, one row for each window; class 0
is padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a class of their own; the classes of all others follow.
OWN = "@.-+() _:/,%\n=\"'"
PAD, LOWER, UPPER, DIGIT, LETTER, SIGN = 0, *range(len(OWN) + 1, len(OWN) + 6)
CLASSES = len(OWN) + 6


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    found = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], LETTER)
    return found.astype(np.int64)


def _ascii() -> np.ndarray:
    table = np.full(128, SIGN)
    for c in map(chr, range(128)):
        if c in OWN:
            table[ord(c)] = OWN.index(c) + 1
        elif c.isalnum():
            table[ord(c)] = DIGIT if c.isdigit() else LOWER if c.islower() else UPPER
    return table


_ASCII = _ascii()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights; the first axis of the LSTM's is the direction."""

    entry: np.ndarray  # direction, class, 4 x hidden
    again: np.ndarray  # direction, hidden, 4 x hidden
    out: np.ndarray  # 2 x hidden, tag
    bias: np.ndarray  # tag
    step: np.ndarray  # tag, next tag

    @classmethod
    def random(cls, tags: int, hidden: int, seed: int = 1) -> Tagger:
        draw = np.random.default_rng(seed).normal
        entry = draw(0, 0.3, (2, CLASSES, 4 * hidden))
        entry[:, :, hidden:2 * hidden] += 1.0  # remember at first
        return cls(entry, draw(0, 0.6 / hidden ** 0.5, (2, hidden, 4 * hidden)),
                   draw(0, 0.3, (2 * hidden, tags)), np.zeros(tags), np.zeros((tags, tags)))

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (window, place, 2 x hidden) and what the way back needs."""
        both = np.stack([windows, windows[:, ::-1]])
        hidden = self.again.shape[1]
        h = c = np.zeros((2, len(windows), hidden))
        states, kept = np.empty((2, *windows.shape, hidden)), []
        which = np.arange(2)[:, None]
        for t in range(windows.shape[1]):
            gates = self.entry[which, both[:, :, t]] + h @ self.again
            i, f, o = np.moveaxis(_sigmoid(gates[..., :3 * hidden]).reshape(2, -1, 3, hidden), 2, 0)
            g = np.tanh(gates[..., 3 * hidden:])
            before, c = (h, c), f * c + i * g
            shown = np.tanh(c)
            h = o * shown
            states[:, :, t] = h
            kept.append((both[:, :, t], *before, i, f, o, g, shown))
        return np.concatenate([states[0], states[1][:, ::-1]], axis=-1), kept

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Score of each tag at each place."""
        return self._run(windows)[0] @ self.out + self.bias

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags for the scores of one text (place, tag)."""
        best, came = scores[0], np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            paths = best[:, None] + self.step
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), dtype=np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Slope of the mean negative log likelihood of ``tags`` in each weight."""
        n, length = windows.shape
        states, kept = self._run(windows)
        scores = states @ self.out + self.bias
        # Forward and backward sums over all tag sequences give each tag's and step's chance.
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + self.step, 1) + scores[:, t]
            u = length - 1 - t
            behind[:, u] = _logsum(self.step + (scores[:, u + 1] + behind[:, u + 1])[:, None], 2)
        total = _logsum(ahead[:, -1], 1)[:, None, None]
        d_scores = np.exp(ahead + behind - total)
        steps = np.exp(ahead[:, :-1, :, None] + self.step
                       + (scores + behind)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
        np.add.at(steps, (tags[:, :-1], tags[:, 1:]), -1.0)
        d_scores[np.arange(n)[:, None], np.arange(length), tags] -= 1.0
        d_out = np.einsum("nth,ntk->hk", states, d_scores)
        d_states = d_scores @ self.out.T
        hidden = self.again.shape[1]
        d_both = np.stack([d_states[..., :hidden], d_states[:, ::-1, hidden:]])
        d_entry, d_again = np.zeros_like(self.entry), np.zeros_like(self.again)
        d_h = d_c = np.zeros((2, n, hidden))
        which = np.arange(2)[:, None]
        for t in range(length - 1, -1, -1):
            chars, h, c, i, f, o, g, shown = kept[t]
            d_h = d_h + d_both[:, :, t]
            d_c = d_c + d_h * o * (1 - shown ** 2)
            d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f),
                                      d_h * shown * o * (1 - o), d_c * i * (1 - g ** 2)], axis=-1)
            np.add.at(d_entry, (which, chars), d_gates)
            d_again += h.transpose(0, 2, 1) @ d_gates
            d_h, d_c = d_gates @ self.again.transpose(0, 2, 1), d_c * f
        return [g / n for g in (d_entry, d_again, d_out, d_scores.sum(axis=(0, 1)), steps)]

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 32,
            rate: float = 0.02, seed: int = 1) -> Tagger:
        """Train in place by Adam."""
        weights = [self.entry, self.again, self.out, self.bias, self.step]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        order, step = np.random.default_rng(seed), 0
        steps = epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            for rows in np.array_split(order.permutation(len(windows)), -(-len(windows) // batch)):
                step += 1
                slopes = self.gradient(windows[rows], tags[rows])
                for w, m, s, g in zip(weights, mean, square, slopes, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                          / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8))
        return self
