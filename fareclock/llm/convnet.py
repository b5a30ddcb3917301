"""A small convolutional text classifier in numpy.

Items (words or chunks of bytes) become channels, filters of several widths run
over all of a document's items, each filter's maximum is kept, and a logistic
layer combines the maxima into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, offsets) that leave ``pad`` zero items after each document."""
    spaced = offsets + pad * np.arange(len(offsets))
    return np.arange(offsets[-1]) + np.repeat(spaced[:-1] - offsets[:-1], np.diff(offsets)), spaced


class Adam:
    """Step directions of the Adam optimiser, by parameter."""

    def __init__(self) -> None:
        self._moments: dict = {}

    def step(self, key: object, grad: np.ndarray) -> np.ndarray:
        mean, square, n = self._moments.get(key, (0.0, 0.0, 0))
        mean, square, n = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2, n + 1
        self._moments[key] = mean, square, n
        return (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)


@dataclass
class ConvNet:
    filters: dict[int, np.ndarray]  # by width: (width, channels, count)
    bias: np.ndarray
    weights: np.ndarray
    base: float = 0.0
    _adam: Adam = field(default_factory=Adam, repr=False)

    @classmethod
    def create(cls, channels: int, widths: tuple[int, ...], count: int, rng: np.random.Generator) -> ConvNet:
        filters = {w: (rng.normal(size=(w, channels, count)) * 0.5 / np.sqrt(w * channels)).astype(np.float32) for w in widths}
        n = len(widths) * count
        return cls(filters, np.zeros(n, np.float32), (rng.normal(size=n) * 0.3).astype(np.float32))

    @property
    def pad(self) -> int:
        return max(self.filters)

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Each filter's value at each item (one row per filter); windows at the end see zeros."""
        across, at = np.ascontiguousarray(x.T), 0
        out = np.empty((len(self.bias), len(x)), np.float32)
        for width, f in self.filters.items():
            y = out[at:(at := at + f.shape[2])]
            np.matmul(f[0].T, across, out=y)
            for j in range(1, width):
                y[:, :-j] += (f[j].T @ across)[:, j:]
        return out

    def logits(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One value per document; ``x`` holds the items as ``padded`` places them."""
        pooled = np.maximum.reduceat(self.responses(x), offsets[:-1], axis=1).T
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.base

    def step(self, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rate: float, weights: np.ndarray | float = 1.0) -> np.ndarray:
        """One Adam step on the log loss, weighted by document; returns the loss gradient at ``x``.

        Only the item where a filter has its maximum takes part.
        """
        y = self.responses(x)
        top = np.stack([a + y[:, a:b].argmax(axis=1) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        pooled = np.take_along_axis(y, top.T, axis=1).T + self.bias
        active = np.maximum(pooled, 0)
        error = (weights * (sigmoid(active @ self.weights + self.base) - labels) / len(labels)).astype(np.float32)
        inner = error[:, None] * self.weights * (pooled > 0)
        grad_x, at, grads = np.zeros_like(x), 0, {}
        for width, f in self.filters.items():
            cols = slice(at, at := at + f.shape[2])
            g, grad_f = inner[:, cols], np.zeros_like(f)
            for j in range(width):
                place = np.minimum(top[:, cols] + j, len(x) - 1)
                grad_f[j] = np.einsum("dfc,df->cf", x[place], g)
                np.add.at(grad_x, place, g[:, :, None] * f[j].T[None])
            grads[width] = grad_f
        for key, param, grad in [
            *((w, self.filters[w], g) for w, g in grads.items()),
            ("bias", self.bias, inner.sum(axis=0)), ("weights", self.weights, error @ active + 1e-4 * self.weights),
        ]:
            param -= rate * self._adam.step(key, grad)
        self.base -= rate * float(self._adam.step("base", error.sum(keepdims=True))[0])
        return grad_x

    def parameters(self) -> np.ndarray:
        """All that training changes, as one array."""
        return np.concatenate([*(f.ravel() for f in self.filters.values()), self.bias, self.weights, [self.base]])

    def move(self, change: np.ndarray) -> None:
        """Add ``change``, an array like ``parameters``, to all that training changes."""
        at = 0
        for param in [*self.filters.values(), self.bias, self.weights]:
            param += change[at:(at := at + param.size)].reshape(param.shape).astype(np.float32)
        self.base += float(change[at])

    def forget(self) -> None:
        """Drop what only training needs."""
        self._adam = Adam()


def best_cut(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The logit between two neighbouring documents that gives the best F1 for label 1."""
    order = np.argsort(-logits, kind="stable")
    x, w = logits[order], weights[order]
    hit = np.cumsum(w * labels[order])
    score = 2 * hit / (np.cumsum(w) + hit[-1])
    score[:-1][x[1:] == x[:-1]] = 0  # no cut between equal values
    i = int(score.argmax())
    return float((x[i] + x[i + 1]) / 2 if i + 1 < len(x) else x[i] - 1)


def cut_to_score(logits: np.ndarray, cuts: np.ndarray, at: float = 0.3) -> np.ndarray:
    """Probabilities that are ``at`` where the logit equals its cut."""
    return sigmoid(logits - cuts + np.log(at / (1 - at)))
