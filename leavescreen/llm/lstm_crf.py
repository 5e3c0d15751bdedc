"""A bidirectional LSTM over characters with a CRF on top, in NumPy."""

from __future__ import annotations

import numpy as np

UNITS = 16
# Printable ASCII by itself, then white space, other letters, anything else.
KINDS_OF_CHARACTER = 98


def character_kinds(text: str) -> np.ndarray:
    """A number below KINDS_OF_CHARACTER for each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where((codes > 32) & (codes < 127), codes - 32, np.where(codes <= 32, 0, np.where(codes < 0x2000, 96, 97)))
    return kinds.astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Tags each character of a window with one of ``tags`` classes.

    Weights by name: ``inputs`` (direction, character, gates), ``loops``
    (direction, units, gates), ``out`` and ``bias`` (tag scores), ``steps``
    (score of going from one tag to the next).
    """

    def __init__(self, tags: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.weights = {
            "inputs": draw.normal(0, 0.3, (2, KINDS_OF_CHARACTER, 4 * UNITS)).astype(np.float32),
            "loops": draw.normal(0, 0.2, (2, UNITS, 4 * UNITS)).astype(np.float32),
            "out": draw.normal(0, 0.2, (2 * UNITS, tags)).astype(np.float32),
            "bias": np.zeros(tags, np.float32),
            "steps": np.zeros((tags, tags), np.float32),
        }

    def _forward(self, windows: np.ndarray, training: bool = True) -> tuple[np.ndarray, list]:
        """Tag scores (window, character, tag) and, for ``training``, what the backward pass needs."""
        w = self.weights
        both = np.stack([windows, windows[:, ::-1]])
        hidden = np.zeros((2, len(windows), UNITS), np.float32)
        cell = hidden
        trace, states = [], []
        sides = np.arange(2)[:, None]
        for t in range(windows.shape[1]):
            gates = w["inputs"][sides, both[:, :, t]] + hidden @ w["loops"]
            opened = _sigmoid(gates[..., : 3 * UNITS])
            i, f, o = np.split(opened, 3, axis=-1)
            new = np.tanh(gates[..., 3 * UNITS :])
            before, cell = cell, f * cell + i * new
            shown = np.tanh(cell)
            if training:
                trace.append((hidden, before, i, f, o, new, shown))
            hidden = o * shown
            states.append(hidden)
        joined = np.concatenate([np.stack([s[0] for s in states], 1), np.stack([s[1] for s in states[::-1]], 1)], -1)
        return joined @ w["out"] + w["bias"], [both, trace, joined]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return self._forward(windows, training=False)[0]

    def loss(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient for each weight."""
        scores, kept = self._forward(windows)
        value, d_scores, d_steps = self._crf(scores, tags)
        return value, self._backward(d_scores, kept) | {"steps": d_steps}

    def _crf(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        steps = self.weights["steps"]
        n, length, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        rows = np.arange(n)[:, None], np.arange(length)
        path = scores[rows[0], rows[1], tags].sum(1) + steps[tags[:, :-1], tags[:, 1:]].sum(1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        d_scores[rows[0], rows[1], tags] -= 1
        pairs = ahead[:, :-1, :, None] + steps + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        d_steps = np.exp(pairs - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(d_steps, (tags[:, :-1], tags[:, 1:]), 1)
        return float((total - path).mean()), d_scores / n, d_steps / n

    def _backward(self, d_scores: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        w = self.weights
        both, trace, joined = kept
        grads = {k: np.zeros_like(v) for k, v in w.items() if k != "steps"}
        grads["out"] += np.einsum("nth,ntk->hk", joined, d_scores)
        grads["bias"] += d_scores.sum((0, 1))
        d_joined = d_scores @ w["out"].T
        ahead, back = d_joined[..., :UNITS], d_joined[:, ::-1, UNITS:]
        d_hidden = np.zeros_like(trace[0][0])
        d_cell = np.zeros_like(d_hidden)
        for t in range(len(trace) - 1, -1, -1):
            hidden, before, i, f, o, new, shown = trace[t]
            d_hidden = d_hidden + np.stack([ahead[:, t], back[:, t]])
            d_cell = d_cell + d_hidden * o * (1 - shown**2)
            d_gates = np.concatenate(
                [
                    d_cell * new * i * (1 - i),
                    d_cell * before * f * (1 - f),
                    d_hidden * shown * o * (1 - o),
                    d_cell * i * (1 - new**2),
                ],
                -1,
            )
            for side in (0, 1):
                np.add.at(grads["inputs"][side], both[side, :, t], d_gates[side])
            grads["loops"] += hidden.transpose(0, 2, 1) @ d_gates
            d_hidden = d_gates @ w["loops"].transpose(0, 2, 1)
            d_cell = d_cell * f
        return grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, passes: int = 8, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches; the learning rate falls to zero."""
        draw = np.random.default_rng(2)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = passes * -(-len(windows) // batch)
        done = 0
        for _ in range(passes):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                _, grads = self.loss(windows[rows], tags[rows])
                done += 1
                pace = rate * (1 - (done - 1) / steps)
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    step = (first[k] / (1 - 0.9**done)) / (np.sqrt(second[k] / (1 - 0.99**done)) + 1e-6)
                    self.weights[k] = (self.weights[k] - pace * step).astype(np.float32)

    def best_tags(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The tags with the highest total score over each stretch (stretch,
        character, tag); only the first ``lengths`` characters of a stretch count."""
        steps = self.weights["steps"]
        rows = np.arange(len(scores))
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        final = best
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + steps
            came[:, t] = options.argmax(1)
            best = options.max(1) + scores[:, t]
            final = np.where((t < lengths)[:, None], best, final)
        tags = np.zeros(scores.shape[:2], np.int64)
        last = final.argmax(1)
        for t in range(scores.shape[1] - 1, -1, -1):
            inside = t < lengths
            tags[inside, t] = last[inside]
            last = np.where(inside, came[rows, t, last], last)
        return tags
