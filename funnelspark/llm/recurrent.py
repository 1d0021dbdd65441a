"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

UNITS = 8
# Windows computed together; their state fits the processor's cache.
CHUNK = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class RecurrentNetwork:
    """Scores sequences of feature vectors; ``present`` marks the steps that aren't padding."""

    def __init__(self, features: int, seed: int = 0):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"attend": normal(2 * UNITS), "out": normal(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.weights[f"{side}.in"] = normal(features, 3 * UNITS)
            self.weights[f"{side}.state"] = normal(UNITS, 3 * UNITS)
            self.weights[f"{side}.bias"] = np.zeros(3 * UNITS, np.float32)

    def _run(self, side: str, x: np.ndarray, present: np.ndarray, keep: list | None) -> np.ndarray:
        """The states of one direction; padding leaves the state as it was."""
        inner, state, bias = (self.weights[f"{side}.{k}"] for k in ("in", "state", "bias"))
        steps = range(x.shape[1]) if side == "ahead" else range(x.shape[1] - 1, -1, -1)
        h = np.zeros((len(x), UNITS), np.float32)
        out = np.empty((len(x), x.shape[1], UNITS), np.float32)
        for t in steps:
            a, b = x[:, t] @ inner + bias, h @ state
            gates = sigmoid(a[:, : 2 * UNITS] + b[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(a[:, 2 * UNITS :] + reset * b[:, 2 * UNITS :])
            if keep is not None:
                keep.append((t, h, update, reset, new, b[:, 2 * UNITS :]))
            h = h + present[:, t, None] * (1 - update) * (new - h)
            out[:, t] = h
        return out

    def _pool(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = np.where(present > 0, states @ self.weights["attend"], np.float32(-1e9))
        share = np.exp(raw - raw.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return share, np.einsum("nt,nth->nh", share, states)

    def logits(self, x: np.ndarray, present: np.ndarray) -> np.ndarray:
        """One score per window; above zero means the positive class is likelier."""
        out = np.empty(len(x), np.float32)
        for at in range(0, len(x), CHUNK):
            part, seen = x[at : at + CHUNK], present[at : at + CHUNK]
            states = np.concatenate([self._run(s, part, seen, None) for s in ("ahead", "back")], axis=2)
            out[at : at + CHUNK] = self._pool(states, seen)[1] @ self.weights["out"] + self.weights["bias"]
        return out

    def gradients(self, x: np.ndarray, present: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(s, x, present, kept[s]) for s in kept], axis=2)
        share, pooled = self._pool(states, present)
        error = (sigmoid(pooled @ self.weights["out"] + self.weights["bias"]) - target) / len(x)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        to_share = np.einsum("nh,nth->nt", to_pooled, states)
        to_raw = share * (to_share - (share * to_share).sum(axis=1, keepdims=True))
        found["attend"] = np.einsum("nt,nth->h", to_raw, states)
        to_states = share[:, :, None] * to_pooled[:, None] + to_raw[:, :, None] * self.weights["attend"]
        for number, side in enumerate(kept):
            weight = self.weights[f"{side}.state"]
            grads = {k: np.zeros_like(self.weights[f"{side}.{k}"]) for k in ("in", "state", "bias")}
            to_h = np.zeros((len(x), UNITS), np.float32)
            for t, h, update, reset, new, inner in reversed(kept[side]):
                to_h = to_h + to_states[:, t, number * UNITS : (number + 1) * UNITS]
                moved = to_h * present[:, t, None]
                to_new = moved * (1 - update) * (1 - new**2)
                to_update = moved * (h - new) * update * (1 - update)
                to_reset = to_new * inner * reset * (1 - reset)
                outer = np.concatenate([to_update, to_reset, to_new], axis=1)
                back = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                grads["in"] += x[:, t].T @ outer
                grads["bias"] += outer.sum(axis=0)
                grads["state"] += h.T @ back
                to_h = to_h - moved * (1 - update) + back @ weight.T
            found |= {f"{side}.{k}": v for k, v in grads.items()}
        return found

    def fit(self, x: np.ndarray, present: np.ndarray, target: np.ndarray, updates: int, seed: int = 0) -> None:
        """Train with Adam on random batches with as many positive as negative windows."""
        random = np.random.default_rng(seed)
        sides = [np.flatnonzero(target == y) for y in (0, 1)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, updates + 1):
            batch = np.concatenate([random.choice(s, 64) for s in sides])
            for k, g in self.gradients(x[batch], present[batch], target[batch]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                rate = 0.02 * (1 - step / (updates + 1)) / (1 - 0.9**step)
                size = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (rate * first[k] / size).astype(np.float32)
