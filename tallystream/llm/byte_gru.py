"""A small bidirectional gated recurrent network over bytes, in numpy.

Every position of a sequence gets a probability for each class from the states of both
directions. Training is backpropagation through time with Adam; sequences of one batch
have the same length, so nothing is padded.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteGru:
    """Classifier of byte sequences; ``hidden`` units in each direction."""

    def __init__(self, classes: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.params = {"out": weights(2 * hidden, classes), "bias": np.zeros(classes, np.float32)}
        for way in "fb":
            self.params |= {
                f"{way}_in": weights(256, 3 * hidden) * 8,
                f"{way}_state": weights(hidden, 3 * hidden),
            }

    def _run(self, way: str, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position, ``[length, sequences, hidden]``, in reading order."""
        n, h = self.hidden, np.zeros((len(data), self.hidden), np.float32)
        given, state = self.params[f"{way}_in"], self.params[f"{way}_state"]
        states = np.empty((data.shape[1], len(data), n), np.float32)
        order = range(data.shape[1]) if way == "f" else range(data.shape[1] - 1, -1, -1)
        for t in order:
            x, u = given[data[:, t]], h @ state
            gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
            if trace is not None:
                trace.append((t, h, z, r, new, u[:, 2 * n :]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.params["out"] + self.params["bias"]
        logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return logits / logits.sum(axis=-1, keepdims=True)

    def label(self, data: np.ndarray) -> np.ndarray:
        """Class probabilities ``[length, sequences, classes]`` of ``[sequences, length]`` bytes."""
        states = np.concatenate([self._run("f", data), self._run("b", data)], axis=-1)
        return self._probabilities(states)

    def gradients(self, data: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions."""
        n, traces = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._run(w, data, traces[w]) for w in "fb"], axis=-1)
        error = self._probabilities(states)
        error[:, np.arange(len(data)), wanted] -= 1
        error /= data.size
        flat = error.reshape(-1, error.shape[-1])
        grads = {"out": states.reshape(-1, 2 * n).T @ flat, "bias": flat.sum(axis=0)}
        back = error @ self.params["out"].T
        for way, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
            state = self.params[f"{way}_state"]
            given = np.zeros_like(self.params[f"{way}_in"])
            own, carry = np.zeros_like(state), 0
            for t, h, z, r, new, u in reversed(traces[way]):
                dh = back[t][:, part] + carry
                dnew = dh * (1 - z) * (1 - new * new)
                dz = dh * (h - new) * z * (1 - z)
                dr = dnew * u * r * (1 - r)
                inner = np.concatenate([dz, dr, dnew * r], axis=1)
                own += h.T @ inner
                carry = dh * z + inner @ state.T
                np.add.at(given, data[:, t], np.concatenate([dz, dr, dnew], axis=1))
            grads |= {f"{way}_in": given, f"{way}_state": own}
        return grads

    def train(self, batches, rate: float = 0.01) -> None:
        """One Adam step for each (data, wanted) batch; the rate falls to zero."""
        batches = list(batches)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step, (data, wanted) in enumerate(batches, 1):
            now = rate * (1 - (step - 1) / len(batches))
            for k, g in self.gradients(data, wanted).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scaled = (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                )
                self.params[k] -= (now * scaled).astype(np.float32)
