"""A small character tagger in numpy: bidirectional LSTM under a linear-chain CRF."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores a tag for every character of equally long windows; arrays are (time, window, ...)."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype("f4")
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, "f4"),
                        "moves": np.zeros((tags, tags), "f4")}
        for way in ("ahead", "back"):
            # The input table holds what each character adds to the gates: embedding and input weights in one.
            self.weights |= {f"{way}_in": 0.3 * draw(1, symbols, 4 * hidden)[0], f"{way}_own": draw(hidden, 4 * hidden),
                             f"{way}_bias": np.repeat(np.array([0, 1, 0, 0], "f4"), hidden)}

    def _run(self, way: str, chars: np.ndarray) -> tuple[np.ndarray, list]:
        w, n = self.weights, self.hidden
        state = cell = np.zeros((chars.shape[1], n), "f4")
        states, steps = np.empty((*chars.shape, n), "f4"), []
        for t, symbols in enumerate(chars):
            gates = w[f"{way}_in"][symbols] + state @ w[f"{way}_own"] + w[f"{way}_bias"]
            opened, new = sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
            take, keep, show = opened[:, :n], opened[:, n:2 * n], opened[:, 2 * n:]
            before, cell = cell, keep * cell + take * new
            shown = np.tanh(cell)
            steps.append((state, before, take, keep, show, new, shown))
            state = states[t] = show * shown
        return states, steps

    def _run_back(self, way: str, chars: np.ndarray, steps: list, slope: np.ndarray, slopes: dict) -> None:
        w, n = self.weights, self.hidden
        d_state = d_cell = np.zeros_like(slope[0])
        for t in range(len(chars) - 1, -1, -1):
            state, before, take, keep, show, new, shown = steps[t]
            d_state = d_state + slope[t]
            d_cell = d_cell + d_state * show * (1 - shown ** 2)
            gates = np.concatenate((d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep),
                                    d_state * shown * show * (1 - show), d_cell * take * (1 - new ** 2)), axis=1)
            np.add.at(slopes[f"{way}_in"], chars[t], gates)
            slopes[f"{way}_own"] += state.T @ gates
            slopes[f"{way}_bias"] += gates.sum(axis=0)
            d_state, d_cell = gates @ w[f"{way}_own"].T, d_cell * keep

    def scores(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, steps = self._run("ahead", chars)
        back, back_steps = self._run("back", chars[::-1])
        both = np.concatenate((ahead, back[::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], (both, steps, back_steps)

    def loss(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tag sequences, and its slopes."""
        scores, (both, steps, back_steps) = self.scores(chars)
        moves, (length, windows) = self.weights["moves"], chars.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = log_sum(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        slope = np.exp(alpha + beta - total[:, None])
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, length):
            pairs = alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t] - total[:, None])[:, None, :]
            slopes["moves"] += np.exp(pairs).sum(axis=0)
        np.add.at(slopes["moves"], (tags[:-1], tags[1:]), -1)
        at = np.arange(length)[:, None], np.arange(windows)[None, :], tags
        right = scores[at].sum() + moves[tags[:-1], tags[1:]].sum()
        slope[at] -= 1
        slopes["out"] += np.einsum("tbh,tbk->hk", both, slope)
        slopes["out_bias"] += slope.sum(axis=(0, 1))
        d_both = slope @ self.weights["out"].T
        self._run_back("ahead", chars, steps, d_both[:, :, :self.hidden], slopes)
        self._run_back("back", chars[::-1], back_steps, d_both[::-1, :, self.hidden:], slopes)
        return float(total.sum() - right) / windows, {k: v / windows for k, v in slopes.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02) -> None:
        """Adam over random batches."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, chars.shape[1], batch)
            _, slopes = self.loss(chars[:, some], tags[:, some])
            for k, slope in slopes.items():
                slope = np.clip(slope, -5, 5)
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype("f4")

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window (Viterbi)."""
        scores, _ = self.scores(chars)
        moves, (length, windows) = self.weights["moves"], chars.shape
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, length):
            options = best[:, :, None] + moves
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags = np.empty((length, windows), np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(windows), tags[t]]
        return tags
