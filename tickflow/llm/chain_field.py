"""A linear-chain conditional random field over tokens, in numpy.

A token's score for each tag is a sum of weights: of its own features, of what its
neighbours look like, and of the file it stands in.  ``moves`` scores each pair of tags in a row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
TAGS = 3
NEIGHBOURS = (-2, -1, 1, 2)
NEVER = -1e4  # the score of a span that starts with its inside


@dataclass
class Examples:
    """Equally long windows of tokens, one per row; all features are bucket numbers."""

    own: np.ndarray    # windows, tokens, features
    near: np.ndarray   # windows, tokens: how a token looks to its neighbours
    files: np.ndarray  # windows, features
    tags: np.ndarray   # windows, tokens

    def some(self, rows: np.ndarray) -> Examples:
        return Examples(self.own[rows], self.near[rows], self.files[rows], self.tags[rows])


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def shifted(values: np.ndarray, by: int, fill) -> np.ndarray:
    """Each token's neighbour ``by`` places on, along the second axis."""
    out = np.full_like(values, fill)
    if by > 0:
        out[:, :-by] = values[:, by:]
    else:
        out[:, -by:] = values[:, :by]
    return out


class ChainField:
    def __init__(self, buckets: int, file_buckets: int):
        self.buckets = buckets
        self.own = np.zeros((buckets, TAGS))
        # The last bucket of each neighbour stands for none, and keeps weight 0.
        self.near = np.zeros((len(NEIGHBOURS), buckets + 1, TAGS))
        self.files = np.zeros((file_buckets, TAGS))
        self.moves = np.zeros((TAGS, TAGS))
        self.moves[OUTSIDE, INSIDE] = NEVER

    def scores(self, x: Examples) -> np.ndarray:
        total = self.own[x.own].sum(axis=2) + self.files[x.files].sum(axis=1)[:, None]
        for weights, by in zip(self.near, NEIGHBOURS):
            total += weights[shifted(x.near, by, self.buckets)]
        return total

    def loss(self, x: Examples) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its slopes by ``own, near, files, moves``.

        What lies beyond a window counts as outside.
        """
        scores, moves = self.scores(x), self.moves
        windows, length, _ = scores.shape
        alpha, beta = np.empty_like(scores), np.empty_like(scores)
        alpha[:, 0] = scores[:, 0] + moves[OUTSIDE]
        for t in range(1, length):
            alpha[:, t] = log_sum(alpha[:, t - 1, :, None] + moves, 1) + scores[:, t]
        beta[:, -1] = moves[:, OUTSIDE]
        for t in range(length - 2, -1, -1):
            beta[:, t] = log_sum(moves + (scores[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = log_sum(alpha[:, -1] + moves[:, OUTSIDE], 1)
        slope = np.exp(alpha + beta - total[:, None, None])
        pairs = np.exp(alpha[:, :-1, :, None] + moves + (scores[:, 1:] + beta[:, 1:] - total[:, None, None])[:, :, None, :])
        d_moves = pairs.sum(axis=(0, 1))
        d_moves[OUTSIDE] += slope[:, 0].sum(axis=0)
        d_moves[:, OUTSIDE] += slope[:, -1].sum(axis=0)
        closed = np.pad(x.tags, ((0, 0), (1, 1)))
        np.add.at(d_moves, (closed[:, :-1], closed[:, 1:]), -1)
        at = np.arange(windows)[:, None], np.arange(length), x.tags
        right = scores[at].sum() + moves[closed[:, :-1], closed[:, 1:]].sum()
        slope[at] -= 1

        def spread(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(places.ravel(), np.broadcast_to(values[..., tag, None], places.shape).ravel(), size)
                             for tag in range(TAGS)], axis=1)

        near = [spread(shifted(x.near, by, self.buckets)[..., None], slope, self.buckets + 1) for by in NEIGHBOURS]
        slopes = [spread(x.own, slope, self.buckets), np.stack(near), spread(x.files, slope.sum(axis=1), len(self.files)), d_moves]
        slopes[1][:, -1] = 0
        slopes[3][OUTSIDE, INSIDE] = 0
        return float(total.sum() - right) / windows, [s / windows for s in slopes]

    def train(self, x: Examples, steps: int = 400, batch: int = 128, rate: float = 0.3, decay: float = 1e-5) -> None:
        """Steps over random batches, each weight at a rate of its own that falls with its past slopes.

        A third of every batch holds spans, however rare they are.
        """
        rng = np.random.default_rng(3)
        holding = np.flatnonzero(x.tags.any(axis=1))
        weights = [self.own, self.near, self.files, self.moves]
        past = [np.full_like(w, 1e-6) for w in weights]
        for _ in range(steps):
            rows = np.append(rng.choice(holding, batch // 3), rng.integers(0, len(x.tags), batch - batch // 3))
            _, slopes = self.loss(x.some(rows))
            for weight, slope, seen in zip(weights, slopes, past):
                slope = slope + decay * weight
                seen += slope ** 2
                weight -= rate * slope / np.sqrt(seen)
        self.moves[OUTSIDE, INSIDE] = NEVER

    def gain_by_moves(self) -> float:
        """The most that moves between tags can gain by a token's being part of a span instead of outside."""
        m, spans = self.moves, (BEGIN, INSIDE)
        gains = []
        for before in range(TAGS):
            for tag in spans:
                base = m[before, tag] - m[before, OUTSIDE]
                gains += [base + m[tag, after] - m[OUTSIDE, after] for after in (OUTSIDE, BEGIN)]
                # If the span goes on, its rest becomes a span of its own.
                gains += [base + m[tag, INSIDE] - m[OUTSIDE, BEGIN] + m[INSIDE, after] - m[BEGIN, after] for after in range(TAGS)]
        return max(gains)

    def decode(self, scores: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
        """Best tags (Viterbi) of many texts one behind the other; ``scores`` is (tokens, tags).

        Most tokens score so high as outside that no neighbour can change it.  The texts
        fall apart at these, and only the short runs between them need the recursion.
        """
        tags = np.zeros(len(scores), np.int8)
        if not len(scores):
            return tags
        new_text = np.zeros(len(scores) + 1, bool)
        new_text[row_starts] = True
        as_begin = np.append(np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0), 0)
        lead = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1)
        places = np.flatnonzero(lead <= self.gain_by_moves() + as_begin)
        if not places.size:
            return tags
        first = np.flatnonzero(np.append(True, np.diff(places) > 1) | new_text[places])
        starts, sizes = places[first], np.diff(np.append(first, places.size))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        best = scores[starts] + self.moves[OUTSIDE]
        came: list[np.ndarray] = []
        ends = np.empty((len(starts), TAGS))
        for t in range(1, int(sizes[0]) + 1):
            active = int(np.searchsorted(-sizes, -t, side="left"))  # runs longer than t
            ends[active:len(best)] = best[active:]
            options = best[:active, :, None] + self.moves
            came.append(options.argmax(axis=1).astype(np.int8))
            best = options.max(axis=1) + scores[starts[:active] + t] if active else best[:0]
        tag = (ends + self.moves[:, OUTSIDE]).argmax(axis=1).astype(np.int8)
        for t in range(int(sizes[0]) - 1, -1, -1):
            here = int(np.searchsorted(-sizes, -t, side="left"))
            tags[starts[:here] + t] = tag[:here]
            if t:
                tag[:here] = came[t - 1][np.arange(here), tag[:here]]
        return tags
