"""Linear-chain conditional random field over hashed word features, in NumPy.

Weights live in one hashed table of ``2**bits`` rows by labels.  A word's
emission is the sum of the rows of its features.  Features come in groups:
``(ids, None)`` gives one feature per word, ``(ids, counts)`` gives
``counts[i]`` consecutive features to word ``i``.
"""

from __future__ import annotations

import numpy as np

Groups = list[tuple[np.ndarray, np.ndarray | None]]
_BLOCK = 32


def _sum_by_word(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.zeros((len(counts), rows.shape[1]), rows.dtype)
    some = np.flatnonzero(counts)
    if len(some):
        starts = (np.cumsum(counts) - counts)[some]
        out[some] = np.add.reduceat(rows, starts, axis=0)
    return out


def _normalised(x: np.ndarray, axis=-1) -> np.ndarray:
    return x / x.sum(axis=axis, keepdims=True)


class ChainCRF:
    def __init__(self, labels: list[str], bits: int = 16):
        self.labels, self.bits = list(labels), bits
        self.weights = np.zeros((1 << bits, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)))

    def emissions(self, groups: Groups) -> np.ndarray:
        total = 0.0
        for ids, counts in groups:
            rows = self.weights[ids]
            total = total + (rows if counts is None else _sum_by_word(rows, counts))
        return total

    def messages(self, emissions: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact forward and backward messages of all words, and the emission factors.

        Texts are cut into blocks of words.  The product of a block's steps
        carries messages from block to block; then all blocks run side by
        side, so a very long text takes few array steps.
        """
        k = len(self.labels)
        factor = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-12
        step = np.exp(self.transitions - self.transitions.max())
        n = np.diff(off)
        blocks = -(-n // _BLOCK)
        first = np.cumsum(blocks) - blocks
        inner = np.arange(blocks.sum()) - np.repeat(first, blocks)
        at = (np.repeat(off[:-1], blocks) + inner * _BLOCK)[:, None] + np.arange(_BLOCK)
        real = at < np.repeat(off[1:], blocks)[:, None]
        at = np.where(real, at, 0)
        psi = factor[at]

        product = np.broadcast_to(np.eye(k), (len(at), k, k)).copy()
        for t in range(_BLOCK):
            nxt = (product @ step) * psi[:, t, None, :]
            nxt /= nxt.sum(axis=(1, 2), keepdims=True)
            product = np.where(real[:, t, None, None], nxt, product)
        enter, leave = np.full((len(at), k), 1 / k), np.full((len(at), k), 1 / k)
        order = np.argsort(-blocks, kind="stable")
        longest = blocks[order[0]] if len(order) else 0
        alive = np.searchsorted(-blocks[order], -np.arange(longest), side="left")
        for j in range(1, longest):
            c = first[order[:alive[j]]] + j
            enter[c] = _normalised(np.einsum("ni,nij->nj", enter[c - 1], product[c - 1]))
        for j in range(longest - 1, 0, -1):
            c = first[order[:alive[j]]] + j
            leave[c - 1] = _normalised(np.einsum("nij,nj->ni", product[c], leave[c]))

        forward, backward = np.empty_like(factor, float), np.empty_like(factor, float)
        message = enter
        for t in range(_BLOCK):
            message = np.where(real[:, t, None], _normalised((message @ step) * psi[:, t]), message)
            forward[at[real[:, t], t]] = message[real[:, t]]
        message = leave
        for t in range(_BLOCK - 1, -1, -1):
            backward[at[real[:, t], t]] = message[real[:, t]]
            message = np.where(real[:, t, None], _normalised((psi[:, t] * message) @ step.T), message)
        return forward, backward, factor

    def marginals(self, emissions: np.ndarray, off: np.ndarray) -> np.ndarray:
        """Probability of each label for each word, given its whole text."""
        forward, backward, _ = self.messages(emissions, off)
        return _normalised(forward * backward)

    def viterbi(self, emissions: np.ndarray, off: np.ndarray) -> np.ndarray:
        """Most likely label sequence of every text.

        Texts are cut into blocks of words as in ``messages``.  All blocks find
        their best paths from every label to every label side by side; only the
        labels at the cuts are settled block by block.
        """
        k, n = len(self.labels), np.diff(off)
        path = np.zeros(len(emissions), np.int16)
        blocks = -(-n // _BLOCK)
        if not blocks.sum():
            return path
        first = np.cumsum(blocks) - blocks
        inner = np.arange(blocks.sum()) - np.repeat(first, blocks)
        at = (np.repeat(off[:-1], blocks) + inner * _BLOCK)[:, None] + np.arange(_BLOCK)
        real = at < np.repeat(off[1:], blocks)[:, None]
        at = np.where(real, at, 0)
        rows = np.arange(len(at))

        # Best score of a block from the label before it (first axis) to its last label; a text's first word follows none.
        score = np.where(np.eye(k, dtype=bool), 0, -np.inf).astype(np.float32)[:, :, None].repeat(len(at), axis=2)
        back = np.zeros((_BLOCK, k, k, len(at)), np.int8)
        follows = np.ones((_BLOCK, len(at)), np.float32)
        follows[0, inner == 0] = 0
        change = self.transitions.astype(np.float32)
        for t in range(_BLOCK):
            some = slice(None) if real[:, t].all() else np.flatnonzero(real[:, t])
            held, gain = score[:, :, some].copy(), emissions[at[some, t]].T
            for b in range(k):
                top, source = held[:, 0] + change[0, b] * follows[t, some], np.zeros(held[:, 0].shape, np.int8)
                for a in range(1, k):
                    other = held[:, a] + change[a, b] * follows[t, some]
                    np.copyto(source, a, where=other > top)
                    np.maximum(top, other, out=top)
                score[:, b, some] = top + gain[b]
                back[t, :, b, some] = source if isinstance(some, slice) else source.T
        score = score.transpose(2, 0, 1)

        order = np.argsort(-blocks, kind="stable")
        alive = np.searchsorted(-blocks[order], -np.arange(blocks.max()), side="left")
        best, before = np.zeros((len(n), k)), np.zeros((len(at), k), np.int8)
        for j in range(blocks.max()):
            texts = order[:alive[j]]
            steps = best[texts][:, :, None] + score[first[texts] + j]
            before[first[texts] + j], best[texts] = steps.argmax(axis=1), steps.max(axis=1)
        last, label = np.zeros(len(at), np.int64), best.argmax(axis=1)
        for j in range(blocks.max() - 1, -1, -1):
            texts = order[:alive[j]]
            last[first[texts] + j] = label[texts]
            label[texts] = before[first[texts] + j, label[texts]]
        enter = before[rows, last]
        for t in range(_BLOCK - 1, -1, -1):
            path[at[real[:, t], t]] = last[real[:, t]]
            last = np.where(real[:, t], back[t, enter, last, rows], last)
        return path

    def fit(self, groups: Groups, truth: np.ndarray, off: np.ndarray, epochs: int = 40, rate: float = 0.3,
            l2: float = 1e-4) -> "ChainCRF":
        """Maximises the likelihood of the label sequences (full-batch AdaGrad, deterministic)."""
        k, rows = len(self.labels), 1 << self.bits
        owners = [np.arange(len(truth)) if c is None else np.repeat(np.arange(len(truth)), c) for _, c in groups]
        follows = np.ones(len(truth), bool)
        follows[off[:-1][np.diff(off) > 0]] = False
        after = np.flatnonzero(follows)
        seen = np.zeros((k, k))
        np.add.at(seen, (truth[after - 1], truth[after]), 1)
        target = np.eye(k)[truth]
        squares, step_squares = np.full((rows, k), 1e-6), np.full((k, k), 1e-6)
        for _ in range(epochs):
            forward, backward, factor = self.messages(self.emissions(groups), off)
            gap = target - _normalised(forward * backward)
            slope = np.zeros((rows, k))
            for (ids, _), owner in zip(groups, owners):
                for j in range(k):
                    slope[:, j] += np.bincount(ids, gap[owner, j], rows)
            slope = slope / len(truth) - l2 * self.weights
            squares += slope ** 2
            self.weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
            pairs = forward[after - 1][:, :, None] * np.exp(self.transitions) * (factor * backward)[after][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            slope = (seen - expected) / len(truth) - l2 * self.transitions
            step_squares += slope ** 2
            self.transitions += rate * slope / np.sqrt(step_squares)
        return self
