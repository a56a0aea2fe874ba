"""The clusters of one run as the driver holds them: a few summaries, merged and folded in NumPy.

A model is bounded by the run's settings (k discard clusters, a few times k
mini-clusters), never by its points.  The tables of ``operators.merge`` apply
the same rules to stored summaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Summary:
    """Count, sums and centred moments of a cluster; see ``operators.summary``."""
    n: int
    sum: np.ndarray
    sumsq: np.ndarray
    m2: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    @classmethod
    def of(cls, row) -> Summary:
        return cls(int(row.n), *(np.asarray(getattr(row, c), float) for c in ("sum", "sumsq", "m2", "lo", "hi")))

    def __add__(self, other: Summary) -> Summary:
        n, lo, hi = self.n + other.n, np.minimum(self.lo, other.lo), np.maximum(self.hi, other.hi)
        off = self.sum / self.n - other.sum / other.n
        m2 = np.where(lo == hi, 0.0, self.m2 + other.m2 + off * off * (self.n / n * other.n))
        return Summary(n, self.sum + other.sum, self.sumsq + other.sumsq, m2, lo, hi)

    @property
    def centroid(self) -> np.ndarray:
        """The mean; of equal values, exactly the value."""
        return np.where(self.lo == self.hi, self.lo, self.sum / self.n)

    @property
    def sd(self) -> np.ndarray:
        return np.sqrt(self.m2 / self.n)

    @property
    def no_spread(self) -> bool:
        return bool((self.lo == self.hi).all())

    def values(self) -> list:
        return [self.n, *(v.tolist() for v in (self.sum, self.sumsq, self.m2, self.lo, self.hi))]

    def distance(self, x: np.ndarray, equal_only: bool) -> float:
        """Mahalanobis distance of a point; with ``equal_only``, a cluster without spread knows only points equal to its own."""
        if equal_only and self.no_spread:
            return 0.0 if (x == self.lo).all() else np.inf
        sd = self.sd
        z = np.divide(x - self.centroid, sd, out=np.zeros(len(sd)), where=sd != 0)
        return float(np.sqrt((z * z).sum()))


Clusters = dict[int, Summary]


def greedy_pairs(near: list[tuple[float, int, int]]) -> list[tuple[int, int]]:
    """Closest pairs first, then the lower ids; a pair is taken if neither side is."""
    used: set = set()
    taken = []
    for _, a, b in sorted(near):
        if not {a, b} & used:
            used |= {a, b}
            taken.append((a, b))
    return taken


def merge_close(cs: Clusters, threshold: float, equal_only: bool = False) -> Clusters:
    """One greedy pass over pairs whose mutual nearness is below the threshold: merged pairs first, then the rest."""
    ids = sorted(cs)
    near = [(d, a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
            if (d := (cs[b].distance(cs[a].centroid, equal_only) + cs[a].distance(cs[b].centroid, equal_only)) / 2) < threshold]
    pairs = greedy_pairs(near)
    merged = [cs[a] + cs[b] for a, b in pairs]
    return dict(enumerate(merged + [cs[c] for c in ids if not any(c in p for p in pairs)]))


def fold(ds: Clusters, cs: Clusters, k: int, sequential: bool = False) -> Clusters:
    """Every mini-cluster joins the discard cluster with the nearest centroid; neither input changes.

    Distances are measured before any joins, or, if ``sequential``, after each
    join in the order of the ids.  Without discard clusters, the ``k`` largest
    mini-clusters take their place.
    """
    ds, cs = dict(ds), dict(cs)
    if not ds:
        ds = {i: cs.pop(c) for i, c in enumerate(sorted(cs, key=lambda c: (-cs[c].n, c))[:k])}
    before = dict(ds)
    for c in sorted(cs):
        at = ds if sequential else before
        target = min(sorted(at), key=lambda d: float(np.sqrt(((cs[c].centroid - at[d].centroid) ** 2).sum())))
        ds[target] = ds[target] + cs[c]
    return ds
