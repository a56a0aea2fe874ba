"""Passes over packed points against plain loops over the same made-up points."""

import numpy as np
import pytest

from chunkclust.operators.blocks import PointBlocks, _forecast, _scores, distances, random_order

SCHEMA = "gid long, point_id long, coords array<double>"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    return {1: np.round(rng.normal(0, 3, (3000, 3))), 2: rng.normal(5, 2, (700, 2)), 3: np.array([[1.0], [1.0], [-0.0], [0.0]])}


@pytest.fixture(scope="module")
def blocks(spark, points):
    rows = [(g, i, c) for g, x in points.items() for i, c in enumerate(x.tolist())]
    b = PointBlocks(spark.createDataFrame(rows, SCHEMA).repartition(5))
    yield b
    b.release()


def one_by_one(x, first, m):
    """Farthest picks with one look at all points for each."""
    chosen, score, free = [first], distances(x, x[first][None])[:, 0], (x != x[first]).any(axis=1)
    while len(chosen) < m and free.any():
        best = int(np.argmax(np.where(free, score, -1)))
        chosen.append(best)
        score, free = score + distances(x, x[best][None])[:, 0], free & (x != x[best]).any(axis=1)
    return chosen


def test_forecast_picks_equal_one_by_one(blocks, points):
    starts = [(g, i, points[g][i], m) for g, i, m in ((1, 17, 25), (2, 3, 12), (2, 4, 1), (3, 0, 5))]
    found = blocks.farthest(starts, [(np.zeros(0, np.int64), np.zeros((0, 1)))] * len(starts))
    assert [ids.tolist() for ids, _ in found] == [one_by_one(points[g], i, m) for g, i, _, m in starts]


def test_copies_take_no_more_passes(spark, points, monkeypatch):
    passes = []
    monkeypatch.setattr("chunkclust.operators.blocks._scores", lambda wanted: passes.append(copies) or _scores(wanted))
    found = {}
    for copies in (1, 12):
        rows = [(2, i + 1000 * n, c) for n in range(copies) for i, c in enumerate(points[2].tolist())]
        b = PointBlocks(spark.createDataFrame(rows, SCHEMA).repartition(4))
        found[copies] = b.farthest([(2, 3, points[2][3], 25)], [(np.zeros(0, np.int64), np.zeros((0, 2)))])[0][0].tolist()
        b.release()
    assert found[1] == found[12] and passes.count(12) == passes.count(1)


def test_forecast_follows_the_known_points():
    x = np.array([[0.0], [10.0], [4.0], [10.0]])
    assert _forecast([x[0]], dict(enumerate(x)), 4).tolist() == [[10.0], [4.0]]


def test_shuffled_vectors_are_distinct_and_in_order(blocks, points):
    for g, m in ((1, 40), (3, 9)):
        [(ids, x)] = blocks.shuffled([(g, ("key",), m)])
        place = random_order(np.arange(len(points[g])), ("key",))
        seen, want = set(), []
        for i in np.argsort(place):
            if tuple(points[g][i] + 0.0) not in seen and len(want) < m:
                seen.add(tuple(points[g][i] + 0.0))
                want.append(int(i))
        assert ids.tolist() == want and x.tolist() == (points[g][want] + 0.0).tolist()


@pytest.mark.parametrize("few", [0, 64])
def test_cluster_sums(blocks, points, monkeypatch, few):
    # Small portions: the fits take several passes.
    monkeypatch.setattr("chunkclust.operators.blocks.MAX_VALUES", 10)
    monkeypatch.setattr("chunkclust.operators.blocks.FEW_TASKS", few)
    asked = [(1, points[1][:4]), (2, points[2][:3]), (1, np.array([[0.0, 0.0, 0.0], [900.0, 0.0, 0.0]]))]
    for (g, c), (n, sums, _, d2) in zip(asked, blocks.cluster_sums(asked)):
        d = distances(points[g], c)
        own = d.argmin(axis=1)
        assert n.tolist() == np.bincount(own, minlength=len(c)).tolist()
        assert np.allclose(sums, [points[g][own == j].sum(axis=0) for j in range(len(c))])
        assert np.isclose(d2.sum(), (d.min(axis=1) ** 2).sum())
