"""Likeness of players against brute force on small and skewed points."""

import numpy as np
import pytest

from playstyle.operators import density, nearest


def brute_nearest(rows, n):
    ids, points = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    for i, point in enumerate(points):
        distance = np.sqrt(((points - point) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if j != i][:n]
        yield from ((ids[i], place + 1, ids[j], pytest.approx(distance[j])) for place, j in enumerate(order))


@pytest.mark.parametrize("count", [1, 4, 1500])
def test_nearest_points_over_many_blocks(spark, monkeypatch, count):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    monkeypatch.setattr(nearest, "LOOKED_UP", 50)
    rnd = np.random.default_rng(count)
    points = np.round(rnd.normal(size=(count, 3)) ** 3, 2)
    points[count // 2 :: 2] = points[0]
    points[:20, 2] = 1.0
    rows = [(f"p{i}", *map(float, p)) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "id string, x double, y double, z double")
    got = sorted(map(tuple, nearest.nearest_points(table, 5).collect()))
    assert got == sorted(brute_nearest(rows, 5), key=lambda r: r[:3])


def brute_groups(rows, radius, least):
    ids, points = [r[0] for r in rows], np.array([r[1:] for r in rows])
    distance = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    close = distance <= radius
    core = close.sum(axis=1) >= least
    group = {}
    for i in sorted(np.flatnonzero(core), key=ids.__getitem__):
        todo = [] if i in group else [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = ids[i]
                todo += np.flatnonzero(close[j] & core).tolist()
    for i, name in enumerate(ids):
        near = min(((distance[i, j], ids[j], j) for j in np.flatnonzero(close[i] & core)), default=None)
        yield name, "core" if core[i] else "edge" if near else "rare", group[near[2]] if near else None


@pytest.mark.parametrize("spread", [0.5, 2.0, 6.0])
def test_density_groups(spark, spread):
    rnd = np.random.default_rng(int(spread * 10))
    points = rnd.choice([-9.0, 0.0, 9.0], (700, 3)) * (spread > 1) + rnd.normal(size=(700, 3)) * spread / 2
    points[:200] = points[0]
    # Two dense walls that face each other just beyond the radius, and two just within it.
    wall = rnd.uniform(0, 0.3, (40, 3)) * [0, 1, 1]
    points[200:360] = np.concatenate([wall + [50 + x, 0, 0] for x in (0, 1.01, 5, 5.995)])
    rows = [(f"p{i}", *map(float, p)) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "id string, x double, y double, z double")
    got = density.density_groups(table, 1.0, 5).select("id", "kind", "group").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(brute_groups(rows, 1.0, 5), key=lambda r: r[0])
