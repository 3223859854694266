"""Cluster models on small made-up tables, against plain NumPy versions of the same rules."""

import numpy as np
import pytest

from ragline.operators import clustering as K
from ragline.plans import points as point_plans


def nearest(points, centres):
    d = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return d.argmin(axis=1), np.sqrt(np.sort(d, axis=1))


def fitted(points, centres, updates=14):
    for _ in range(updates):
        own = nearest(points, centres)[0]
        centres = np.array([points[own == c].mean(axis=0) for c in range(len(centres)) if (own == c).any()])
    return centres


@pytest.fixture
def made(spark, scratch):
    """Points around five centres, and seeds of which one repeats and one lies far away."""
    random = np.random.default_rng(4)
    points = random.integers(-9, 9, (5, 2)).repeat(60, axis=0) * 10.0 + random.normal(size=(300, 2)).round(2)
    seeds = np.vstack([points[::13], points[:1], [[9e5, 9e5]]])[:25]

    def lines(rows, name, id_name):
        table = [(i, f"/{name}", i, f"{x} {y} label") for i, (x, y) in enumerate(rows.tolist())]
        spark.createDataFrame(table, f"{id_name} long, file_path string, n long, line string").write.parquet(f"{scratch}/{name}.parquet")

    lines(points, "point_lines", "point_id")
    lines(seeds, "seed_lines", "line_no")
    return scratch, points, seeds


def test_distant_starting_points_cost_less_than_random_ones(spark, sf001):
    points = point_plans.real_points(spark, sf001).select("point_id", "features").cache()
    rows = np.array([r.features for r in points.select("features").collect()])

    def cost(start):
        assert len({tuple(r) for r in start.matrix.tolist()}) == start.k == 40
        return (nearest(rows, fitted(rows, start.matrix, 5))[1][:, 0] ** 2).sum()

    spread = [cost(K.spread_centroids(points, 40, "point_id", seed)) for seed in range(4)]
    chance = [cost(K.random_centroids(points, 40, seed)) for seed in range(4)]
    assert np.mean(spread) < np.mean(chance)
    few = spark.createDataFrame([(i, [float(i % 3)]) for i in range(30)], "point_id long, features array<double>")
    assert sorted(K.spread_centroids(few, 5, "point_id").matrix.ravel()) == [0, 1, 2]


def test_sums_of_large_whole_numbers_are_exact(spark):
    big = 2**60
    points = spark.createDataFrame([([big + i],) for i in range(40)], "features array<bigint>").repartition(20)
    (row,) = K.cluster_totals(points, [K.Centroids.from_mapping({7: [0.0]})]).collect()
    assert (row.cluster_id, row.n, int(row.s0)) == (7, 40, 40 * big + 780)
