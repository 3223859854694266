from collections import Counter

import numpy as np
import pytest

from ragline.operators import clustering as K

BLOBS = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]


def points(spark, coords, dtype="double"):
    cast = float if dtype == "double" else int
    rows = [(i, [cast(v) for v in c]) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, f"point_id bigint, features array<{dtype}>")


def seeds(*centres):
    return K.Centroids.from_mapping({i: list(c) for i, c in enumerate(centres)})


def labels(df):
    return [r["cluster_id"] for r in df.orderBy("point_id").collect()]


def step(spark, coords, centres, dtype="double", strategy="auto"):
    assigned = K.assign_nearest(points(spark, coords, dtype), centres, strategy=strategy)
    means = K.cluster_means(K.cluster_sums(assigned, centres.dims))
    return {r["cluster_id"]: (list(r["centroid"]), r["n"]) for r in means.collect()}


def test_two_blobs_one_step(spark):
    got = step(spark, BLOBS, seeds((0, 0), (10, 10)))
    assert got == {0: ([1.0, 1.0], 4), 1: ([11.0, 11.0], 4)}


def test_two_blobs_sums_exact_for_integers(spark):
    assigned = K.assign_nearest(points(spark, BLOBS, "bigint"), seeds((0, 0), (10, 10)))
    sums = {r["cluster_id"]: (list(r["sums"]), r["n"]) for r in K.cluster_sums(assigned, 2).collect()}
    assert sums == {0: ([4, 4], 4), 1: ([44, 44], 4)}


@pytest.mark.parametrize("strategy", ["expr", "arrow"])
def test_ties_go_to_lowest_id(spark, strategy):
    assigned = K.assign_nearest(points(spark, [(5, 5)]), seeds((0, 0), (10, 10)), strategy=strategy)
    assert labels(assigned) == [0]


def test_empty_cluster_vanishes_and_ids_stay(spark):
    got = step(spark, BLOBS, seeds((0, 0), (100, 100), (10, 10)))
    assert got == {0: ([1.0, 1.0], 4), 2: ([11.0, 11.0], 4)}


def test_equal_seeds_only_first_gets_points(spark):
    assert step(spark, BLOBS, seeds((0, 0), (0, 0))) == {0: ([6.0, 6.0], 8)}


def test_every_dimension_counts(spark):
    pts = [(0, 0), (2, 0), (0, 10), (2, 10)]
    assert labels(K.assign_nearest(points(spark, pts), seeds((1, 0), (1, 10)))) == [0, 0, 1, 1]
    fixed, _ = K.kmeans_fixed(points(spark, pts), seeds((1, 0), (1, 10)))
    assert labels(fixed) == [0, 0, 1, 1]


def test_sums_do_not_wrap_at_32_bits(spark):
    got = step(spark, [(2_000_000_000, 0), (2_000_000_000, 0)], seeds((0, 0)), dtype="bigint")
    assert got == {0: ([2.0e9, 0.0], 2)}


def test_wrong_dimension_fails(spark):
    with pytest.raises(Exception, match="must hold 2 finite values"):
        K.assign_nearest(points(spark, [(1, 2, 3)]), seeds((0, 0))).collect()


def test_non_finite_point_fails(spark):
    with pytest.raises(Exception, match="finite values"):
        K.assign_nearest(points(spark, [(float("nan"), 0.0)]), seeds((0, 0))).collect()


def test_no_seeds_fails(spark):
    empty = spark.createDataFrame([], "cluster_id int, centroid array<double>")
    with pytest.raises(ValueError, match="empty"):
        K.collect_centroids(empty)
    with pytest.raises(ValueError, match="non-finite"):
        seeds((float("inf"), 0))


ROUNDS = [(0, 0), (2, 0), (3, 0), (10, 0)]


@pytest.mark.parametrize(
    "max_rounds, expected",
    [(1, [0, 1, 1, 1]), (2, [0, 0, 1, 1]), (3, [0, 0, 0, 1]), (4, [0, 0, 0, 1])],
)
def test_round_counting(spark, max_rounds, expected):
    got, run = K.kmeans_converge(points(spark, ROUNDS), seeds((0, 0), (2, 0)), max_rounds=max_rounds)
    assert labels(got) == expected
    assert run.stop_round == max_rounds


def test_converge_stops_when_settled(spark):
    got, run = K.kmeans_converge(points(spark, ROUNDS), seeds((0, 0), (2, 0)))
    assert run.stop_round == 4 and run.converged
    assert [s.n_converged for s in run.rounds] == [1, 0, 0, 2]
    assert run.rounds[2].updated.as_dict()[0] == pytest.approx([5 / 3, 0.0])
    fixed, _ = K.kmeans_fixed(points(spark, ROUNDS), seeds((0, 0), (2, 0)), updates=1)
    assert labels(fixed) == [0, 0, 1, 1]


def test_two_blobs_converge_in_round_two(spark):
    _, run = K.kmeans_converge(points(spark, BLOBS), seeds((0, 0), (10, 10)))
    assert run.stop_round == 2
    assert [round(s, 9) for s in run.rounds[0].shifts.values()] == [round(2**0.5, 9)] * 2


def test_history_numbers_updates_from_zero(spark):
    hist = K.kmeans_history(spark, points(spark, ROUNDS), seeds((0, 0), (2, 0)), updates=3)
    rows = sorted((r["iteration"], r["cluster_id"], r["n"]) for r in hist.collect())
    assert rows == [(0, 0, 1), (0, 1, 3), (1, 0, 2), (1, 1, 2), (2, 0, 3), (2, 1, 1)]


def test_strategies_agree_and_cost_never_rises(spark):
    import random

    rng = random.Random(3)
    coords = [(rng.uniform(-50, 50), rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(400)]
    start = seeds(*coords[:12])
    a = labels(K.assign_nearest(points(spark, coords), start, strategy="expr"))
    b = labels(K.assign_nearest(points(spark, coords), start, strategy="arrow"))
    assert a == b
    run = K.lloyd(points(spark, coords), start, max_rounds=10, early_stop=False)
    costs = [s.cost for s in run.rounds]
    assert all(later <= earlier + 1e-6 for earlier, later in zip(costs, costs[1:]))


def test_shift_and_summary_frames(spark):
    old = K.centroid_frame(spark, seeds((0, 0), (100, 100), (10, 10)))
    new = spark.createDataFrame([(0, [1.0, 1.0]), (2, [10.0, 10.0])], "cluster_id int, centroid array<double>")
    shifts = {r["cluster_id"]: (r["shift"], r["converged"]) for r in K.centroid_shift(old, new).collect()}
    assert shifts[0][0] == pytest.approx(2**0.5) and shifts[0][1] is False
    assert shifts[1] == (None, False) and shifts[2] == (0.0, True)
    summary = K.convergence_summary(K.centroid_shift(old, new)).first()
    assert (summary["k"], summary["n_converged"], summary["all_converged"]) == (3, 1, False)


def test_random_centroids_are_distinct_points(spark):
    start = K.random_centroids(points(spark, BLOBS + BLOBS), 5, seed=1)
    assert start.k == 5 and len({tuple(r) for r in start.matrix}) == 5
    assert {tuple(r) for r in start.matrix} <= {tuple(float(v) for v in c) for c in BLOBS}


def test_hash_sample_is_repeatable(spark):
    df = spark.range(2000).withColumnRenamed("id", "point_id")
    a = {r["point_id"] for r in K.hash_sample(df, "point_id", 0.1, 5).collect()}
    b = {r["point_id"] for r in K.hash_sample(df, "point_id", 0.1, 5).collect()}
    assert a == b and 100 < len(a) < 300


def test_assignment_never_shuffles_points(spark):
    assigned = K.assign_nearest(points(spark, BLOBS), seeds((0, 0), (10, 10)))
    assert "Exchange" not in assigned._jdf.queryExecution().executedPlan().toString()


def brute_force(x, matrix):
    dist = sum((x[:, j, None] - matrix[None, :, j]) ** 2 for j in range(x.shape[1]))
    rows = np.arange(len(x))
    best = dist.argmin(axis=1)
    least = dist[rows, best]
    dist[rows, best] = np.inf
    return best, least, dist.min(axis=1)


@pytest.mark.parametrize("dims, k, spread", [(1, 5, 20), (3, 40, 9), (3, 300, 1e6), (8, 12, 3)])
def test_tiles_give_each_point_the_nearest_centroid_and_the_next(dims, k, spread):
    pick = np.random.default_rng(5)
    # Few different places, so that many distances tie.
    x = np.round(pick.normal(size=(5_003, dims)) * spread)
    matrix = x[pick.choice(len(x), k)]
    order = K._tiled(x)
    assert sorted(order) == list(range(len(x)))
    found = K._nearest_in_tiles(*K._tiles(x[order]), matrix, second=True)
    for got, want in zip(found, brute_force(x[order], matrix), strict=True):
        assert np.array_equal(got.ravel()[: len(x)], want)


def test_a_tile_meets_only_centroids_that_can_be_nearest():
    x = np.random.default_rng(6).normal(size=(40_000, 2))
    tiles, about = K._tiles(x[K._tiled(x)])
    # Tiles of an area small against that of all points.
    assert np.median(about[:, 2]) < 0.2


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_points_are_labelled_twice_where_they_are_held(spark, kind, monkeypatch):
    points = np.random.default_rng(6).integers(-50, 50, (700, 2))
    df = spark.createDataFrame([(p,) for p in points.tolist()], "features array<bigint>").selectExpr(f"cast(features AS array<{kind}>) features")
    old = K.Centroids((1, 4, 6), np.array([[-20.0, 0.0], [20.0, 5.0], [900.0, 0.0]]))
    new = K.Centroids((4, 7), np.array([[1.0, 30.0], [0.5, -30.0]]))
    own = [np.array(c.ids)[((points[:, None] - c.matrix) ** 2).sum(axis=2).argmin(axis=1)] for c in (old, new)]
    expected = Counter(zip(*(o.tolist() for o in own)))
    for held in (df, K.pack_points(df, 2)):
        assert {(r.old, r.new): r.n for r in K.label_changes(held, old, new).collect()} == expected
    # A refresh gives no row of its own to any point, and accepts whole numbers next to others.
    monkeypatch.setattr(K, "assign_nearest", None)
    later = spark.createDataFrame([([2.5, 30.0],)], "features array<double>")
    first, second, counts = K.kmeans_refresh(df, later, K.Centroids(tuple(range(9)), points[:9].astype(float)), updates=2)
    assert sum(c["old_n"] for c in counts.values()) == 700 and sum(c["new_n"] for c in counts.values()) == 701
    assert sum(c["moved_out"] for c in counts.values()) == sum(c["moved_in"] for c in counts.values())


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_packed_points_add_up_like_rows(spark, kind):
    big = 2**53 if kind == "bigint" else 300
    rows = [([i % 7 * big, i % 11],) for i in range(1_000)]
    df = spark.createDataFrame(rows, f"features array<{kind}>") if kind == "bigint" else spark.createDataFrame(
        [([float(v) for v in r[0]],) for r in rows], "features array<double>")
    models = [K.Centroids.from_mapping({4: [0.0, 0.0], 9: [5.0 * big, 5.0]})]
    packed = K.pack_points(df.repartition(3), 2)
    assert packed.columns[0] == "n" and packed.agg({"n": "sum"}).first()[0] == 1_000
    totals = {r["cluster_id"]: r for r in K.cluster_totals(packed, models).collect()}
    for cluster, near in ((4, (0, 1, 2)), (9, (3, 4, 5, 6))):
        mine = [r[0] for r in rows if r[0][0] // big in near]
        got = totals[cluster]
        assert (got["n"], int(got["s0"]), int(got["s1"])) == (len(mine), sum(r[0] for r in mine), sum(r[1] for r in mine))
