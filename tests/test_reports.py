"""Queries whose answers are approximate, random or self-checking, tested by their laws."""

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ragline.plans import people, points


def _duck(sql):
    return duckdb.connect().sql(sql).fetchall()


def test_distinct_line_estimates_within_five_percent(spark, sf01):
    est = {r["file_path"]: r["est_distinct"] for r in people.approx_distinct_lines_per_file(spark, sf01).collect()}
    exact = dict(_duck(f"select file_path, count(distinct line) from '{sf01}/person_lines.parquet' group by 1"))
    assert est.keys() == exact.keys()
    assert all(abs(est[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_distance_quantiles_are_member_distances_of_the_right_rank(spark, sf001):
    got = points.approx_cluster_distance_quantiles(spark, sf001).collect()
    members = {}
    for r in points.assign_nearest_seed(spark, sf001).collect():
        members.setdefault(r["cluster_id"], []).append(r["distance"])
    assert {r["cluster_id"] for r in got} == set(members)
    for r in got:
        d = sorted(members[r["cluster_id"]])
        n = len(d)
        assert r["n"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(d) if v == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_random_init_reaches_a_fixed_point(spark, sf001):
    rows = points.kmeans_random_init(spark, sf001, k=20).collect()
    pts = {r["point_id"]: r["features"] for r in points.real_points(spark, sf001).collect()}
    assert len(rows) == len(pts)
    centres = {}
    for r in rows:
        centres.setdefault(r["cluster_id"], tuple(r["centroid"]))
        assert centres[r["cluster_id"]] == tuple(r["centroid"])
    assert len(centres) <= 20
    for r in rows[:300]:
        mine = sum((a - b) ** 2 for a, b in zip(pts[r["point_id"]], r["centroid"]))
        best = min(sum((a - b) ** 2 for a, b in zip(pts[r["point_id"]], c)) for c in centres.values())
        assert mine <= best * (1 + 1e-9) + 1e-9
    sums = {}
    for r in rows:
        s = sums.setdefault(r["cluster_id"], [0.0, 0.0, 0.0, 0])
        for i, v in enumerate(pts[r["point_id"]]):
            s[i] += v
        s[3] += 1
    for cid, s in sums.items():
        mean = [v / s[3] for v in s[:3]]
        assert math.dist(mean, centres[cid]) <= 1e-6


def test_sampled_fit_labels_every_point(spark, sf001):
    got = points.kmeans_sampled_fit(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/point_lines.parquet").count()
    assert got.where(F.col("cluster_id").isNull()).count() == 0


def test_centroid_snapshot_text(spark, sf001):
    rows = points.write_centroid_snapshot(spark, sf001).orderBy("line_index").collect()
    step = points.kmeans_step(spark, sf001).orderBy("cluster_id").collect()
    assert [r["line_index"] for r in rows] == list(range(len(step)))
    for r, s in zip(rows, step):
        assert [float(v) for v in r["text"].split(" ")[:-1]] == list(s["centroid"])


def test_point_check_finds_no_problem_in_clean_tables(spark, sf001):
    assert points.point_line_check(spark, sf001).count() == 0


def test_odd_tables_run_the_join_reports(spark, data_root):
    odd = f"{data_root}/odd"
    assert people.join_broadcast_codes(spark, odd).count() > 0
    assert people.fact_key_profile(spark, odd).count() >= 1


def test_odd_embeddings_with_null_vectors_fail(spark, data_root):
    from ragline.plans import embeddings

    with pytest.raises(Exception):
        embeddings.embedding_kmeans_fixed_labels(spark, f"{data_root}/odd").collect()


def test_rerunning_a_merged_batch_changes_nothing(spark, sf001, scratch):
    from ragline.operators.merge import merge_batch, merged_table

    rows = people.enriched_deliveries(spark, sf001)
    first = rows.where(F.col("rec_id") % 2 == 0)
    assert merge_batch(spark, scratch, first, "a")
    before = Counter(tuple(r) for r in merged_table(spark, scratch).collect())
    assert not merge_batch(spark, scratch, first, "a")
    assert Counter(tuple(r) for r in merged_table(spark, scratch).collect()) == before
    assert merge_batch(spark, scratch, rows, "b")
    assert merged_table(spark, scratch).count() == rows.select("file_path", "line_no").distinct().count()


def test_late_rows_of_a_merged_day_are_added(spark, scratch):
    from ragline.operators.merge import merge_batches

    # Invented deliveries.
    rows = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], "rec_id long, line string, day string")
    assert merge_batches(spark, scratch, rows.where("rec_id = 1"), "day") == ["d1"]
    assert merge_batches(spark, scratch, rows, "day") == ["d1", "d2"]
    assert merge_batches(spark, scratch, rows, "day") == []
    assert sorted(r.line for r in spark.read.parquet(scratch).collect()) == ["a", "b", "c"]


def test_lookup_change_touches_only_changed_keys(spark):
    from ragline.operators.keys import GENDER_WORDS
    from ragline.operators.merge import apply_changes, payload_changes

    # Invented records and codes.
    facts = spark.createDataFrame([(1, "a,Male", "Male"), (2, "b,Female", "Female"), (3, "c,unknown", "unknown")], "rec_id bigint, line string, key string")
    old = spark.createDataFrame([(0, "Male", "M"), (1, "Female", "F")], "ord bigint, key string, payload string")
    new = spark.createDataFrame([(0, "Male", "M2"), (1, "Female", "F"), (2, "unknown", "U")], "ord bigint, key string, payload string")
    changes = payload_changes(facts, old, new, GENDER_WORDS)
    got = {r["rec_id"]: (r["old_payload"], r["new_payload"]) for r in changes.collect()}
    assert got == {1: ("M", "M2"), 3: (None, "U")}
    enriched = spark.createDataFrame([(1, "a,Male", "Male", "M"), (2, "b,Female", "Female", "F")], "rec_id bigint, line string, key string, payload string")
    after = {r["rec_id"]: r["payload"] for r in apply_changes(enriched, changes).collect()}
    assert after == {1: "M2", 2: "F", 3: "U"}


def test_point_problems_on_built_lines(spark, scratch):
    # Invented point lines, one per problem kind.
    lines = ["1 2 3 g", "1 2 g", "1 x 3 g", "1 NaN 3 g", "1 1e999 3 g", "g", "", "1.5 -2 +3E2 noise"]
    spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)], "point_id bigint, file_path string, line_no bigint, line string").write.parquet(f"{scratch}/point_lines.parquet")
    spark.createDataFrame([(0, "s", "0 0 0 s0")], "line_no bigint, file_path string, line string").write.parquet(f"{scratch}/seed_lines.parquet")
    got = {r["point_id"]: r["problem"] for r in points.point_problems(spark, scratch).collect()}
    assert got == {1: "wrong_dimension", 2: "not_a_number", 3: "non_finite", 4: "non_finite", 5: "too_few_tokens", 6: "too_few_tokens"}
    from compare import assert_same
    from ragline.plans.reference_sql import reference_sql

    assert_same(points.point_problems(spark, scratch), scratch, reference_sql("point_line_check"))


def test_sampled_fit_generalises_to_held_out_points(spark, sf01):
    fitted = points.kmeans_sampled_fit(spark, sf01)
    from ragline.operators.clustering import hash_sample, kmeans_converge

    pts = points.real_points(spark, sf01)
    inside = hash_sample(pts, "point_id", 0.1, 11).select("point_id", F.lit(True).alias("inside"))
    held_out = fitted.join(inside, "point_id", "left_anti").agg(F.median("distance")).first()[0]
    full, _ = kmeans_converge(pts, points.labelled_seeds(spark, sf01))
    full_median = full.agg(F.median(F.sqrt("sq_distance"))).first()[0]
    assert held_out <= 1.25 * full_median


def test_merging_all_batches_at_once_is_idempotent(spark, sf001, scratch):
    from ragline.operators.merge import merge_batches, merged_table

    rows = people.enriched_deliveries(spark, sf001).withColumn("day", F.to_date("arrived_at").cast("string"))
    first = merge_batches(spark, scratch, rows, "day")
    before = Counter(tuple(r) for r in merged_table(spark, scratch).collect())
    assert first and merge_batches(spark, scratch, rows, "day") == []
    assert Counter(tuple(r) for r in merged_table(spark, scratch).collect()) == before


def test_any_field_join_paths_agree_on_the_tables(spark, sf001):
    from ragline.operators.joins import join_any_field

    fact = people.facts(spark, sf001).select("rec_id", "fields")
    lookup = people.codes(spark, sf001)
    cols = ["rec_id", "key", "payload"]
    as_set = Counter(tuple(r) for r in join_any_field(fact, lookup).select(cols).collect())
    exploded = Counter(tuple(r) for r in join_any_field(fact, lookup, max_keys=1).select(cols).collect())
    assert as_set == exploded and sum(as_set.values()) > 0
