import pytest
from pyspark.sql import functions as F

from ragline.operators import clustering as K
from ragline.operators.merge import merge_batch, merge_payload_changes
from ragline.sinks.publish import path_exists, publish
from ragline.sources.lines import point_problem, scan_centroids, scan_delimited, scan_points


def test_text_files_keep_order_and_fields(spark, scratch):
    lines = [f"{i},x,,".rstrip() for i in range(50)]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    df = scan_delimited(spark, f"{scratch}/in")
    got = [r["line"] for r in df.orderBy("ord").collect()]
    assert got == lines
    assert df.first()["fields"][1] == "x"


def test_point_parsing_accepts_number_spellings(spark):
    df = spark.createDataFrame([(1, "12 1.50 1.2345E7 g1"), (2, "-3 +4 .5 noise")], "point_id bigint, line string")
    got = {r["point_id"]: (r["features"], r["label"]) for r in scan_points(df, keep=["point_id"]).collect()}
    assert got == {1: ([12.0, 1.5, 12345000.0], "g1"), 2: ([-3.0, 4.0, 0.5], "noise")}


@pytest.mark.parametrize("bad", ["1 2d 3 g", "1 NaN 3 g", "1 2 g", "g", "1 2 3 4 g", "1  2 3 g"])
def test_point_parsing_rejects_bad_lines(spark, bad):
    df = spark.createDataFrame([(1, "1 2 3 g"), (2, bad)], "point_id bigint, line string")
    with pytest.raises(Exception, match="malformed point line"):
        scan_points(df, dims=3, keep=["point_id"]).collect()


def test_integer_points_stay_exact(spark):
    df = spark.createDataFrame([(1, "2147483648 -9000000000000 7")], "point_id bigint, line string")
    assert scan_points(df, "bigint", keep=["point_id"]).first()["features"] == [2147483648, -9000000000000]
    bad = spark.createDataFrame([(1, "1.5 2 7")], "point_id bigint, line string")
    with pytest.raises(Exception, match="not_a_number"):
        scan_points(bad, "bigint").collect()


def test_seed_scans(spark):
    labelled = spark.createDataFrame([(1, "3 4 s1"), (0, "1 2 s0")], "line_no bigint, line string")
    assert K.collect_centroids(scan_centroids(labelled, labelled=True)).as_dict() == {0: [1.0, 2.0], 1: [3.0, 4.0]}
    plain = spark.createDataFrame([(0, "1 2")], "line_no bigint, line string")
    assert K.collect_centroids(scan_centroids(plain)).as_dict() == {0: [1.0, 2.0]}


def test_publish_is_all_or_nothing(spark, scratch):
    target = f"{scratch}/out"
    df = spark.range(100).select(F.col("id").cast("string").alias("value"))
    doomed = df.where(F.when(F.col("value") == "77", F.raise_error(F.lit("stop"))).otherwise(F.lit(True)))
    with pytest.raises(Exception):
        publish(spark, target, lambda p: doomed.write.text(p))
    from ragline.sinks.publish import path_exists

    assert not path_exists(spark, target)
    publish(spark, target, lambda p: df.write.text(p))
    assert spark.read.text(target).count() == 100
    with pytest.raises(FileExistsError):
        publish(spark, target, lambda p: df.write.text(p))


def test_tagged_text_files(spark, scratch):
    from ragline.sources.lines import scan_tagged_files

    spark.createDataFrame([("a",)], "value string").write.text(f"{scratch}/table1")
    spark.createDataFrame([("b",)], "value string").write.text(f"{scratch}/table2")
    spark.createDataFrame([("c",)], "value string").write.text(f"{scratch}/other")
    got = scan_tagged_files(spark, [f"{scratch}/table1", f"{scratch}/table2", f"{scratch}/other"], [("table1", "1"), ("table2", "2")])
    assert sorted((r["line"], r["tag"]) for r in got.collect()) == [("a", "1"), ("b", "2")]


def test_kmeans_step_operator(spark):
    df = spark.createDataFrame([(i, [float(x), float(y)]) for i, (x, y) in enumerate([(0, 0), (2, 2), (10, 10), (12, 12)])], "point_id bigint, features array<double>")
    got = {r["cluster_id"]: (list(r["centroid"]), r["n"]) for r in K.kmeans_step(df, K.Centroids.from_mapping({0: [0, 0], 1: [10, 10]})).collect()}
    assert got == {0: ([1.0, 1.0], 2), 1: ([11.0, 11.0], 2)}


def test_a_refresh_changes_only_rows_with_a_new_payload(spark, scratch):
    rows = [(1, "a,K", "K", "old", 0), (2, "b,L", "L", "same", 0), (3, "c,M", "M", "gone", 0)]
    merge_batch(spark, scratch, spark.createDataFrame(rows, "rec_id long, line string, key string, payload string, version int"), "enriched")
    changes = [(1, "a,K", "K", "old", "new"), (3, "c,M", "M", "gone", None), (4, "d,N", "N", None, "first")]
    changes = spark.createDataFrame(changes, "rec_id long, line string, key string, old_payload string, new_payload string")
    now = merge_payload_changes(spark, scratch, changes, version=1)
    assert {tuple(r) for r in now.collect()} == {(1, "a,K", "K", "new"), (2, "b,L", "L", "same"), (4, "d,N", "N", "first")}
    assert spark.read.parquet(scratch).count() == 6


def test_short_plain_lines_need_no_further_check(spark):
    lines = ["1 2 a", "1. .5 a  ", "-1e9 +2E-7 a", "1e308 1 a", "1e309 1 a", "1e99 " + "9" * 250 + " a", "9" * 400 + " 1 a", "1 2", "1 2 3 a",
             "1  2 a", " 1 2 a", "NaN 1 a", "x 1 a", "1 2 a b", "", " ", "1 2 a\n", "9223372036854775807 1 a", "9223372036854775808 1 a", None]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for dtype in ("double", "bigint"):
        for labelled in (True, False):
            # With the dimension as a column, every line is checked token by token.
            got = df.select(point_problem("line", dtype, labelled, 2).alias("quick"), point_problem("line", dtype, labelled, F.lit(2)).alias("full")).collect()
            assert [r["quick"] for r in got] == [r["full"] for r in got]
