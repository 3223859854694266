"""Clustering queries over point files and seed files.

Inputs, stored as Parquet tables under one folder:

* ``point_lines`` (``point_id, file_path, line_no, line``): ``x y z label``
  real-valued points;
* ``int_point_lines``: ``x y label`` integer points, kept exact in 64 bits;
* ``seed_lines``: labelled initial centroids ``x y z label``;
* ``int_seed_lines``: plain initial centroids ``x y``.

A seed's ``cluster_id`` is its line position, and stays its id for the whole
run. Every function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.functions.text import split_fields
from ragline.functions.vectors import coordinate_tokens
from ragline.operators import clustering as K
from ragline.session import fresh_dir, table
from ragline.sinks.text import assignment_text, write_centroids, write_lines
from ragline.sources.lines import point_problem, read_text_lines, scan_centroids, scan_points

FIXED_UPDATES = 14
MAX_ROUNDS = 15


def labelled_seeds(spark: SparkSession, base_dir: str) -> K.Centroids:
    """The labelled seeds, validated and collected (k rows)."""
    return K.collect_centroids(scan_centroids(table(spark, base_dir, "seed_lines"), labelled=True))


def plain_seeds(spark: SparkSession, base_dir: str) -> K.Centroids:
    """The plain seeds, validated and collected (k rows)."""
    return K.collect_centroids(scan_centroids(table(spark, base_dir, "int_seed_lines"), labelled=False))


def real_points(spark: SparkSession, base_dir: str, dims: int | None = None) -> DataFrame:
    """``point_id, features array<double>, label`` from the real point lines, validated."""
    return scan_points(table(spark, base_dir, "point_lines"), "double", dims=dims, keep=["point_id"])


def int_points(spark: SparkSession, base_dir: str, dims: int | None = None) -> DataFrame:
    """``point_id, features array<bigint>, label`` from the integer point lines, validated."""
    return scan_points(table(spark, base_dir, "int_point_lines"), "bigint", dims=dims, keep=["point_id"])


# ---- scans -------------------------------------------------------------------------------


def scan_real_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real point lines as coordinate vectors and labels; any malformed line fails the job."""
    return real_points(spark, base_dir)


def scan_int_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer point lines as exact 64-bit vectors and labels; any malformed line fails the job."""
    return int_points(spark, base_dir)


def scan_labelled_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled seeds as numbered centroids, label dropped; an empty or malformed set fails."""
    return K.centroid_frame(spark, labelled_seeds(spark, base_dir))


def scan_plain_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plain seeds as numbered centroids, every token a coordinate; an empty or malformed set fails."""
    return K.centroid_frame(spark, plain_seeds(spark, base_dir))


# ---- one assignment ----------------------------------------------------------------------


def assign_nearest_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every real point with its nearest labelled seed and the Euclidean distance to it."""
    seeds = labelled_seeds(spark, base_dir)
    assigned = K.assign_nearest(real_points(spark, base_dir, seeds.dims), seeds)
    return K.with_distance(assigned).select("point_id", "cluster_id", "distance")


def assign_nearest_int_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every integer point with its nearest plain seed and the Euclidean distance to it."""
    seeds = plain_seeds(spark, base_dir)
    assigned = K.assign_nearest(int_points(spark, base_dir, seeds.dims), seeds)
    return K.with_distance(assigned).select("point_id", "cluster_id", "distance")


def cluster_sums_first_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 64-bit coordinate sums and counts per plain seed after one assignment."""
    seeds = plain_seeds(spark, base_dir)
    assigned = K.assign_nearest(int_points(spark, base_dir, seeds.dims), seeds)
    return K.cluster_sums(assigned, seeds.dims).select("cluster_id", "sums", "n")


def cluster_means_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean vector and count of the real points of each label."""
    points = real_points(spark, base_dir)
    dims = len(points.select("features").first()["features"])
    return points.groupBy("label").agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("centroid"),
        F.count(F.lit(1)).alias("n"),
    )


def kmeans_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Lloyd update of the labelled seeds: the mean and size of every non-empty cluster."""
    seeds = labelled_seeds(spark, base_dir)
    assigned = K.assign_nearest(real_points(spark, base_dir, seeds.dims), seeds)
    return K.cluster_means(K.cluster_sums(assigned, seeds.dims)).select("cluster_id", "centroid", "n")


def centroid_shift_first_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each labelled seed moves in the first update, and whether it settled."""
    seeds = labelled_seeds(spark, base_dir)
    return K.centroid_shift(K.centroid_frame(spark, seeds), kmeans_step(spark, base_dir))


def convergence_summary_first_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: seeds entering the first update, how many settled, whether all did."""
    return K.convergence_summary(centroid_shift_first_round(spark, base_dir))


# ---- iterated k-means --------------------------------------------------------------------


def kmeans_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after each of 14 updates from the labelled seeds, numbered from 0."""
    seeds = labelled_seeds(spark, base_dir)
    return K.kmeans_history(spark, real_points(spark, base_dir, seeds.dims), seeds, FIXED_UPDATES)


def _fixed_real(spark: SparkSession, base_dir: str) -> tuple[DataFrame, K.KMeansRun]:
    seeds = labelled_seeds(spark, base_dir)
    return K.kmeans_fixed(real_points(spark, base_dir, seeds.dims), seeds, FIXED_UPDATES, labels_to=fresh_dir(spark, "labels"))


def kmeans_fixed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every real point's cluster after exactly 14 updates, with no early stop."""
    labels, _ = _fixed_real(spark, base_dir)
    return labels.select("point_id", "cluster_id")


def kmeans_fixed_int_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every integer point's cluster after exactly 14 updates from the plain seeds."""
    seeds = plain_seeds(spark, base_dir)
    labels, _ = K.kmeans_fixed(int_points(spark, base_dir, seeds.dims), seeds, FIXED_UPDATES, labels_to=fresh_dir(spark, "labels"))
    return labels.select("point_id", "cluster_id")


def kmeans_converge_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every real point's cluster in the round the run settles (at most 15 rounds)."""
    seeds = labelled_seeds(spark, base_dir)
    labels, run = K.kmeans_converge(real_points(spark, base_dir, seeds.dims), seeds, MAX_ROUNDS, labels_to=fresh_dir(spark, "labels"))
    return labels.select("point_id", "cluster_id", F.lit(run.stop_round).cast("int").alias("rounds"))


def kmeans_convergence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round of the early-stopping run: centroids in, vanished, settled, cost, stopped."""
    seeds = labelled_seeds(spark, base_dir)
    run = K.lloyd(real_points(spark, base_dir, seeds.dims), seeds, MAX_ROUNDS, early_stop=True)
    return K.report_frame(spark, run)


def kmeans_cost_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per final cluster of the fixed-round run: size, centroid and squared error."""
    labels, run = _fixed_real(spark, base_dir)
    stats = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("sse"))
    centres = F.broadcast(K.centroid_frame(spark, run.labelling))
    return stats.join(centres, "cluster_id").select("cluster_id", "n", "centroid", "sse")


def vanished_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeds that lose all their points during the 14 updates, with the update (from 1)."""
    seeds = labelled_seeds(spark, base_dir)
    run = K.lloyd(real_points(spark, base_dir, seeds.dims), seeds, FIXED_UPDATES + 1, early_stop=False)
    rows = [(int(cid), stats.round) for stats in run.rounds for cid in stats.vanished]
    return spark.createDataFrame(rows, "cluster_id int, update int")


def label_cluster_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points counted by their own label and their fixed-round cluster."""
    labels, _ = _fixed_real(spark, base_dir)
    return labels.groupBy("label", "cluster_id").agg(F.count(F.lit(1)).alias("points"))


def kmeans_random_init(spark: SparkSession, base_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """100 clusters from randomly chosen points, iterated until no centroid moves more than 1e-6."""
    points = real_points(spark, base_dir)
    start = K.random_centroids(points, k, seed)
    labels, run = K.kmeans_converge(points, start, max_rounds=K.CONVERGE_MAX_ROUNDS)
    if not run.converged:
        raise RuntimeError(f"centroids still moved after {K.CONVERGE_MAX_ROUNDS} rounds")
    centres = F.broadcast(K.centroid_frame(spark, run.labelling))
    return labels.join(centres, "cluster_id").select("point_id", "cluster_id", "centroid")


def kmeans_sampled_fit(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Fit the seeded k-means on a sample of points, then label every point with the fitted centroids.

    The sample is a deterministic Bernoulli draw (a hash of the point id), so
    a re-executed task picks the same points.
    """
    seeds = labelled_seeds(spark, base_dir)
    points = real_points(spark, base_dir, seeds.dims)
    sample = K.hash_sample(points, "point_id", fraction, seed)
    _, run = K.kmeans_converge(sample, seeds, MAX_ROUNDS)
    labels = K.assign_nearest(points, run.labelling)
    return K.with_distance(labels).select("point_id", "cluster_id", "distance")


# ---- checks ------------------------------------------------------------------------------


def int_point_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer points with a coordinate outside the 32-bit range."""
    lo, hi = -(2**31), 2**31 - 1
    points = int_points(spark, base_dir)
    out_of_range = F.filter("features", lambda x: (x < lo) | (x > hi))
    return (
        points.withColumn("dims_out", F.size(out_of_range).cast("int"))
        .where(F.col("dims_out") > 0)
        .select(
            "point_id",
            F.array_max(F.transform("features", lambda x: F.abs(x))).alias("max_abs"),
            "dims_out",
        )
    )


def point_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real point lines that would fail a clustering run, with the first problem found."""
    first_seed = (
        table(spark, base_dir, "seed_lines")
        .orderBy("line_no")
        .limit(1)
        .select(F.size(coordinate_tokens(split_fields("line", " "), True)).alias("d"))
        .collect()
    )
    dims = first_seed[0]["d"] if first_seed else None
    lines = table(spark, base_dir, "point_lines")
    problem = point_problem("line", "double", labelled=True, dims=dims)
    return lines.select("point_id", "file_path", "line_no", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def point_line_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed real point lines, written to a quarantine table and read back."""
    target = fresh_dir(spark, "point_quarantine")
    point_problems(spark, base_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def seed_line_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seed with its dimension and the earliest equal seed of the same set, if any."""

    def one(name: str, label: str, labelled: bool) -> DataFrame:
        seeds = scan_centroids(table(spark, base_dir, name), labelled=labelled)
        return seeds.select(F.lit(label).alias("seed_set"), "cluster_id", "centroid")

    both = one("seed_lines", "labelled", True).unionByName(one("int_seed_lines", "plain", False))
    first = both.groupBy("seed_set", "centroid").agg(F.min("cluster_id").alias("_first"))
    return both.join(first, ["seed_set", "centroid"]).select(
        "seed_set",
        "cluster_id",
        F.size("centroid").cast("int").alias("dims"),
        F.when(F.col("_first") < F.col("cluster_id"), F.col("_first")).alias("duplicate_of"),
    )


# ---- approximate summaries ---------------------------------------------------------------


def approx_hot_labels(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Labels holding at least ``share`` of all points, with their row counts.

    Counting by label is a hash aggregation with a map-side partial step, so
    a label holding most rows costs no more than any other; the counts are
    exact, which is within any error bound.
    """
    labels = real_points(spark, base_dir).select("label")
    total = labels.count()
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(total * share)).select(
        "label", F.col("rows").cast("double").alias("est_rows")
    )


def approx_cluster_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of point-to-seed distance per cluster."""
    dist = assign_nearest_seed(spark, base_dir)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10_000)
    return dist.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cluster_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---- text output -------------------------------------------------------------------------


def write_centroid_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first update's centroids written as a snapshot file, read back line by line."""
    prefix = fresh_dir(spark, "snapshot") + "/centres-"
    path = write_centroids(kmeans_step(spark, base_dir), prefix, 0)
    lines = read_text_lines(spark, path)
    return lines.select(
        (F.row_number().over(Window.orderBy("ord")) - 1).cast("int").alias("line_index"),
        F.col("line").alias("text"),
    )


def labelled_int_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer points with their nearest plain seed."""
    seeds = plain_seeds(spark, base_dir)
    return K.assign_nearest(int_points(spark, base_dir, seeds.dims), seeds)


def write_assignment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled integer points written in plain and tuple style, each to its own new folder."""
    labelled = labelled_int_points(spark, base_dir).select(
        "point_id",
        assignment_text("features", "cluster_id", "plain").alias("plain"),
        assignment_text("features", "cluster_id", "tuple").alias("tuple"),
    )
    out = fresh_dir(spark, "assignments")
    write_lines(labelled, "plain", f"{out}/plain")
    write_lines(labelled, "tuple", f"{out}/tuple")
    return labelled

