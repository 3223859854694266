"""Lloyd's k-means from given seeds, built from DataFrame operators.

Points are rows with an array column of coordinates (``array<double>`` or
exact ``array<bigint>``); centroids carry a stable ``cluster_id`` (the seed's
position) for the whole run, so a centroid that loses all its points vanishes
without renumbering the others.

Execution model: the points are persisted once; every round is one job that
assigns each point to its nearest centroid (the centroids travel inside the
task as literals or a NumPy matrix, so the points are never shuffled) and
aggregates per-cluster coordinate sums and counts with a map-side partial
aggregation. Only those k rows reach the driver, which computes the new
centroids and the stop test and starts the next round from a fresh, flat plan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragline.functions.vectors import poison, squared_distance
from ragline.sources.lines import require

# Upper bound on the number of centroids shipped to tasks; they are held in memory by every task.
MAX_CENTROIDS = 100_000
# Above this many (centroid x dimension) terms, the NumPy assignment beats generated code.
EXPR_MAX_TERMS = 16
# Points of few dimensions are compared with centroids by tiles of so many that lie close together.
TILE, TILED_DIMS = 64, 8
# Points that are tiled at once, and the fewest points and centroids for which it pays to tile for one search.
TILED_AT_ONCE, TILED_ROWS, TILED_CENTROIDS = 200_000, 30_000, 200
DEFAULT_TOLERANCE = 1e-6
# Safety cap for runs meant to go on until they settle; Lloyd's iteration always settles in finitely many rounds.
CONVERGE_MAX_ROUNDS = 1000


@dataclass(frozen=True)
class Centroids:
    """An ordered set of centroids: ids ascending, one row of ``matrix`` per id."""

    ids: tuple[int, ...]
    matrix: np.ndarray

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def dims(self) -> int:
        return int(self.matrix.shape[1])

    @classmethod
    def from_mapping(cls, centres: Mapping[int, Sequence[float]]) -> "Centroids":
        ids = tuple(sorted(int(i) for i in centres))
        if not ids:
            raise ValueError("no centroids")
        rows = [np.asarray(centres[i], dtype=np.float64) for i in ids]
        dims = {len(r) for r in rows}
        if len(dims) != 1:
            raise ValueError(f"centroids have unequal coordinate counts: {sorted(dims)}")
        matrix = np.vstack(rows)
        if matrix.shape[1] == 0:
            raise ValueError("centroids have no coordinates")
        if not np.all(np.isfinite(matrix)):
            raise ValueError("centroids hold a non-finite value")
        return cls(ids, matrix)

    def as_dict(self) -> dict[int, list[float]]:
        return {i: [float(v) for v in row] for i, row in zip(self.ids, self.matrix)}


def collect_centroids(
    df: DataFrame,
    cluster_id: str = "cluster_id",
    centroid: str = "centroid",
    max_k: int = MAX_CENTROIDS,
) -> Centroids:
    """Bring a (small) centroid table to the driver, validated.

    Fails on an empty table, more than ``max_k`` rows, repeated ids, unequal
    coordinate counts and null or non-finite values.
    """
    rows = df.select(cluster_id, centroid).limit(max_k + 1).collect()
    if not rows:
        raise ValueError("the seed set is empty")
    if len(rows) > max_k:
        raise ValueError(f"more than {max_k} centroids")
    centres: dict[int, list[float]] = {}
    for r in rows:
        vec = r[centroid]
        if vec is None or any(v is None for v in vec):
            raise ValueError(f"centroid {r[cluster_id]} holds a null value")
        if r[cluster_id] in centres:
            raise ValueError(f"centroid id {r[cluster_id]} appears twice")
        centres[r[cluster_id]] = [float(v) for v in vec]
    return Centroids.from_mapping(centres)


def require_vectors(points: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Fail the job on a null, non-finite or wrongly sized coordinate vector."""
    vec = F.col(features)
    values = [F.get(vec, i).cast("double") for i in range(dims)]
    bad = vec.isNull() | (F.size(vec) != dims) | F.coalesce(F.isnan(poison(values)), F.lit(True))
    return require(
        points,
        F.when(bad, F.lit("bad vector")),
        F.concat(
            F.lit(f"point vector must hold {dims} finite values, got: "),
            F.coalesce(F.to_json(vec), F.lit("null")),
        ),
    )


def _choose_strategy(strategy: str, centroids: Centroids) -> str:
    if strategy == "auto":
        return "expr" if centroids.k * centroids.dims <= EXPR_MAX_TERMS else "arrow"
    if strategy not in ("expr", "arrow"):
        raise ValueError(f"unknown strategy {strategy!r}")
    return strategy


def _assign_expr(points: DataFrame, centroids: Centroids, features: str) -> DataFrame:
    candidates = [
        F.struct(squared_distance(features, row).alias("d2"), F.lit(int(cid)).alias("cid"))
        for cid, row in zip(centroids.ids, centroids.matrix)
    ]
    best = F.array_min(F.array(*candidates))
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.cid").cast("int").alias("cluster_id"),
        F.col("_best.d2").alias("sq_distance"),
    )


def _coordinates(batch, features: str) -> np.ndarray:
    """The coordinates of an Arrow batch, one row per point, in their own type."""
    values = batch.column(batch.schema.get_field_index(features)).flatten()
    return values.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _gathered(batches):
    """The rows of Arrow batches in fewer, larger ones."""
    import pyarrow as pa

    held, n = [], 0
    for rb in batches:
        held.append(rb)
        n += rb.num_rows
        if n >= TILED_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _tiled(x: np.ndarray, size: int = TILE) -> np.ndarray:
    """An order of the points in which every ``size`` of them lie close together.

    Sorted into slabs by the first coordinate, each slab into columns by the second, and so on.
    """
    n, d = x.shape
    parts, order, place = math.ceil((n / size) ** (1 / d)), np.arange(n), np.arange(n)
    for j in range(d):
        order = order[np.lexsort((x[order, j], place // (size * parts ** (d - j))))]
    return order


def _tiles(x: np.ndarray, size: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Points as tiles (tile, coordinate, point), and the middle and reach of each tile.

    The last tile is filled up with copies of the last point.
    """
    full = np.concatenate([x, np.repeat(x[-1:], -len(x) % size, axis=0)]).reshape(-1, size, x.shape[1])
    tiles = np.ascontiguousarray(full.transpose(0, 2, 1))
    values = tiles.astype(np.float64, copy=False)
    middle = values.min(axis=2) / 2 + values.max(axis=2) / 2
    reach = np.sqrt(((values - middle[:, :, None]) ** 2).sum(axis=1).max(axis=1))
    return tiles, np.column_stack([middle, reach])


def _nearest_in_tiles(
    tiles: np.ndarray, about: np.ndarray, matrix: np.ndarray, second: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """What :func:`_nearest` returns, for each point of each tile.

    A centroid is compared with the points of a tile only if it can be the nearest of any: it may lie
    farther from the tile's middle than the nearest one by twice the tile's reach.
    """
    (count, d, size), k = tiles.shape, len(matrix)
    best, least = np.empty((count, size), dtype=np.int64), np.empty((count, size), dtype=np.float64)
    after = np.empty((count, size), dtype=np.float64) if second else None
    # Far above the rounding errors of the distances.
    slack = 1e-12 * max(np.abs(about).max(), np.abs(matrix).max())
    near = np.empty((count, k), dtype=bool)
    chunk = max(1, 100_000 // k)
    for lo in range(0, count, chunk):
        part = about[lo : lo + chunk]
        far = np.sqrt(sum((part[:, j, None] - matrix[None, :, j]) ** 2 for j in range(d)))
        limit = np.partition(far, 1, axis=1)[:, 1] if second else far.min(axis=1)
        near[lo : lo + chunk] = far <= (limit + 2 * part[:, d] + slack)[:, None]
    number = near.sum(axis=1)
    turn, chunk = np.argsort(number, kind="stable"), max(1, 8192 // size)
    for lo in range(0, count, chunk):
        rows = turn[lo : lo + chunk]
        # Ascending, so that ties go to the first; tiles with fewer are filled up with others, which are farther.
        tried = np.argsort(~near[rows], axis=1, kind="stable")[:, : number[rows[-1]]]
        x = [tiles[rows, j].astype(np.float64, copy=False) for j in range(d)]
        b, who = np.full((len(rows), size), np.inf), np.repeat(tried[:, :1], size, axis=1)
        a, dist, diff = np.full_like(b, np.inf), np.empty_like(b), np.empty_like(b)
        for t in range(tried.shape[1]):
            centre = matrix[tried[:, t]]
            for j in range(d):
                np.subtract(x[j], centre[:, j, None], out=diff if j else dist)
                if j:
                    np.multiply(diff, diff, out=diff)
                    np.add(dist, diff, out=dist)
                else:
                    np.multiply(dist, dist, out=dist)
            np.copyto(who, tried[:, t, None], where=dist < b)
            if second:
                np.minimum(a, np.maximum(b, dist), out=a)
            np.minimum(b, dist, out=b)
        best[rows], least[rows] = who, b
        if second:
            after[rows] = a
    return best, least, after


def _nearest(x: np.ndarray, matrix: np.ndarray, second: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Row of the nearest centroid of each point, its squared distance, and with ``second`` that of the next one."""
    k, d = matrix.shape
    if d <= TILED_DIMS and k >= TILED_CENTROIDS and len(x) >= TILED_ROWS:
        order = _tiled(x)
        found = _nearest_in_tiles(*_tiles(x[order]), matrix, second)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return tuple(None if f is None else f.ravel()[back] for f in found)
    best, least = np.empty(len(x), dtype=np.int64), np.empty(len(x), dtype=np.float64)
    after = np.empty(len(x), dtype=np.float64) if second else None
    # Distances of one chunk stay in the processor's cache.
    chunk = max(1, 30_000 // k)
    for lo in range(0, len(x), chunk):
        xs = x[lo : lo + chunk]
        dist = np.zeros((len(xs), k), dtype=np.float64)
        for j in range(d):
            diff = xs[:, j, None] - matrix[None, :, j]
            diff *= diff
            dist += diff
        b = dist.argmin(axis=1)
        rows = np.arange(len(xs))
        best[lo : lo + chunk] = b
        least[lo : lo + chunk] = dist[rows, b]
        if second:
            dist[rows, b] = np.inf
            after[lo : lo + chunk] = dist.min(axis=1)
    return best, least, after


def _assign_arrow(points: DataFrame, centroids: Centroids, features: str) -> DataFrame:
    ids = np.asarray(centroids.ids, dtype=np.int32)
    matrix = np.ascontiguousarray(centroids.matrix, dtype=np.float64)

    def assign(batches):
        import pyarrow as pa

        for rb in _gathered(batches) if centroids.k >= TILED_CENTROIDS and centroids.dims <= TILED_DIMS else batches:
            best, least = np.zeros(0, np.int64), np.zeros(0)
            if rb.num_rows:
                best, least, _ = _nearest(_coordinates(rb, features).astype(np.float64, copy=False), matrix)
            yield pa.RecordBatch.from_arrays(
                [*rb.columns, pa.array(ids[best], pa.int32()), pa.array(least, pa.float64())],
                names=[*rb.schema.names, "cluster_id", "sq_distance"],
            )

    schema = T.StructType(
        [
            *points.schema.fields,
            T.StructField("cluster_id", T.IntegerType(), True),
            T.StructField("sq_distance", T.DoubleType(), True),
        ]
    )
    return points.mapInArrow(assign, schema)


def pack_points(points: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Validated points as tiles, for many rounds of :func:`cluster_totals`.

    A row holds up to ``TILE`` points of one task that lie close together: their number ``n``, their
    coordinates (``doubles`` or ``bigints``, one coordinate after another) and ``about`` them the
    middle and reach. Points of more than ``TILED_DIMS`` dimensions come back as they are.
    """
    kind = {"array<double>": "doubles", "array<bigint>": "bigints"}.get(dict(points.dtypes)[features])
    if dims > TILED_DIMS or kind is None:
        return points.select(features)

    def pack(batches):
        import pyarrow as pa

        for rb in _gathered(batches):
            x = _coordinates(rb, features)
            tiles, about = _tiles(x[_tiled(x.astype(np.float64, copy=False))])
            n = np.full(len(tiles), TILE, np.int32)
            n[-1] -= -len(x) % TILE
            columns = [pa.array(n), pa.array([t.tobytes() for t in tiles], pa.binary()), pa.array([t.tobytes() for t in about], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["n", kind, "about"])

    return points.select(features).mapInArrow(pack, f"n int, {kind} binary, about binary")


def _is_packed(points: DataFrame) -> bool:
    return points.columns in (["n", "doubles", "about"], ["n", "bigints", "about"])


def _read_tiles(batches, dims: int, whole: bool):
    """Per stretch of packed points: each coordinate of all points, and a search for their nearest centroids."""
    for rb in batches:
        n = rb.column(0).to_numpy()
        tiles = np.frombuffer(b"".join(rb.column(1).to_pylist()), np.int64 if whole else np.float64).reshape(-1, dims, TILE)
        about = np.frombuffer(b"".join(rb.column(2).to_pylist())).reshape(-1, dims + 1)
        step = max(1, len(tiles))
        if whole and len(tiles):
            # So few at once that their sums fit 64 bits.
            step = min(step, max(1, (2**63 - 1) // max(1, -int(tiles.min()), int(tiles.max())) // TILE))
        for lo in range(0, len(tiles), step):
            part, near = tiles[lo : lo + step], about[lo : lo + step]
            real = np.arange(TILE) < n[lo : lo + step, None]

            def search(matrix, second, part=part, near=near, real=real):
                return tuple(None if f is None else f[real] for f in _nearest_in_tiles(part, near, matrix, second))

            yield [part[:, j][real] for j in range(dims)], search


def _read_rows(batches, features: str):
    """The same for points in rows."""
    for rb in batches:
        if rb.num_rows:
            raw = _coordinates(rb, features)
            x = raw.astype(np.float64, copy=False)
            yield list(raw.T), lambda matrix, second, x=x: _nearest(x, matrix, second)


def cluster_totals(points: DataFrame, models: Sequence[Centroids], features: str = "features", separation: bool = False) -> DataFrame:
    """Totals of each cluster of several centroid sets, in one pass: ``model, cluster_id, n, sse, apart, s0, s1, ...``.

    Points, in rows or packed by :func:`pack_points`, are assigned and added up batch by batch inside
    the tasks, so only a few rows per batch leave them. ``s0`` and so on are the coordinate sums, exact
    for integers. With ``separation``, ``apart`` adds up ``(b - a) / b`` for distances a to the own and
    b to the next centroid (0 where b is 0); it is null for a set of one.
    """
    dims, packed = models[0].dims, _is_packed(points)
    whole = "bigints" in points.columns if packed else dict(points.dtypes)[features] == "array<bigint>"
    matrices = [np.ascontiguousarray(m.matrix, dtype=np.float64) for m in models]
    ids = [np.asarray(m.ids, dtype=np.int32) for m in models]

    def add(batches):
        import pyarrow as pa

        for x, search in _read_tiles(batches, dims, whole) if packed else _read_rows(batches, features):
            if whole and max(max(-int(c.min()), int(c.max())) for c in x) * len(x[0]) >= 2**63:
                raise OverflowError("coordinates are too large to be added up exactly in 64 bits")
            for model, matrix in enumerate(matrices):
                k = len(matrix)
                best, least, after = search(matrix, separation and k > 1)
                n = np.bincount(best, minlength=k)
                got = np.flatnonzero(n)
                sums = []
                for c in x:
                    total = np.zeros(k, np.int64) if whole else np.bincount(best, c, k)
                    if whole:
                        np.add.at(total, best, c)
                    sums.append(pa.array(total[got]))
                apart = pa.nulls(len(got), pa.float64())
                if after is not None:
                    far = np.sqrt(after)
                    share = np.divide(far - np.sqrt(least), far, out=np.zeros(len(far)), where=far > 0)
                    apart = pa.array(np.bincount(best, share, k)[got])
                columns = [
                    pa.array(np.full(len(got), model, np.int32)), pa.array(ids[model][got]), pa.array(n[got]),
                    pa.array(np.bincount(best, least, k)[got]), apart, *sums,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["model", "cluster_id", "n", "sse", "apart", *(f"s{i}" for i in range(dims))])

    kind = "bigint" if whole else "double"
    parts = (points if packed else points.select(features)).mapInArrow(
        add, "model int, cluster_id int, n bigint, sse double, apart double, " + ", ".join(f"s{i} {kind}" for i in range(dims))
    )
    # Whole numbers may pass 64 bits when all batches are added.
    sums = [F.expr(f"sum({f'cast(s{i} AS decimal(38, 0))' if whole else f's{i}'}) AS s{i}") for i in range(dims)]
    return parts.groupBy("model", "cluster_id").agg(F.expr("sum(n) AS n"), F.expr("sum(sse) AS sse"), F.expr("sum(apart) AS apart"), *sums)


def label_changes(points: DataFrame, old: Centroids, new: Centroids, features: str = "features") -> DataFrame:
    """How many points have which nearest centroid in two sets: ``old, new, n``.

    Points may be packed by :func:`pack_points`. They are counted batch by batch inside the tasks.
    """
    packed = _is_packed(points)
    whole = "bigints" in points.columns
    matrices = [np.ascontiguousarray(m.matrix, dtype=np.float64) for m in (old, new)]
    ids = [np.asarray(m.ids, dtype=np.int32) for m in (old, new)]

    def count(batches):
        import pyarrow as pa

        for _, search in _read_tiles(batches, old.dims, whole) if packed else _read_rows(batches, features):
            before, after = (search(matrix, False)[0] for matrix in matrices)
            pairs, n = np.unique(before * new.k + after, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[0][pairs // new.k]), pa.array(ids[1][pairs % new.k]), pa.array(n)], ["old", "new", "n"]
            )

    parts = (points if packed else points.select(features)).mapInArrow(count, "old int, new int, n bigint")
    return parts.groupBy("old", "new").agg(F.sum("n").alias("n"))


def assign_nearest(
    points: DataFrame,
    centroids: Centroids,
    features: str = "features",
    strategy: str = "auto",
    validate: bool = True,
) -> DataFrame:
    """Add ``cluster_id`` and ``sq_distance``: the nearest centroid by squared Euclidean distance.

    Ties go to the lowest ``cluster_id``. A nested-loop nearest-neighbour
    join in which the centroids ride inside each task, so the points are
    never shuffled. ``strategy`` is ``'expr'`` (generated code, for small
    k x d), ``'arrow'`` (NumPy over Arrow batches) or ``'auto'``.
    """
    if validate:
        points = require_vectors(points, centroids.dims, features)
    how = _choose_strategy(strategy, centroids)
    if how == "expr":
        return _assign_expr(points, centroids, features)
    return _assign_arrow(points, centroids, features)


def with_distance(assigned: DataFrame) -> DataFrame:
    """Replace ``sq_distance`` with the Euclidean ``distance``."""
    return assigned.withColumn("distance", F.sqrt("sq_distance")).drop("sq_distance")


def cluster_sums(assigned: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Element-wise coordinate sums, member count and squared error per cluster.

    Sums keep the coordinate type, so integer coordinates add exactly in 64
    bits. A hash aggregation with a partial step per task: only k rows per
    task cross the shuffle.
    """
    sums = [F.sum(F.col(features)[i]).alias(f"_s{i}") for i in range(dims)]
    return assigned.groupBy("cluster_id").agg(
        *sums, F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("sse")
    ).select(
        "cluster_id",
        F.array(*[F.col(f"_s{i}") for i in range(dims)]).alias("sums"),
        "n",
        "sse",
    )


def cluster_means(sums: DataFrame) -> DataFrame:
    """Turn per-cluster sums into double means; an empty cluster has no row."""
    return sums.select(
        "cluster_id",
        F.transform("sums", lambda s: s.cast("double") / F.col("n")).alias("centroid"),
        "n",
    )


def kmeans_step(points: DataFrame, centroids: Centroids, features: str = "features", strategy: str = "auto") -> DataFrame:
    """One Lloyd update as a DataFrame: ``cluster_id, centroid, n`` for every cluster that got points."""
    assigned = assign_nearest(points, centroids, features, strategy)
    return cluster_means(cluster_sums(assigned, centroids.dims, features))


def centroid_shift(old: DataFrame, new: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Euclidean movement of each old centroid; a vanished one has null shift and is not converged."""
    moved = old.alias("o").join(new.alias("n"), "cluster_id", "left")
    d2 = F.aggregate(
        F.zip_with("o.centroid", "n.centroid", lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
    shift = F.when(F.col("n.centroid").isNotNull(), F.sqrt(d2))
    return moved.select(
        "cluster_id",
        shift.alias("shift"),
        F.coalesce(shift <= tol, F.lit(False)).alias("converged"),
    )


def convergence_summary(shifts: DataFrame) -> DataFrame:
    """One row: centroids entering the round, how many settled, and whether all did."""
    return shifts.agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if("converged").alias("n_converged"),
    ).select("k", "n_converged", (F.col("k") == F.col("n_converged")).alias("all_converged"))


@dataclass
class RoundStats:
    """One Lloyd round: the centroids that entered it and what the update made of them."""

    round: int
    entering: Centroids
    counts: dict[int, int]
    sse: dict[int, float]
    updated: Centroids | None
    shifts: dict[int, float]
    tol: float = DEFAULT_TOLERANCE

    @property
    def vanished(self) -> list[int]:
        return [i for i in self.entering.ids if i not in self.counts]

    @property
    def n_converged(self) -> int:
        return sum(1 for s in self.shifts.values() if s <= self.tol)

    @property
    def cost(self) -> float:
        return float(sum(self.sse.values()))


@dataclass
class KMeansRun:
    """The outcome of :func:`lloyd`: per-round statistics and the labelling centroids."""

    rounds: list[RoundStats] = field(default_factory=list)
    labelling: Centroids | None = None
    stop_round: int = 0
    converged: bool = False


def _one_round(
    points: DataFrame,
    centroids: Centroids,
    features: str,
    strategy: str,
    validate: bool,
) -> tuple[dict[int, list[float]], dict[int, int], dict[int, float]]:
    if _is_packed(points):
        rows = cluster_totals(points, [centroids]).collect()
    elif _choose_strategy(strategy, centroids) == "arrow" and dict(points.dtypes)[features] in ("array<bigint>", "array<double>"):
        valid = require_vectors(points, centroids.dims, features) if validate else points
        rows = cluster_totals(valid, [centroids], features).collect()
    else:
        assigned = assign_nearest(points, centroids, features, strategy, validate)
        # One hash aggregation written as SQL text: a handful of calls into the JVM
        # per round instead of several per dimension.
        sums = [F.expr(f"sum(`{features}`[{i}]) AS s{i}") for i in range(centroids.dims)]
        rows = assigned.groupBy("cluster_id").agg(*sums, F.expr("count(1) AS n"), F.expr("sum(sq_distance) AS sse")).collect()
    # Means as float(sum) / n: the sum is rounded to a double once, then divided.
    new = {r["cluster_id"]: [float(r[f"s{i}"]) / r["n"] for i in range(centroids.dims)] for r in rows}
    counts = {r["cluster_id"]: r["n"] for r in rows}
    errors = {r["cluster_id"]: r["sse"] for r in rows}
    return new, counts, errors


def _spread(points: DataFrame) -> DataFrame:
    """Spread points read in fewer splits than the cluster has task slots.

    Every round runs one task per cached partition, so a handful of large
    input splits would leave most executors idle for the whole run. Inputs
    already split wider than the cluster are left as they are.
    """
    slots = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < slots:
        return points.repartition(slots)
    return points


def lloyd(
    points: DataFrame,
    seeds: Centroids,
    max_rounds: int = 15,
    tol: float = DEFAULT_TOLERANCE,
    early_stop: bool = True,
    features: str = "features",
    strategy: str = "auto",
    on_update=None,
    cached: bool = False,
    validate: bool = True,
) -> KMeansRun:
    """Run Lloyd's algorithm from ``seeds``.

    Round r assigns every point to the nearest centroid entering it, then
    moves each centroid to the mean of its members; a centroid without
    members vanishes for good and ids never change.

    * ``early_stop``: stop in the first round in which no centroid vanished
      and every centroid moved at most ``tol`` (Euclidean), else in round
      ``max_rounds``. Labels come from the centroids that entered the
      stopping round.
    * otherwise: ``max_rounds - 1`` updates, then label with their result.

    ``on_update(iteration, centroids)`` is called after each update, with
    ``iteration`` counting from 0 (used to write snapshots).

    The points are validated and persisted for the run, unless ``cached`` says the
    caller already holds them validated in memory. Turn ``validate`` off for points that
    their reader has checked: a second check would parse their lines again. For many
    centroids they are held as tiles (see :func:`pack_points`); points that come as tiles stay so.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    packed = _is_packed(points)
    data = points if packed else points.select(features)
    if not cached:
        data = _spread(require_vectors(data, seeds.dims, features) if validate and not packed else data)
    if not packed and _choose_strategy(strategy, seeds) == "arrow":
        data = pack_points(data, seeds.dims, features)
    held = not cached or (_is_packed(data) and not packed)
    if held:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    run = KMeansRun()
    current = seeds
    updates = max_rounds if early_stop else max_rounds - 1
    try:
        for r in range(1, updates + 1):
            new, counts, errors = _one_round(data, current, features, strategy, validate=False)
            updated = Centroids.from_mapping(new) if new else None
            shifts = {}
            for cid, row in zip(current.ids, current.matrix):
                if cid in new:
                    diff = np.asarray(new[cid]) - row
                    shifts[cid] = math.sqrt(float(np.sum(diff * diff)))
            stats = RoundStats(r, current, counts, errors, updated, shifts, tol)
            run.rounds.append(stats)
            if on_update is not None and updated is not None:
                on_update(r - 1, updated)
            settled = not stats.vanished and all(s <= tol for s in shifts.values())
            if early_stop and (settled or r == max_rounds):
                run.labelling = current
                run.stop_round = r
                run.converged = settled
                return run
            if updated is None:
                raise ValueError("every centroid vanished")
            current = updated
        run.labelling = current
        run.stop_round = max_rounds
        return run
    finally:
        if held:
            data.unpersist()


def kmeans_history(
    spark: SparkSession,
    points: DataFrame,
    seeds: Centroids,
    updates: int = 14,
    features: str = "features",
    strategy: str = "auto",
) -> DataFrame:
    """Centroids and member counts after each of ``updates`` updates, ``iteration`` from 0."""
    run = lloyd(points, seeds, max_rounds=updates + 1, early_stop=False, features=features, strategy=strategy)
    return history_frame(spark, run)


def history_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """The per-update centroids of a run as ``iteration, cluster_id, centroid, n`` rows."""
    rows = []
    for stats in run.rounds:
        if stats.updated is None:
            continue
        for cid, row in zip(stats.updated.ids, stats.updated.matrix):
            rows.append((stats.round - 1, int(cid), [float(v) for v in row], int(stats.counts[cid])))
    schema = "iteration int, cluster_id int, centroid array<double>, n bigint"
    return spark.createDataFrame(rows, schema)


def report_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """Per round: centroids entering, vanished, settled, total cost and the stop flag."""
    rows = [
        (s.round, s.entering.k, len(s.vanished), s.n_converged, s.cost, s.round == run.stop_round)
        for s in run.rounds
    ]
    schema = "round int, k_in int, vanished int, n_converged int, cost double, stopped boolean"
    return spark.createDataFrame(rows, schema)


def centroid_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """A centroid set as ``cluster_id, centroid`` rows."""
    rows = [(int(c), [float(v) for v in row]) for c, row in zip(centroids.ids, centroids.matrix)]
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>")


def _run_and_label(
    points: DataFrame,
    seeds: Centroids,
    features: str,
    strategy: str,
    labels_to: str | None,
    validate: bool,
    **run_args,
) -> tuple[DataFrame, KMeansRun]:
    if labels_to is None:
        run = lloyd(points, seeds, features=features, strategy=strategy, validate=validate, **run_args)
        return assign_nearest(points, run.labelling, features, strategy, validate), run
    # Hold the validated rows once for the whole run and the labelling pass,
    # write the labels as a table, then let the rows go.
    valid = require_vectors(points, seeds.dims, features) if validate else points
    held = _spread(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = lloyd(held, seeds, features=features, strategy=strategy, cached=True, **run_args)
        labels = assign_nearest(held, run.labelling, features, strategy, validate=False).drop(features)
        labels.write.mode("errorifexists").parquet(labels_to)
    finally:
        held.unpersist()
    return points.sparkSession.read.parquet(labels_to), run


def kmeans_fixed(
    points: DataFrame,
    seeds: Centroids,
    updates: int = 14,
    features: str = "features",
    strategy: str = "auto",
    labels_to: str | None = None,
    validate: bool = True,
) -> tuple[DataFrame, KMeansRun]:
    """Label every point after exactly ``updates`` updates, with no early stop.

    Without ``labels_to`` the labels come back as a lazy plan over ``points``.
    With it, the points are read and validated once for the run and the
    labelling pass, and the labels (every point column but the coordinates,
    plus ``cluster_id`` and ``sq_distance``) are written there as a table.
    """
    return _run_and_label(
        points, seeds, features, strategy, labels_to, validate, max_rounds=updates + 1, early_stop=False
    )


def kmeans_converge(
    points: DataFrame,
    seeds: Centroids,
    max_rounds: int = 15,
    tol: float = DEFAULT_TOLERANCE,
    features: str = "features",
    strategy: str = "auto",
    labels_to: str | None = None,
    validate: bool = True,
) -> tuple[DataFrame, KMeansRun]:
    """Label every point with the assignment of the round in which the run settles (see :func:`kmeans_fixed`)."""
    return _run_and_label(
        points, seeds, features, strategy, labels_to, validate, max_rounds=max_rounds, tol=tol, early_stop=True
    )


def kmeans_refresh(
    points: DataFrame, later: DataFrame, seeds: Centroids, updates: int = 14, features: str = "features", validate: bool = True
) -> tuple[Centroids, Centroids, dict[int, dict[str, int]]]:
    """Fit ``points``, fit them again together with ``later`` ones, and count what changed cluster.

    The second fit starts from the centroids that survive the first and keeps their ids. Returned
    are the centroids of both fits and, for each cluster that labels a point in either: ``old_n`` and
    ``new_n`` points labelled with it, and the ``points`` that ``moved_out`` of it or ``moved_in``.
    All points are read once and held as tiles (see :func:`pack_points`), which serve both fits and
    the counts. Both labels of a point come from its coordinates, so no ids are joined.
    """
    # Whole numbers become doubles if only one of the tables has them.
    kind = dict(points.select(features).union(later.select(features)).dtypes)[features]

    def held(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(features).cast(kind).alias(features))
        valid = require_vectors(rows, seeds.dims, features) if validate else rows
        return pack_points(_spread(valid), seeds.dims, features).persist(StorageLevel.MEMORY_AND_DISK)

    known, added = held(points), held(later)
    try:
        run = {"max_rounds": updates + 1, "early_stop": False, "features": features, "cached": True}
        old = lloyd(known, seeds, **run).labelling
        new = lloyd(known.union(added), old, **run).labelling
        counts: dict[int, dict[str, int]] = {}

        def count(cluster: int, name: str, n: int) -> None:
            own = counts.setdefault(cluster, dict.fromkeys(("old_n", "new_n", "moved_out", "moved_in"), 0))
            own[name] += n

        # One row for each pair of clusters that share a point, at most.
        for r in label_changes(known, old, new, features).collect():
            count(r["old"], "old_n", r["n"])
            count(r["new"], "new_n", r["n"])
            if r["old"] != r["new"]:
                count(r["old"], "moved_out", r["n"])
                count(r["new"], "moved_in", r["n"])
        for r in cluster_totals(added, [new], features).collect():
            count(r["cluster_id"], "new_n", r["n"])
        return old, new, counts
    finally:
        known.unpersist()
        added.unpersist()


def hash_sample(points: DataFrame, row_id: str, fraction: float, seed: int = 0) -> DataFrame:
    """A Bernoulli sample decided by a hash of ``row_id``: the same rows on every re-execution."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    scale = 1_000_000
    return points.where(F.pmod(F.xxhash64(F.col(row_id), F.lit(seed)), F.lit(scale)) < int(fraction * scale))


def random_centroids(points: DataFrame, k: int, seed: int = 0, features: str = "features") -> Centroids:
    """``k`` distinct points chosen at random, numbered 0 to k-1.

    Distinct points are ranked by a seeded hash and the first ``k`` are kept: each task
    keeps its own top rows, so the table is never sorted as a whole. Fewer than ``k``
    centroids come back only if the points hold fewer distinct values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = points.select(features).distinct().orderBy(F.xxhash64(F.col(features), F.lit(seed)), F.col(features))
    return Centroids.from_mapping({i: [float(v) for v in r[features]] for i, r in enumerate(ranked.limit(k).collect())})


def compare_models(points: DataFrame, models: Sequence[Centroids], updates: int = 14, features: str = "features") -> list[dict]:
    """Fit several centroid sets at once and tell how well each one fits.

    Every round updates all of them in one pass over the points, which are read and validated
    once. Per model: ``clusters`` that label a point, ``cost`` (summed squared distance) and
    ``separation`` (mean of ``(b - a) / b``, see :func:`cluster_totals`; null with one centroid left).
    """
    valid = _spread(require_vectors(points.select(features), models[0].dims, features))
    held = pack_points(valid, models[0].dims, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(updates):
            means = [{} for _ in models]
            for r in cluster_totals(held, models, features).collect():
                means[r["model"]][r["cluster_id"]] = [float(r[f"s{i}"]) / r["n"] for i in range(models[0].dims)]
            models = [Centroids.from_mapping(m) for m in means]
        totals = cluster_totals(held, models, features, separation=True).groupBy("model").agg(
            F.count(F.lit(1)).alias("clusters"), F.sum("sse").alias("cost"), (F.sum("apart") / F.sum("n")).alias("separation")
        )
        return [r.asDict() for r in totals.orderBy("model").collect()]
    finally:
        held.unpersist()


def spread_centroids(points: DataFrame, k: int, row_id: str, seed: int = 0, features: str = "features", rounds: int = 5) -> Centroids:
    """``k`` distinct points chosen at random so that distant ones are likelier, numbered from 0.

    Each round draws about ``2 * k`` points, each with a chance in proportion to its squared distance
    from those drawn before. The candidates are weighted by the points nearest to them, and ``k`` of
    them are drawn one by one by the same rule (k-means||). Fewer come back only if the points hold
    fewer distinct values. Draws follow from a hash of ``row_id``, so a repeated task draws the same points.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    held = _spread(points.select(F.col(row_id).alias("_id"), features)).persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        chosen, number = random_centroids(held, 1, seed, features), 0
        packed = pack_points(held, chosen.dims, features).persist(StorageLevel.MEMORY_AND_DISK)
        while True:
            totals = cluster_totals(packed, [chosen], features).collect()
            cost = sum(r["sse"] for r in totals)
            if cost == 0 or (number >= rounds and chosen.k >= k):
                break
            number += 1
            near = assign_nearest(held, chosen, features, "arrow", validate=False)
            chance = F.pmod(F.xxhash64("_id", F.lit(seed), F.lit(number)), F.lit(1 << 40)) / F.lit(float(1 << 40))
            drawn = near.where(chance * F.lit(cost) < F.col("sq_distance") * F.lit(2.0 * k)).select(features).distinct().collect()
            rows = [*chosen.matrix.tolist(), *sorted([float(v) for v in r[features]] for r in drawn)]
            chosen = Centroids.from_mapping(dict(enumerate(rows)))
    finally:
        held.unpersist()
        if packed is not None:
            packed.unpersist()
    if chosen.k <= k:
        return chosen
    weight = np.zeros(chosen.k)
    for r in totals:
        weight[r["cluster_id"]] = r["n"]
    random, picked, apart = np.random.default_rng(seed), [], np.ones(chosen.k)
    while len(picked) < k:
        share = np.where(weight > 0, weight, 1e-9) * apart
        picked.append(int(random.choice(chosen.k, p=share / share.sum())))
        new = ((chosen.matrix - chosen.matrix[picked[-1]]) ** 2).sum(axis=1)
        apart = new if len(picked) == 1 else np.minimum(apart, new)
    return Centroids.from_mapping(dict(enumerate(chosen.matrix[picked].tolist())))
