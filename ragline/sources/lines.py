"""Readers for line-oriented inputs: ragged delimited records, lookups, points and seeds.

Each reader accepts either a table that already holds one text line per row
(``line`` plus whatever id and position columns it carries) or, through
:func:`read_text_lines`, raw text files on any Hadoop-compatible file system.
Parsing is a single projection over the input; validation rides along as a
filter that raises, so a malformed line fails the job without an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.functions.text import split_fields
from ragline.functions.vectors import coordinate_tokens, line_pattern, parse_vector, plain_line_pattern, poison, token_problem


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into ``file_path, ord, line``.

    ``ord`` is a struct that sorts rows in file order even when a file is read
    in several splits: the file, the byte offset of the split, then a
    monotonically increasing id within the split. A byte-order mark that starts
    a file tells its encoding and is not part of the first line.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("ord"),
        F.col("value").alias("line"),
    )


def require(df: DataFrame, problem: Column, message: Column) -> DataFrame:
    """Fail the job on the first row where ``problem`` is not null.

    The check is a filter, so it survives column pruning and costs no extra
    pass: it runs inside whatever job consumes the rows.
    """
    return df.where(F.when(problem.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def with_fields(df: DataFrame, sep: str = ",", line: str = "line", out: str = "fields") -> DataFrame:
    """Add the list of fields of ``line`` (trailing empty fields dropped)."""
    return df.withColumn(out, split_fields(line, sep))


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read ragged delimited text files into ``file_path, ord, line, fields``."""
    return with_fields(read_text_lines(spark, paths), sep)


def scan_tagged(
    frames: Sequence[DataFrame],
    rules: Sequence[tuple[str, str]],
    path: str = "file_path",
    tag: str = "tag",
) -> DataFrame:
    """Union several inputs as one bag and tag each row by its file path.

    ``rules`` is an ordered list of ``(substring, tag)``; the first substring
    found anywhere in the path decides the tag, and rows matching no rule are
    dropped. All frames must share their column names.
    """
    if not frames:
        raise ValueError("scan_tagged needs at least one input")
    if not rules:
        raise ValueError("scan_tagged needs at least one rule")
    bag = frames[0]
    for other in frames[1:]:
        bag = bag.unionByName(other)
    expr = None
    for needle, value in rules:
        cond = F.col(path).contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return bag.withColumn(tag, expr).where(F.col(tag).isNotNull())


def scan_tagged_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    rules: Sequence[tuple[str, str]],
) -> DataFrame:
    """Read text files as one bag of ``file_path, ord, line, tag``, tagged by path."""
    return scan_tagged([read_text_lines(spark, paths)], rules)


def read_record_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Record or lookup files as ``rec_id, line_no, file_path, line``.

    ``rec_id`` is unique for one read of the files; ``line_no`` is the struct that sorts
    lines in file order (see :func:`read_text_lines`).
    """
    lines = read_text_lines(spark, paths)
    return lines.select(F.col("ord.row").alias("rec_id"), F.col("ord").alias("line_no"), "file_path", "line")


def read_point_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Point text files as ``point_id, file_path, line``; the id is unique for one read of the files."""
    lines = read_text_lines(spark, paths)
    return lines.select(F.col("ord.row").alias("point_id"), "file_path", "line")


def read_seed_lines(spark: SparkSession, path: str) -> DataFrame:
    """A seed or snapshot text file as ``line_no, file_path, line`` in file order.

    Numbering needs one ordered pass, so this is meant for seed files, which
    hold one line per centroid.
    """
    lines = read_text_lines(spark, path)
    return lines.select(
        (F.row_number().over(Window.orderBy("ord")) - 1).cast("bigint").alias("line_no"), "file_path", "line"
    )


def scan_lookup(
    df: DataFrame,
    sep: str = ",",
    line: str = "line",
    order: str = "line_no",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project lookup lines to ``ord, key, payload``.

    Field 0 is the key (possibly empty), field 1 the payload; later fields are
    ignored. A line with fewer than two fields fails the job with a message
    naming it.
    """
    fields = split_fields(line, sep)
    parsed = df.select(
        *keep,
        F.col(order).alias("ord"),
        F.col(line).alias("_line"),
        fields.alias("_fields"),
    )
    checked = require(
        parsed,
        F.when(F.size("_fields") < 2, F.lit("no_payload")),
        F.concat(
            F.lit("lookup line "),
            F.col("ord").cast("string"),
            F.lit(" has no payload: "),
            F.col("_line"),
        ),
    )
    return checked.select(
        *keep,
        "ord",
        F.col("_fields")[0].alias("key"),
        F.col("_fields")[1].alias("payload"),
    )


def point_problem(
    line: str | Column,
    dtype: str = "double",
    labelled: bool = True,
    dims: int | Column | None = None,
) -> Column:
    """Why a point line cannot be used, or null when it is fine.

    Problems, first that applies: ``too_few_tokens`` (a labelled line needs a
    coordinate and a label), ``not_a_number``, ``non_finite``,
    ``wrong_dimension`` (only when ``dims`` is given).
    """
    tokens = split_fields(line, " ")
    coords = coordinate_tokens(tokens, labelled)
    minimum = 2 if labelled else 1
    problem = F.when(F.size(tokens) < minimum, F.lit("too_few_tokens")).otherwise(token_problem(coords, dtype))
    if dims is not None:
        dims_col = dims if isinstance(dims, Column) else F.lit(int(dims))
        problem = F.coalesce(problem, F.when(F.size(coords) != dims_col, F.lit("wrong_dimension")))
        if isinstance(dims, int) and dims > 0:
            text = F.col(line) if isinstance(line, str) else line
            problem = F.when(~F.coalesce(text.rlike(plain_line_pattern(dims, dtype, labelled)), F.lit(False)), problem)
    return problem


def _point_dims(df: DataFrame, line: str, labelled: bool) -> int | None:
    row = (
        df.select(F.size(coordinate_tokens(split_fields(line, " "), labelled)).alias("d"))
        .limit(1)
        .collect()
    )
    return row[0]["d"] if row else None


def scan_points(
    df: DataFrame,
    dtype: str = "double",
    labelled: bool = True,
    dims: int | None = None,
    line: str = "line",
    keep: Sequence[str] = (),
    features: str = "features",
) -> DataFrame:
    """Parse space-separated point lines into ``features`` (and ``label``).

    ``dtype`` is ``'double'`` or ``'bigint'`` (exact 64-bit coordinates). With
    ``labelled`` the last token is kept as text in ``label``. Every line is
    validated; a bad token, a non-finite value or a coordinate count other
    than ``dims`` fails the job. Without ``dims``, the count of one line is
    taken as the expected count, so any disagreement between lines fails.
    """
    if dims is None:
        dims = _point_dims(df, line, labelled)
    if not dims:
        raise ValueError("points need at least one coordinate")
    stripped = F.rtrim(F.col(line))
    staged = df.select(*keep, F.col(line).alias("_line"), F.split(stripped, " ", -1).alias("_tokens"))
    values = [F.get("_tokens", i).try_cast(dtype) for i in range(dims)]
    well_formed = F.rtrim("_line").rlike(line_pattern(dims, dtype, labelled))
    if dtype == "bigint":
        broken = ~well_formed | poison(values).isNull()
    else:
        broken = ~well_formed | F.coalesce(F.isnan(poison(values)), F.lit(True))
    problem = point_problem("_line", dtype, labelled, dims)
    # One search settles most lines; a filter would split the line again for each coordinate.
    checked = staged.where(
        F.when(F.col("_line").rlike(plain_line_pattern(dims, dtype, labelled)), F.lit(True)).when(
            broken,
            F.raise_error(F.concat(F.lit("malformed point line ("), F.coalesce(problem, F.lit("non_finite")), F.lit("): "), F.col("_line"))),
        ).otherwise(F.lit(True))
    )
    out = [*keep, F.array(*[F.get("_tokens", i).cast(dtype) for i in range(dims)]).alias(features)]
    if labelled:
        out.append(F.element_at("_tokens", -1).alias("label"))
    return checked.select(*out)


def scan_centroids(
    df: DataFrame,
    labelled: bool = False,
    line: str = "line",
    order: str = "line_no",
) -> DataFrame:
    """Read seed or snapshot lines into ``cluster_id, centroid``.

    ``cluster_id`` is the 0-based position in ``order``. With ``labelled`` the
    last token of each line is a label and is dropped; otherwise every token is
    a coordinate. Values are doubles; bad or non-finite values, unequal
    coordinate counts and an empty input fail when the seeds are collected
    (see :func:`ragline.operators.clustering.collect_centroids`).
    """
    tokens = split_fields(line, " ")
    coords = coordinate_tokens(tokens, labelled)
    staged = df.select(F.col(order).alias("_ord"), F.col(line).alias("_line"), coords.alias("_coords"))
    checked = require(
        staged,
        point_problem("_line", "double", labelled),
        F.concat(F.lit("malformed seed line: "), F.col("_line")),
    )
    position = F.row_number().over(Window.orderBy("_ord")) - 1
    return checked.select(
        position.cast("int").alias("cluster_id"),
        parse_vector("_coords", "double").alias("centroid"),
    )
