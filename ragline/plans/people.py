"""Enrichment and data-quality queries over the person record files and the code lookup.

Inputs, stored as Parquet tables under one folder:

* ``person_lines`` (``rec_id, file_path, line_no, arrived_at, line``): raw
  comma-separated person records, one row per delivered line;
* ``code_lines`` (``line_no, file_path, line``): the ``key,payload`` lookup.

The join key of a person record is found by value: the leftmost field that
is exactly one of the gender words (:data:`GENDER_WORDS`). Every function
takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ragline.functions.text import batch_date, position_in, split_fields
from ragline.operators.joins import (
    join_any_field,
    join_broadcast,
    join_shuffle_hash,
    join_sort_merge,
    last_per_key,
    lookup_left,
)
from ragline.operators.keys import GENDER_WORDS, extract_key, filter_keyed
from ragline.operators.merge import merge_batches, merged_table
from ragline.operators.misspelled import match_near_words
from ragline.session import fresh_dir, table
from ragline.sources.lines import scan_lookup, scan_tagged, with_fields


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person lines with their fields."""
    return with_fields(table(spark, base_dir, "person_lines"))


def codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated lookup lines as ``ord, key, payload`` (``ord`` = line_no)."""
    return scan_lookup(table(spark, base_dir, "code_lines"))


def vocabulary_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup lines whose key is a gender word: the only ones a vocabulary key can meet.

    Filtering here bounds the lookup to one row per line of at most seven
    keys before it is joined, which makes its broadcast safe by construction.
    """
    return codes(spark, base_dir).where(F.col("key").isin(list(GENDER_WORDS)))


def keyed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person line with ``key`` (null when no field is a gender word)."""
    return extract_key(facts(spark, base_dir))


# ---- scans -------------------------------------------------------------------------------


def scan_fact_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw person line with its list of fields, trailing empty fields dropped."""
    return facts(spark, base_dir).select("rec_id", "line", "fields")


def scan_tagged_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person and code lines as one bag, tagged ``1`` (table1 path) or ``2`` (table2 path)."""
    person = table(spark, base_dir, "person_lines").select(
        F.lit("person_lines").alias("source"),
        F.col("rec_id").alias("row_ref"),
        "file_path",
        "line",
    )
    code = table(spark, base_dir, "code_lines").select(
        F.lit("code_lines").alias("source"),
        F.col("line_no").alias("row_ref"),
        "file_path",
        "line",
    )
    tagged = scan_tagged([person, code], [("table1", "1"), ("table2", "2")])
    return tagged.select("source", "row_ref", "tag", "line")


def scan_lookup_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup lines as ``ord, key, payload``; a line without a payload fails the job."""
    return codes(spark, base_dir)


def last_code_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One payload per lookup key: the one on its last line."""
    return last_per_key(codes(spark, base_dir)).select("key", "payload", "ord")


# ---- keys --------------------------------------------------------------------------------


def extract_fact_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key of every person line, or null."""
    return keyed_facts(spark, base_dir).select("rec_id", "key")


def filter_keyed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the person lines that hold a gender word, with their key."""
    return filter_keyed(facts(spark, base_dir)).select("rec_id", "line", "key")


# ---- joins -------------------------------------------------------------------------------


def _pair_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    fact = filter_keyed(facts(spark, base_dir)).select("rec_id", "line", "key")
    lookup = vocabulary_codes(spark, base_dir).select(
        F.col("ord").alias("code_line_no"), "key", "payload"
    )
    return fact, lookup


def join_sort_merge_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed person line paired with every lookup line of its key, by sort-merge join."""
    fact, lookup = _pair_inputs(spark, base_dir)
    return join_sort_merge(fact.drop("line"), lookup).select("rec_id", "code_line_no", "key", "payload")


def join_shuffle_hash_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same pairs as the sort-merge join, by shuffled hash join."""
    fact, lookup = _pair_inputs(spark, base_dir)
    return join_shuffle_hash(fact.drop("line"), lookup).select("rec_id", "code_line_no", "key", "payload")


def skewed_key_join_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds that the two shuffle joins take with the most frequent key split and unsplit.

    One row per run, with the pairs it made and the fact rows of that key.
    """
    fact, lookup = _pair_inputs(spark, base_dir)
    fact = fact.drop("line")
    top = fact.groupBy("key").count().orderBy(F.desc("count"), "key").first()
    split = {top["key"]: int(spark.conf.get("spark.sql.shuffle.partitions"))} if top else {}
    runs = []
    for kind, join in (("sort_merge", join_sort_merge), ("shuffle_hash", join_shuffle_hash)):
        for hot in (split, {}):
            made, start = Observation(), time.perf_counter()
            pairs = join(fact, lookup, hot=hot).observe(made, F.count(F.lit(1)).alias("n"))
            pairs.write.format("noop").mode("overwrite").save()
            runs.append((kind, hot is split, made.get["n"], top["count"] if top else 0, time.perf_counter() - start))
    return spark.createDataFrame(
        runs, "join_kind string, hot_key_split boolean, rows bigint, hot_key_rows bigint, seconds double"
    )


def lookup_left_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person line with its key's last payload, or null."""
    fact = keyed_facts(spark, base_dir).select("rec_id", "key")
    return lookup_left(fact, vocabulary_codes(spark, base_dir), small=True).select("rec_id", "key", "payload")


def enriched(spark: SparkSession, base_dir: str, columns=("rec_id", "line")) -> DataFrame:
    """Keyed person lines that get a payload from the last lookup line of their key."""
    fact = filter_keyed(facts(spark, base_dir)).select(*columns, "key")
    return join_broadcast(fact, vocabulary_codes(spark, base_dir), small=True)


def join_broadcast_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed person lines with the last payload of their key; at most one row per line."""
    return enriched(spark, base_dir).select("rec_id", "line", "key", "payload")


def join_any_field_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person lines matched on their leftmost field equal to any lookup key, last payload winning."""
    fact = facts(spark, base_dir).select("rec_id", "fields")
    return join_any_field(fact, codes(spark, base_dir)).select("rec_id", "key", "payload")


def misspelled_key_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person lines with the last payload of their key, also where one character of the key is wrong."""
    matched = match_near_words(facts(spark, base_dir).select("rec_id", "fields"), GENDER_WORDS).drop("fields")
    return join_broadcast(matched, vocabulary_codes(spark, base_dir), small=True).select("rec_id", "found", "key", "payload")


def unmatched_keyed_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed person lines whose key no lookup line carries: what the inner joins drop."""
    fact = filter_keyed(facts(spark, base_dir)).select("rec_id", "file_path", "line", "key")
    known = vocabulary_codes(spark, base_dir).select("key").distinct()
    return fact.join(F.broadcast(known), "key", "left_anti").select("rec_id", "file_path", "line", "key")


def payload_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the many-to-many join per ``(key, payload)``.

    The facts are counted per key before the join, so the fan-out is
    computed on at most seven count rows (the broadcast side) instead of
    being materialised.
    """
    per_key = filter_keyed(facts(spark, base_dir)).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    lookup = vocabulary_codes(spark, base_dir).select("key", "payload")
    return (
        lookup.join(F.broadcast(per_key), "key")
        .groupBy("key", "payload")
        .agg(F.sum("n").alias("rows"))
    )


# ---- profiles and checks ------------------------------------------------------------------


def fact_width_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person lines counted by field count and by the position of their key."""
    f = facts(spark, base_dir)
    return (
        f.select(
            F.size("fields").cast("int").alias("n_fields"),
            position_in("fields", GENDER_WORDS).alias("key_pos"),
        )
        .groupBy("n_fields", "key_pos")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fact_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key (null included): rows, distinct line texts and files."""
    return keyed_facts(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line").alias("distinct_lines"),
        F.countDistinct("file_path").alias("files"),
    )


def join_coverage_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person file: lines read, lines keyed, lines enriched, and the match rate."""
    fact = keyed_facts(spark, base_dir).select("file_path", "key")
    joined = lookup_left(fact, vocabulary_codes(spark, base_dir), small=True)
    return (
        joined.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("key").alias("keyed"),
            F.count("payload").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("lines"))
    )


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_arrival_join_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC arrival day: person rows landed, rows keyed, rows enriched."""
    fact = keyed_facts(spark, base_dir).select(_utc_day(F.col("arrived_at")).alias("day"), "key")
    joined = lookup_left(fact, vocabulary_codes(spark, base_dir), small=True)
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("key").alias("keyed"),
        F.count("payload").alias("matched"),
    )


def keyless_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarantine table of person lines with no gender word, with why: empty, a near match, or no match."""
    f = keyed_facts(spark, base_dir).where(F.col("key").isNull())
    folded = [w.lower() for w in GENDER_WORDS]
    # White space here is space, tab, line feed, vertical tab, form feed and carriage return.
    spaces = F.lit(" \t\n\x0b\x0c\r")
    near = F.exists("fields", lambda x: F.lower(F.btrim(x, spaces)).isin(folded))
    reason = F.when(F.size("fields") == 0, "empty").when(F.col("line") == "", "empty").when(near, "near_match").otherwise(
        "no_match"
    )
    quarantine = fresh_dir(spark, "keyless_lines")
    f.select("rec_id", "file_path", "line_no", "line", reason.alias("reason")).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def lookup_line_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lookup line with its first problem: no payload, shadowed, outside the vocabulary, or ok."""
    lines = table(spark, base_dir, "code_lines").select("line_no", split_fields("line").alias("fields"))
    parsed = lines.select("line_no", F.get("fields", 0).alias("key"), F.get("fields", 1).alias("payload"), "fields")
    last = parsed.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("line_no").alias("_last"))
    checked = parsed.join(last, "key", "left")
    problem = (
        F.when(F.size("fields") < 2, "no_payload")
        .when(F.col("_last") > F.col("line_no"), "shadowed")
        .when(~F.col("key").isin(list(GENDER_WORDS)), "outside_vocabulary")
        .otherwise("ok")
    )
    return checked.select("line_no", "key", "payload", problem.alias("problem"))


def duplicate_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts held by two or more person rows, with copy and file counts."""
    return (
        table(spark, base_dir, "person_lines")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_path").alias("files"))
        .where(F.col("copies") >= 2)
    )


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person files delivered more than once, with delivery count and arrival range."""
    per_line = (
        table(spark, base_dir, "person_lines")
        .groupBy("file_path", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    return (
        per_line.groupBy("file_path")
        .agg(
            F.max("copies").alias("deliveries"),
            F.count(F.lit(1)).alias("lines"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
    )


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated person files whose first line arrived more than a day after the folder's date."""
    per_file = (
        table(spark, base_dir, "person_lines")
        .groupBy("file_path")
        .agg(F.min("arrived_at").alias("first_arrival"))
        .withColumn("batch_date", batch_date("file_path"))
        .where(F.col("batch_date").isNotNull())
    )
    lateness = (
        F.unix_micros("first_arrival") - F.unix_date("batch_date").cast("bigint") * F.lit(86_400_000_000)
    ) / F.lit(86_400_000_000.0)
    return (
        per_file.withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") > 1)
        .select("file_path", "batch_date", "first_arrival", "lateness_days")
    )


def first_delivery_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file line once, from its first arrival (ties by the lower rec_id)."""
    rows = table(spark, base_dir, "person_lines")
    first = rows.groupBy("file_path", "line_no").agg(
        F.min_by(F.struct("rec_id", "arrived_at", "line"), F.struct("arrived_at", "rec_id")).alias("r")
    )
    return first.select("file_path", "line_no", "r.rec_id", "r.arrived_at", "r.line")


def approx_distinct_lines_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct line texts per person file (1% standard error)."""
    return (
        table(spark, base_dir, "person_lines")
        .groupBy("file_path")
        .agg(F.approx_count_distinct("line", rsd=0.01).cast("double").alias("est_distinct"))
    )


def enriched_lines_by_batch_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched person lines written to a table partitioned by the date in their folder name."""
    rows = enriched(spark, base_dir, columns=("rec_id", "file_path", "line")).select(
        "rec_id", batch_date("file_path").alias("batch_date"), "line", "key", "payload"
    )
    target = fresh_dir(spark, "enriched_by_batch_date")
    write_partitioned_by_date(rows, target)
    return spark.read.parquet(target).select("rec_id", "batch_date", "line", "key", "payload")


def write_partitioned_by_date(rows: DataFrame, target: str) -> None:
    """Write ``rows`` partitioned by ``batch_date``, replacing only the dates present in ``rows``.

    No shuffle: each task writes its own rows into their date folders, so a
    date holding most of the rows is still written by many tasks.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(target)
    )


def enriched_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered person line with its key and last payload (either may be null)."""
    fact = keyed_facts(spark, base_dir).select("file_path", "line_no", "rec_id", "arrived_at", "line", "key")
    return lookup_left(fact, vocabulary_codes(spark, base_dir), small=True)


def enriched_lines_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """An enriched table keyed by file line, merged by arrival day; the latest delivery wins.

    All days are merged in one pass over the deliveries; rows that the table
    already holds are skipped, so rerunning changes nothing.
    """
    target = fresh_dir(spark, "enriched_by_line")
    rows = enriched_deliveries(spark, base_dir).withColumn("day", _utc_day(F.col("arrived_at")).cast("string"))
    merge_batches(spark, target, rows, "day")
    return merged_table(spark, target).select("file_path", "line_no", "rec_id", "line", "key", "payload")
