"""What would change for each record if one join job took the place of another."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.operators.joins import join_any_field
from ragline.operators.keys import GENDER_WORDS, extract_key
from ragline.session import fresh_dir, table
from ragline.sources.lines import scan_lookup, with_fields

JOBS = ("any_field_broadcast", "broadcast_lookup", "pair_shuffle", "tagged_reduce")


def job_results(person_lines: DataFrame, code_lines: DataFrame, vocabulary=GENDER_WORDS) -> DataFrame:
    """``rec_id``, ``line`` and for each of the :data:`JOBS` the sorted payloads that it joins to the record.

    A record that a job drops has none. A lookup line without a payload fails the comparison.
    """
    lookup = scan_lookup(code_lines, keep=["file_path"])
    in_bag = F.col("file_path").contains("table2") & ~F.col("file_path").contains("table1")
    # One row for each word of the vocabulary, with all payloads of that key.
    per_key = lookup.where(F.col("key").isin(list(vocabulary))).groupBy("key").agg(
        F.array(F.max_by("payload", "ord")).alias("broadcast_lookup"), F.sort_array(F.collect_list("payload")).alias("pair_shuffle"),
        F.sort_array(F.collect_list(F.when(in_bag, F.col("payload")))).alias("tagged"),
    )
    fact = with_fields(person_lines.select("rec_id", "file_path", "line"))
    any_field = join_any_field(fact.select("rec_id", "fields"), lookup).select("rec_id", F.array("payload").alias("any_field_broadcast"))
    joined = extract_key(fact, vocabulary).join(F.broadcast(per_key), "key", "left").join(any_field, "rec_id", "left")
    tagged = F.when(F.col("file_path").contains("table1"), F.col("tagged")).alias("tagged_reduce")
    results = joined.select("rec_id", "line", *JOBS[:3], tagged)
    return results.select("rec_id", "line", *(F.coalesce(job, F.array().cast("array<string>")).alias(job) for job in JOBS))


def compare_jobs(results: DataFrame) -> DataFrame:
    """Records per pair of jobs whose results are the ``same``, come from one job only, or have ``changed``."""
    pairs = list(combinations(JOBS, 2))

    def counts(a: str, b: str):
        equal, has_a, has_b = F.col(a) == F.col(b), F.size(a) > 0, F.size(b) > 0
        return F.struct(
            F.lit(a).alias("job_a"), F.lit(b).alias("job_b"), F.count_if(equal).alias("same"), F.count_if(has_a & ~has_b).alias("only_a"),
            F.count_if(has_b & ~has_a).alias("only_b"), F.count_if(has_a & has_b & ~equal).alias("changed"),
        )

    return results.agg(F.array(*(counts(a, b) for a, b in pairs)).alias("pairs")).select(F.inline("pairs"))


def join_job_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the four join jobs record by record; records with different results go to a table."""
    work = fresh_dir(spark, "job_comparison")
    job_results(table(spark, base_dir, "person_lines"), table(spark, base_dir, "code_lines")).write.parquet(f"{work}/results")
    results = spark.read.parquet(f"{work}/results")
    differ = F.size(F.array_distinct(F.array(*JOBS))) > 1
    results.where(differ).write.parquet(f"{work}/different")
    return compare_jobs(results)
