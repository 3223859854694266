"""From raw person lines to a typed table with one row per person, and reports on it.

Lines are laid out as ``person_id,name,gender,age,town``; further fields are ignored. Files are
delivered more than once and repeat lines, so the latest arrival of each person counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.functions.text import quoted_fields, well_quoted
from ragline.operators.joins import lookup_left
from ragline.operators.keys import GENDER_WORDS
from ragline.plans.people import vocabulary_codes
from ragline.session import fresh_dir, table

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def person_records(lines: DataFrame) -> DataFrame:
    """``lines`` with ``person_id, name, gender, age, town``, and the first ``problem`` or null.

    Problems: ``quotes`` (a double quote that neither encloses a field nor is doubled inside
    one), ``person_id`` (not a whole number of 64 bits) and ``gender`` (none of the known words,
    whatever their case and the spaces around them).
    """
    split = lines.withColumn("_ok", well_quoted("line")).withColumn("_f", F.when(F.col("_ok"), quoted_fields("line")))

    def number(i: int, kind: str):
        field = F.get("_f", i)
        return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast(kind))

    def text(i: int):
        field = F.get("_f", i)
        return F.when(field != "", field)

    spelling = F.create_map(*[F.lit(x) for word in GENDER_WORDS for x in (word.lower(), word)])
    gender = F.try_element_at(spelling, F.translate(F.trim(F.get("_f", 2)), A_TO_Z, A_TO_Z.lower()))
    parsed = split.select(
        *lines.columns, "_ok", number(0, "bigint").alias("person_id"), text(1).alias("name"), gender.alias("gender"),
        number(3, "int").alias("age"), text(4).alias("town"),
    )
    problem = F.when(~F.col("_ok"), "quotes").when(F.col("person_id").isNull(), "person_id").when(F.col("gender").isNull(), "gender")
    return parsed.withColumn("problem", problem).drop("_ok")


def latest_persons(records: DataFrame) -> DataFrame:
    """One row per ``person_id`` of records without a problem, from the latest arrival; ties go to the greatest ``rec_id``."""
    row = F.struct("rec_id", "name", "gender", "age", "town")
    latest = records.where("problem is null").groupBy("person_id").agg(F.max_by(row, F.struct("arrived_at", "rec_id")).alias("p"))
    return latest.select("person_id", "p.*")


def load_person_table(spark: SparkSession, lines: DataFrame, persons: str, quarantine: str) -> DataFrame:
    """Write the persons of ``lines`` and the lines with a problem to new tables; returns the persons."""
    records = person_records(lines)
    records.where("problem is not null").select(*lines.columns, "problem").write.mode("errorifexists").parquet(quarantine)
    latest_persons(records).write.mode("errorifexists").parquet(persons)
    return spark.read.parquet(persons)


def person_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed person table, with lines that don't fit the layout in a table of their own."""
    work = fresh_dir(spark, "person_table")
    return load_person_table(spark, table(spark, base_dir, "person_lines"), f"{work}/persons", f"{work}/quarantine")


def town_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons and their median age by town and gender code, by town, and overall."""
    persons = latest_persons(person_records(table(spark, base_dir, "person_lines")))
    coded = lookup_left(persons.withColumnRenamed("gender", "key"), vocabulary_codes(spark, base_dir), small=True)
    counts = F.count(F.lit(1)).alias("persons"), F.median("age").cast("double").alias("median_age")
    none = F.lit(None).cast("string")
    by_code = coded.groupBy("town", F.col("payload").alias("code")).agg(*counts).select(F.lit("town_code").alias("level"), "*")
    by_town = coded.groupBy("town").agg(*counts).select(F.lit("town").alias("level"), "town", none.alias("code"), "persons", "median_age")
    overall = coded.agg(*counts).select(F.lit("all").alias("level"), none.alias("town"), none.alias("code"), "persons", "median_age")
    return by_code.unionByName(by_town).unionByName(overall)
