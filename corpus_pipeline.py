"""From raw documents to training sequences, one stage after another.

Toxic documents go; one document of each group of near copies stays; passages that occur
twice are cut; the sources are mixed to their target weights; and the rest is packed in that
order. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.minhash_dedup import near_duplicates
from ragline.llm.mixing import in_mixed_order, mix_sources
from ragline.llm.packing import pack_documents
from ragline.llm.suffix_dedup import remove_repeats
from ragline.llm.tokens import tokenizer_file
from ragline.llm.toxicity import fit_toxicity, score_toxicity
from ragline.session import fresh_dir, table, with_places

TOXIC_FROM = 0.3


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns of these names renamed, and the columns that restore it."""
    held = {c: f"{c}_of_document" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(held), [F.col(held.get(c, c)).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the labels, is low."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    free, columns = set_aside(docs, "toxicity")
    return score_toxicity(free, model, "toxicity").where(F.col("toxicity") < TOXIC_FROM).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 of 100 word shingles, the first of the smallest id.

    Rows are told apart by their place, as an id may be delivered twice or have two texts.
    """
    placed = with_places(docs, "place_")
    going = near_duplicates(placed, percent=80, place="place_").where(~F.col("kept")).select(F.col("place").alias("place_"))
    return placed.join(going, "place_", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; those of which nothing is left go.

    A character that a cut splits becomes the replacement character.
    """
    free, columns = set_aside(docs, "kept", "n_bytes", "n_removed", "n_spans")
    cut = remove_repeats(free)
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    texts = cut.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
    kept = texts.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, laid out so that every stretch has its share of each source."""
    free, columns = set_aside(docs, "mix_slot", "mix_place")
    return in_mixed_order(mix_sources(free)).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 ids, each filled with documents that resemble one another.

    They are numbered in the order of the mixture, by the first text of each.
    """
    return pack_documents(with_places(docs, "place_"), tokenizer_file("byte_bpe_50k.json"), end_id=0, place="place_")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs, path = table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
