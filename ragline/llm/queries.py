"""The operators applied to whole tables: each query is ``f(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.filter_audit import audit_filters, document_failures
from ragline.llm.lexical_search import rank_documents
from ragline.llm.minhash_dedup import near_duplicates
from ragline.llm.mixing import mix_sources
from ragline.llm.packing import pack_documents
from ragline.llm.prefix_forest import nearest_vectors
from ragline.llm.suffix_dedup import remove_repeats
from ragline.llm.token_counts import token_counts
from ragline.llm.token_files import read_token_files, write_token_files
from ragline.llm.tokens import tokenizer_file
from ragline.llm.toxicity import fit_toxicity, score_toxicity
from ragline.llm.url_rules import judge_urls
from ragline.llm.vector_dedup import link_vectors
from ragline.session import fresh_dir, table

TEXT_END = 2
# A document with at least this toxicity score is taken to be toxic.
TOXIC_FROM = 0.3
# Hosts and starts of paths with their verdicts.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens at every context limit."""
    return token_counts(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents in the fewest bits and read them back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), TEXT_END)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings under one label."""
    return link_vectors(table(spark, base_dir, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the quarter of them that is held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    docs = table(spark, base_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur twice."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most in their terms."""
    return rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source at every place in every order."""
    return audit_filters(document_failures(table(spark, base_dir, "documents"), table(spark, base_dir, "labels")), "ABCDE")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule that fits its URL best."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, base_dir, "pages"), rules)
