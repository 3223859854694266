"""Order-priority enrichment of line items: a lookup join whose lookup side grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.operators.joins import join_sized
from ragline.session import table


def lineitem_priority_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line item with its order's priority; items without a priced order give nothing.

    ``orders`` is broadcast only when it passes the size check; beyond it
    both sides shuffle on the order key, with hot keys split.
    """
    items = table(spark, base_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice")
    lookup = (
        table(spark, base_dir, "orders")
        .where(F.col("o_orderpriority").isNotNull())
        .select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority")
    )
    joined = join_sized(items, lookup, "l_orderkey")
    return joined.select("l_orderkey", "l_partkey", "l_extendedprice", "o_orderpriority")
