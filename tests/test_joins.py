from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ragline.operators.joins import (
    fits_broadcast,
    hot_keys,
    join_any_field,
    join_broadcast,
    join_shuffle_hash,
    join_sort_merge,
    last_per_key,
    lookup_left,
)
from ragline.operators.keys import extract_key, filter_keyed
from ragline.sources.lines import scan_lookup, scan_tagged, with_fields

# Invented person records and codes covering quoting, case, spacing and repeats.
TABLE1 = [
    "1,Ann,Female,30",
    '2,"Lee, Bo",Male,41',
    "3,unknown,Male,25",
    "4,Cy,male,19",
    "5,Di, Female,22",
    "6,Ed,Intersex,50",
    "7,Other,Female,33",
    "8,Flo,Female,,",
    "1,Ann,Female,30",
]
TABLE2 = ["Female,F", "Male,M1", "Male,M2,extra", "Other,O", "Eunuch,E"]


@pytest.fixture
def fact(spark):
    rows = [(i + 1, line) for i, line in enumerate(TABLE1)]
    return with_fields(spark.createDataFrame(rows, "rec_id bigint, line string"))


@pytest.fixture
def lookup(spark):
    rows = [(i, line) for i, line in enumerate(TABLE2)]
    return scan_lookup(spark.createDataFrame(rows, "line_no bigint, line string"))


def payloads(df):
    return Counter((r["rec_id"], r["payload"]) for r in df.collect())


def test_keys_follow_first_vocabulary_word(fact):
    keys = {r["rec_id"]: r["key"] for r in extract_key(fact).collect()}
    assert keys == {1: "Female", 2: "Male", 3: "unknown", 4: None, 5: None, 6: "Intersex", 7: "Female", 8: "Female", 9: "Female"}
    assert filter_keyed(fact).count() == 7


def test_many_to_many_joins_fan_out(fact, lookup):
    keyed = filter_keyed(fact)
    expected = Counter({(1, "F"): 1, (9, "F"): 1, (2, "M1"): 1, (2, "M2"): 1, (7, "F"): 1, (8, "F"): 1})
    assert payloads(join_sort_merge(keyed, lookup)) == expected
    assert payloads(join_shuffle_hash(keyed, lookup)) == expected


def test_last_payload_joins(fact, lookup):
    keyed = extract_key(fact)
    left = payloads(lookup_left(keyed, lookup))
    assert sum(left.values()) == 9
    assert left[(2, "M2")] == 1 and left[(3, None)] == 1 and left[(4, None)] == 1
    inner = payloads(join_broadcast(keyed.where("key is not null"), lookup))
    assert inner == Counter({(1, "F"): 1, (9, "F"): 1, (2, "M2"): 1, (7, "F"): 1, (8, "F"): 1})


def test_any_field_join_tries_later_fields(fact, lookup):
    got = payloads(join_any_field(fact, lookup))
    assert got == Counter({(1, "F"): 1, (9, "F"): 1, (2, "M2"): 1, (3, "M2"): 1, (7, "O"): 1, (8, "F"): 1})


def test_any_field_join_exploded_path_matches_set_path(fact, lookup):
    small = payloads(join_any_field(fact, lookup))
    large = payloads(join_any_field(fact, lookup, max_keys=1))
    assert small == large


def test_empty_key_matches_inner_empty_fields(spark):
    fact = with_fields(spark.createDataFrame([(1, "a,,b"), (2, "a,b,"), (3, "")], "rec_id bigint, line string"))
    lookup = scan_lookup(spark.createDataFrame([(0, ",x")], "line_no bigint, line string"))
    got = payloads(join_any_field(fact, lookup))
    assert got == Counter({(1, "x"): 1, (3, "x"): 1})


def test_lookup_without_payload_fails(spark):
    lookup = scan_lookup(spark.createDataFrame([(0, "Male,M"), (1, "Male,")], "line_no bigint, line string"))
    with pytest.raises(Exception, match="lookup line 1 has no payload"):
        lookup.collect()


def test_last_per_key_keeps_file_order(spark):
    lookup = scan_lookup(spark.createDataFrame([(5, "a,late"), (2, "a,early"), (3, "b,x")], "line_no bigint, line string"))
    got = {r["key"]: (r["payload"], r["ord"]) for r in last_per_key(lookup).collect()}
    assert got == {"a": ("late", 5), "b": ("x", 3)}


def test_tagging_tests_whole_path_in_rule_order(spark):
    rows = [("/x/table1/table2.csv", "a"), ("/x/table2/codes.csv", "b"), ("/x/other.csv", "c")]
    df = spark.createDataFrame(rows, "file_path string, line string")
    got = {r["line"]: r["tag"] for r in scan_tagged([df], [("table1", "1"), ("table2", "2")]).collect()}
    assert got == {"a": "1", "b": "2"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_hints_pick_their_strategies(spark, fact, lookup):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed = filter_keyed(fact)
        assert "SortMergeJoin" in _plan(join_sort_merge(keyed, lookup, hot={}))
        assert "ShuffledHashJoin" in _plan(join_shuffle_hash(keyed, lookup, hot={}))
        broadcast = _plan(join_broadcast(keyed, lookup, small=True))
        assert "BroadcastHashJoin" in broadcast and "SortMergeJoin" not in broadcast
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_hot_keys_are_split_without_changing_rows(spark, fact, lookup):
    keyed = filter_keyed(fact)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Four of seven keyed records are Female.
    assert hot_keys(keyed, fraction=1.0)["Female"] == -(-4 * parts // 7)
    hot = {"Female": 3, "Male": 2}
    assert payloads(join_sort_merge(keyed, lookup, hot=hot)) == payloads(join_sort_merge(keyed, lookup, hot={}))
    left = lookup_left(extract_key(fact), lookup, small=False, hot=hot)
    assert payloads(left) == payloads(lookup_left(extract_key(fact), lookup, small=True))


def test_null_keys_and_equal_rows_are_spread(spark, lookup):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "Male").alias("key"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_left(rows, lookup, small=False, hot={"Male": parts})
        dealt = joined.groupBy("key", F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for key in (None, "Male"):
        counts = [r["count"] for r in dealt if r["key"] == key]
        assert sum(counts) == 2000 and len(counts) >= parts // 3


def test_any_field_join_keeps_repeated_and_null_ids(spark, lookup):
    rows = [(None, "x,Female"), (None, "Male"), (1, "Other,Male"), (1, "Male,Female"), (1, "none")]
    fact = with_fields(spark.createDataFrame(rows, "rec_id bigint, line string"))
    expected = Counter({(None, "F"): 1, (None, "M2"): 1, (1, "O"): 1, (1, "M2"): 1})
    assert payloads(join_any_field(fact, lookup)) == expected
    assert payloads(join_any_field(fact, lookup, max_keys=1)) == expected


def test_broadcast_check_counts_rows_and_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, v string")
    assert fits_broadcast(df, max_rows=50)
    assert not fits_broadcast(df, max_rows=49)
    assert not fits_broadcast(df, max_rows=100, max_bytes=1000)


words = st.sampled_from(["Male", "Female", "unknown", "male", "", "x", " Male"])


@settings(max_examples=15, deadline=None)
@given(
    lines=st.lists(st.lists(words, min_size=0, max_size=4).map(",".join), min_size=1, max_size=12),
    codes=st.lists(st.tuples(st.sampled_from(["Male", "Female", "unknown", "x", ""]), st.sampled_from(["A", "B", "C"])), min_size=1, max_size=6),
)
def test_join_laws(spark, lines, codes):
    fact = with_fields(spark.createDataFrame(list(enumerate(lines)), "rec_id bigint, line string"))
    lookup = scan_lookup(spark.createDataFrame([(i, f"{k},{p}") for i, (k, p) in enumerate(codes)], "line_no bigint, line string"))
    keyed = filter_keyed(fact)
    smj = payloads(join_sort_merge(keyed, lookup))
    assert smj == payloads(join_shuffle_hash(keyed, lookup))
    assert lookup_left(extract_key(fact), lookup).count() == len(lines)
    if len({k for k, _ in codes}) == len(codes):
        assert payloads(join_broadcast(keyed, lookup)) == smj
    lookup_keys = sorted({r["key"] for r in lookup.collect()})
    any_field = payloads(join_any_field(fact.select("rec_id", "fields"), lookup))
    assert any_field == payloads(join_broadcast(filter_keyed(fact, lookup_keys), lookup))


def test_bounded_lookup_joins_keep_the_facts_in_place(spark, fact, lookup):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for joined in (lookup_left(extract_key(fact), lookup, small=True), join_broadcast(filter_keyed(fact), lookup, small=True)):
            plan = _plan(joined)
            fact_side = plan[plan.index("BroadcastHashJoin"):]
            first_child = fact_side.split("BroadcastExchange")[0]
            assert "Exchange" not in first_child
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_salted_joins_keep_their_strategies(spark, fact, lookup):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed = filter_keyed(fact)
        hot = {"Female": 4}
        assert "SortMergeJoin" in _plan(join_sort_merge(keyed, lookup, hot=hot))
        assert "ShuffledHashJoin" in _plan(join_shuffle_hash(keyed, lookup, hot=hot))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
