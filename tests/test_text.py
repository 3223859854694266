import pytest

from ragline.functions.text import batch_date, first_in, position_in, split_fields


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("", [""]),
        (",,", []),
        ('"a,b",c', ['"a', 'b"', "c"]),
        ("﻿id,name", ["﻿id", "name"]),
        ("a,b,\r", ["a", "b", "\r"]),
        (" Female ,x", [" Female ", "x"]),
    ],
)
def test_split_drops_only_trailing_empty_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("f")).first()
    assert row["f"] == fields


def test_split_on_space_and_null_line(spark):
    df = spark.createDataFrame([("1 2 a  ",), (None,)], "line string")
    got = [r["f"] for r in df.select(split_fields("line", " ").alias("f")).collect()]
    assert got == [["1", "2", "a"], None]


def test_first_and_position_are_leftmost_exact_matches(spark):
    words = ["Male", "Female", "unknown"]
    df = spark.createDataFrame(
        [(["3", "unknown", "Male"],), (["4", "male", " Female"],), ([],), (["Female", "Male"],)],
        "fields array<string>",
    )
    got = df.select(first_in("fields", words).alias("k"), position_in("fields", words).alias("p")).collect()
    assert [(r["k"], r["p"]) for r in got] == [("unknown", 1), (None, None), (None, None), ("Female", 0)]


def test_batch_date_needs_an_exact_path_segment(spark):
    paths = [
        "/data/people/table1/2026-01-05/part-000.csv",
        "/data/people/incoming/table1/table2-merge-000.csv",
        "/data/2026-01-05x/part.csv",
        "/data/2026-13-40/part.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r["d"] for r in df.select(batch_date("p").alias("d")).collect()]
    assert str(got[0]) == "2026-01-05"
    assert got[1:] == [None, None, None]


from hypothesis import given, settings
from hypothesis import strategies as st

from ragline.functions.text import first_in_line

# Invented field values: vocabulary words, near misses and separators.
_pieces = st.sampled_from(["Male", "Female", "male", " Male", "Male ", "", "unknown", "x", '"Lee', 'Bo"', "Non-Binary", "Non"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_pieces, max_size=6).map(",".join), min_size=1, max_size=20))
def test_key_from_line_equals_key_from_fields(spark, lines):
    words = ["Male", "Female", "unknown", "Non-Binary"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(first_in_line("line", words).alias("a"), first_in(split_fields("line"), words).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)


def test_one_character_separators_are_trimmed_without_a_regular_expression(spark):
    lines = ["a,b,,", "a,,b", "", ",,,", " a , ", "é,ß,,", "a,b\n,", "a\\,", None]
    df = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    fields = df.select(split_fields("line").alias("f"))
    assert [r["f"] for r in fields.collect()] == [
        ["a", "b"], ["a", "", "b"], [""], [], [" a ", " "], ["é", "ß"], ["a", "b\n"], ["a\\"], None,
    ]
    assert "regexp_replace" not in fields._jdf.queryExecution().toString()
