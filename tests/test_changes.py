"""As-of joins, misspelled keys and the typed person table, on small hand-worked tables."""

import random
from collections import Counter
from datetime import datetime

import pytest

from ragline.operators.changes import join_in_force
from ragline.operators.misspelled import match_near_words
from ragline.plans import people
from ragline.plans.person_table import latest_persons, load_person_table, person_records, town_code_report


def day(n, hour=0):
    return datetime(2026, 1, n, hour)


@pytest.mark.parametrize("small", [True, False])
def test_rows_meet_the_change_in_force(spark, small):
    rows = [(1, "a", day(1)), (2, "a", day(3)), (3, "a", day(3, 1)), (4, "a", day(20)), (5, "b", day(4)), (6, "c", day(9)), (7, None, day(9)), (8, "a", None), (4, "a", day(20))]
    facts = spark.createDataFrame(rows, "rec_id int, key string, arrived_at timestamp")
    log = [("a", "old", day(3), 0), ("a", "skipped", day(5), 1), ("a", "new", day(5), 2), ("b", None, day(2), 3), ("b", "late", day(5), 4), (None, "x", day(1), 5), ("c", "x", None, 6)]
    changes = spark.createDataFrame(log, "key string, payload string, since timestamp, ord int")
    found = Counter((r.rec_id, r.payload, r.ord) for r in join_in_force(facts, changes, small=small).collect())
    expected = [(1, None, None), (2, "old", 0), (3, "old", 0), (4, "new", 2), (5, None, 3), (6, None, None), (7, None, None), (8, None, None), (4, "new", 2)]
    assert found == Counter(expected)
    # A change that starts later leaves earlier rows as they were.
    later = changes.union(spark.createDataFrame([("a", "future", day(19), 9)], changes.schema))
    again = {r.rec_id: r.payload for r in join_in_force(facts, later, small=small).collect()}
    assert again == {i: ("future" if i == 4 else p) for i, p, _ in expected}


def one_change_away(field, word):
    letters = set(field + word)
    changed = {word[:i] + word[i + 1 :] for i in range(len(word))}
    changed |= {word[:i] + c + word[i + k :] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
    return field != word and field in changed


@pytest.mark.parametrize("max_words", [1000, 1])
def test_near_words_equal_those_of_trying_every_change(spark, max_words):
    words = ["ab", "abc", "bac", "é🙂c", "c"]
    pick = random.Random(3)
    rows = [["".join(pick.choices("abcé🙂", k=pick.randint(0, 4))) for _ in range(pick.randint(0, 3))] for _ in range(400)]
    rows += [["Ab", "ba", "ab"], ["", "x"], ["long" * 2000], None]
    facts = spark.createDataFrame([(i % 390, r) for i, r in enumerate(rows)], "rec_id int, fields array<string>")
    expected = Counter()
    for i, fields in enumerate(rows):
        exact = [(f, f) for f in fields or () if f in words]
        near = [(f, w) for f in fields or () for w in sorted(words) if one_change_away(f, w)]
        if exact or near:
            expected[(i % 390, *(exact + near)[0])] += 1
    assert Counter((r.rec_id, r.found, r.key) for r in match_near_words(facts, words, max_words=max_words).collect()) == expected
    assert match_near_words(facts, []).count() == 0


# Made-up person lines: quotes, shifted and ragged fields, headers, and two deliveries.
LINES = [
    ("1,Ann,Female,30,Ivel", 1), ('2,"Lee, Bo",male ,41,"The ""Old"" Town",note', 1), ("id,name,gender,age,town", 1), ("", 1),
    ("﻿3,Cy,Male,1,X", 1), ('4,"Di,Male,22,Ivel', 1), ('5,Ed "E",Male,22,Ivel', 1), ("6,,MALE,abc,", 1), ("7,Flo,F,20,Ivel", 1),
    ("99999999999999999999,Gus,Male,3,Ivel", 1), ("8,Hal,Non-binary", 1), ("1,Ann B,Female,31,Ivel", 2), ("0001,Ann C,unknown,99999999999, Ivel", 2),
    ('"9","",Male,"7",""', 1), ("-1,Neg,Male,3,Ivel", 1), ("10,x,Male,5,y" + ",z" * 5000 + ',"' + '""' * 5000 + '"', 1),
]


def person_lines(spark):
    rows = [(i, day(arrived), line) for i, (line, arrived) in enumerate(LINES)]
    return spark.createDataFrame(rows, "rec_id bigint, arrived_at timestamp, line string")


def test_persons_are_typed_and_the_rest_is_quarantined(spark, scratch):
    lines = person_lines(spark)
    persons = load_person_table(spark, lines.union(lines), f"{scratch}/persons", f"{scratch}/quarantine")
    assert {tuple(r) for r in persons.collect()} == {
        (1, 12, "Ann C", "unknown", None, " Ivel"), (2, 1, "Lee, Bo", "Male", 41, 'The "Old" Town'), (6, 7, None, "Male", None, None),
        (8, 10, "Hal", "Non-Binary", None, None), (9, 13, None, "Male", 7, None), (10, 15, "x", "Male", 5, "y"),
    }
    assert persons.count() == 6
    problems = Counter((r.rec_id, r.problem) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    expected = {2: "person_id", 3: "person_id", 4: "person_id", 5: "quotes", 6: "quotes", 8: "gender", 9: "person_id", 14: "person_id"}
    assert problems == Counter({pair: 2 for pair in expected.items()})
    with pytest.raises(Exception, match="(?i)exist"):
        load_person_table(spark, lines, f"{scratch}/persons", f"{scratch}/other")


def test_report_has_every_level(spark, scratch):
    person_lines(spark).write.parquet(f"{scratch}/person_lines.parquet")
    spark.createDataFrame([(0, "Male,M0"), (1, "Male,M"), (2, "unknown,M")], "line_no bigint, line string").write.parquet(f"{scratch}/code_lines.parquet")
    assert {tuple(r) for r in town_code_report(spark, scratch).collect()} == {
        ("town_code", None, "M", 2, 7.0), ("town_code", None, None, 1, None), ("town_code", " Ivel", "M", 1, None),
        ("town_code", 'The "Old" Town', "M", 1, 41.0), ("town_code", "y", "M", 1, 5.0), ("town", None, None, 3, 7.0), ("town", " Ivel", None, 1, None),
        ("town", 'The "Old" Town', None, 1, 41.0), ("town", "y", None, 1, 5.0), ("all", None, None, 6, 7.0),
    }
    assert latest_persons(person_records(person_lines(spark).limit(0))).count() == 0


def test_misspelled_keys_add_rows_to_the_exact_join(spark, sf001):
    rows = people.misspelled_key_join(spark, sf001).collect()
    exact = {r.rec_id: (r.key, r.payload) for r in people.join_broadcast_codes(spark, sf001).collect()}
    assert {r.rec_id: (r.key, r.payload) for r in rows if r.found == r.key} == exact
    assert len({r.rec_id for r in rows}) == len(rows) > len(exact)
