import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragline.llm import suffix_dedup
from ragline.llm.suffix_dedup import remove_repeats, suffix_order


def test_suffixes_are_sorted_suffixes():
    pick = np.random.default_rng(2)
    for n in [*range(1, 40), 500]:
        for letters in (1, 2, 4):
            text = pick.integers(1, letters + 1, n)
            order = sorted(range(n), key=lambda i: text[i:].tolist())
            assert suffix_order(text).tolist() == order


def made_texts():
    """Made-up texts: copies, shared passages of lengths around 200 bytes, periodic and odd ones."""
    pick = random.Random(6)

    def fresh(n):
        return "".join(pick.choices("abcdefgh é", k=n))

    passages = [fresh(n) for n in (150, 185, 190, 195, 200, 230, 700)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "z" * 150, "ab " * 400, fresh(3000)]
    for _ in range(60):
        texts.append("".join(pick.choice([fresh(pick.randint(0, 400)), pick.choice(passages)]) for _ in range(pick.randint(1, 5))))
    return texts + texts[20:24] + [texts[30] + "!", "?" + texts[30][:-3]]


@pytest.mark.parametrize("anchor_rows", [8000, 3])
def test_removed_bytes_equal_those_of_all_strings(spark, monkeypatch, anchor_rows):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(suffix_dedup, "TABLE_ROWS", 50)
    texts = made_texts()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_spans string")
    found = {r.doc_id: r for r in remove_repeats(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 199):
            if seen[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert bytes(found[i].kept) == bytes(b for b, g in zip(d, gone, strict=False) if not g), i
        assert (found[i].n_bytes, found[i].n_removed) == (len(d), gone.sum())
        assert found[i].n_spans == (gone & ~np.append(False, gone[:-1])).sum()


def test_long_texts_empty_tables_and_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "STRETCH", 300)
    long = "".join(random.Random(3).choices("abcdefgh", k=5000))
    docs = spark.createDataFrame([(1, long), (2, long[1000:3000]), (5, "q" * 300), (5, "q" * 300)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 2000), (2, 2000), (5, 300), (5, 300)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_long_text_after_a_short_one(spark):
    # Made-up texts; the long one is over two stretches, and its first 900,000 bytes hold a passage twice.
    pick = random.Random(9)
    short, long = ("".join(pick.choices("abcdefgh", k=n)) for n in (5000, 1_200_000))
    long = long[:900_000] + long[524_000:525_000] + long[900_000:] + short[:300]
    docs = spark.createDataFrame([(1, short), (2, long)], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 300), (2, 2300)]


def test_texts_whose_rows_have_one_hash(spark, monkeypatch):
    # All rows get the same hash here.
    monkeypatch.setattr(suffix_dedup, "_row_hash", lambda: F.lit(7).cast("long"))
    pick = random.Random(5)
    a, b, c = ("".join(pick.choices("abcdefgh", k=900)) for _ in range(3))
    docs = spark.createDataFrame([(1, a + b[:400]), (2, b + c[:250]), (3, c)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: 400, 2: 650, 3: 250}
