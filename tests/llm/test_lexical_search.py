import math
import random
import re
from collections import Counter

import pytest

from ragline.llm import lexical_search
from ragline.llm.lexical_search import rank_documents


def terms_of(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranks(docs, items, k):
    """Ranks by scoring every document for every item."""
    bags = [(i, Counter(terms_of(t))) for i, t in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total, df = sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in terms & bag.keys()
            )
            scores.append((-score, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate([s for s in sorted(scores) if s[0] < 0][:k], 1)]
    return found


@pytest.mark.parametrize("block_cells,table_cells,exact_terms,stretch", [(1 << 23, 1 << 21, 1 << 17, 1 << 20), (200, 100, 7, 5)])
def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch, block_cells, table_cells, exact_terms, stretch):
    for name, value in {"BLOCK_CELLS": block_cells, "TABLE_CELLS": table_cells, "EXACT_TERMS": exact_terms, "STRETCH": stretch}.items():
        monkeypatch.setattr(lexical_search, name, value)
    # Made-up texts of few words, so many documents tie; a third of them are copies.
    random.seed(8)
    words = ["a", "B", "Ça", "école", "É", "x1", "Zz", "common", "rare\x85word", "naïve", "q", "日本", "9"]
    docs = [(i, random.choice([" ", ", ", "_"]).join(random.choices(words, k=random.randint(1, 9)))) for i in range(300)]
    docs += [(1000 - i, "common, A x1") for i in range(150)]
    docs += [(7, docs[7][1]), (None, "rare\x85word q"), (501, None), (502, ""), (503, "?!"), (504, "q " * 40_000 + "日本 école")]
    items = [(1, "common a"), (2, "X1; école É"), (3, None), (4, "nothing of it"), (5, "日本 q q Q"), (5, "9 zz"), (6, "rare\x85word"), (6, "rare\x85word"), (None, "ça")]
    table = spark.createDataFrame([(*d, "made up") for d in docs], "doc_id long, text string, m string").repartition(5)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_ranks(docs, items, 10), key=repr)


def test_nothing_to_search(spark):
    docs, items = (spark.createDataFrame([(1, "a")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.withColumn("text", items.item_id.cast("string"))).count() == 0
