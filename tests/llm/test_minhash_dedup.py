import random
import re

import numpy as np
import pytest

from ragline.llm import minhash_dedup
from ragline.llm.minhash_dedup import may_reach, near_duplicates, odd_sketch, shingle_hashes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_texts():
    """Groups of copies with a few changed words each, so that chains of links form; and odd texts."""
    pick = random.Random(8)
    texts = []
    for size in (1, 2, 3, 5, 40, 90):
        base = ["".join(pick.choices("abcdeÉ", k=5)) for _ in range(pick.randint(60, 260))]
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b\tc\nd e", "É", "é", "z " * 9000, "z " * 8000, texts[-1], texts[-1]]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", block_rows)
    texts = made_texts()
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, s in enumerate(sets):
        for b in range(a):
            if s and sets[b] and 100 * len(s & sets[b]) >= 85 * len(s | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: r for r in near_duplicates(docs.repartition(3), 85).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_a_repeated_id_is_kept(spark):
    words = " ".join(f"w{i}" for i in range(90))
    rows = [(1, words, 7), (1, words, 5), (1, "quite another text of some words", 6), (2, words + " more", 4), (None, "no id at all here", 3), (None, "no id at all here", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at long")
    found = {r.place: (r.component_id, r.kept) for r in near_duplicates(docs, 85, place="at").collect()}
    assert found == {7: (1, False), 5: (1, True), 6: (1, True), 4: (1, False), 3: (None, False), 2: (None, True)}
    assert sum(r.kept for r in near_duplicates(docs, 85).collect()) == 3


@pytest.mark.parametrize("union,level", [(1000, 0), (2000, 0), (3000, 1), (9000, 3)])
def test_sketches_lose_no_pair_at_the_threshold(union, level):
    random = np.random.default_rng(3)
    apart = 3 * union // 40
    for _ in range(1500):
        hashes = random.integers(0, 2**64, union, dtype=np.uint64)
        a, b = (odd_sketch(np.sort(x), level) for x in (hashes[apart:], hashes[: union - apart]))
        ones = np.bitwise_count(a ^ b).sum(dtype=np.int64)
        assert may_reach(ones, np.array(2 * (union - apart)), np.array(level), 85)


def test_a_group_of_unlinked_copies_gives_few_rows(spark, monkeypatch):
    # Made-up documents that each change eight words of one text: nearly all pairs stay just under the threshold.
    pick = random.Random(4)
    base = ["".join(pick.choices("abcde", k=6)) for _ in range(800)]
    texts = []
    for i in range(500):
        copy = list(base)
        for place in pick.sample(range(0, 800, 6), 8):
            copy[place] = f"new{i}x{place}"
        texts.append(" ".join(copy))
    rows = []
    kept = minhash_dedup._compared

    def counted(*args):
        links = kept(*args)
        rows.append(links.count())
        return links

    monkeypatch.setattr(minhash_dedup, "_compared", counted)
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates(docs, 85).collect()
    sets = [shingles(t) for t in texts]
    linked = {i for a, s in enumerate(sets) for b in range(a) if 100 * len(s & sets[b]) >= 85 * len(s | sets[b]) for i in (a, b)}
    assert {r.doc_id for r in found if not r.kept} < linked and len(linked) < 300
    assert sum(r.kept for r in found) >= 500 - len(linked)
    assert len(rows) == 2 and sum(rows) <= 20 * 500


def test_stretches_and_long_words_change_no_hash(monkeypatch):
    texts = ["one Two\tthree\n" * 90 + "end", "x" * 500 + " y z", "a  b", " " * 99 + "a b c d e f", "É" * 70 + " b" * 9]
    whole = [shingle_hashes(t).tolist() for t in texts]
    monkeypatch.setattr(minhash_dedup, "STRETCH", 7)
    assert [shingle_hashes(t).tolist() for t in texts] == whole
    assert [len(h) for h in whole] == [len(shingles(t)) for t in texts]


def test_long_near_copies_are_linked(spark):
    # Made-up documents whose sizes lie on both sides of those at which sketches take fewer samples.
    words = [f"w{i}" for i in range(9000)]
    rows = [(i, " ".join(words[:n])) for i, n in enumerate([1950, 2150, 3900, 4250, 8100, 9000, 2800])]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6}


def test_near_copies_without_an_id_are_linked(spark):
    words = " ".join(f"w{i}" for i in range(90))
    docs = spark.createDataFrame([(None, words, 0), (None, words + " more", 1), (5, "more " + words, 2)], "doc_id long, text string, at long")
    assert {r.place: (r.component_id, r.kept) for r in near_duplicates(docs, 85, place="at").collect()} == {0: (5, False), 1: (5, False), 2: (5, True)}
