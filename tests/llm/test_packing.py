import numpy as np

from ragline.llm import packing
from ragline.llm.packing import ShardIndex, pack_documents
from plain_ids import plain_ids


def test_every_id_is_in_one_gapless_piece(spark, monkeypatch, vocabularies, odd_texts):
    monkeypatch.setattr(packing, "SHARD_DOCS", 7)
    path = f"{vocabularies}/byte_bpe_50k.json"
    rows = [(i, text, "x") for i, text in enumerate(odd_texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(2)
    pieces = pack_documents(docs, path, end_id=0, window=64).collect()
    for name, text, _ in rows:
        mine = sorted((p for p in pieces if p.doc_id == name), key=lambda p: p.start)
        ids = [*plain_ids(path, text), 0]
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == ids
        assert [p.start for p in mine] == [sum(q.length for q in mine[:i]) for i in range(len(mine))]
        assert all(p.doc_tokens == len(ids) and len(p.ids) == 4 * p.length > 0 for p in mine)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert sum(n < 64 for n in sequences.values()) <= 2
    assert pack_documents(docs.limit(0), path, end_id=0).count() == 0


def test_scores_are_bm25_and_neighbours_share_a_window():
    random = np.random.default_rng(5)
    documents = [random.integers(40 * (i % 2), 40 * (i % 2) + 50, 30 + i) for i in range(20)]
    idf = random.random(100) + 0.1
    mean = np.mean([len(d) for d in documents])
    index = ShardIndex(documents, idf, mean)
    for q in (0, 7):
        for d, score in enumerate(index.scores(q)):
            tf = {t: (documents[d] == t).sum() for t in set(documents[q])}
            norm = packing.K1 * (1 - packing.B + packing.B * len(documents[d]) / mean)
            assert abs(score - sum(idf[t] * n * (packing.K1 + 1) / (n + norm) for t, n in tf.items())) < 1e-9
    order = list(dict.fromkeys(d for d, *_ in packing.fill_windows(index, [len(d) for d in documents], 10_000, 10_000)))
    assert sorted(order) == list(range(20))
    assert {d % 2 for d in order[:10]} == {0}


def test_similar_documents_meet_from_anywhere(spark, monkeypatch, vocabularies):
    # Made-up documents of 40 subjects, dealt out so that none is read next to one of its own.
    monkeypatch.setattr(packing, "SHARD_DOCS", 20)
    random = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "metal", "paper") for b in ("ing", "er", "ful", "less", "ward", "like", "ish", "ery")]
    rows = [(i, " ".join([words[i % 40]] * 12 + random.choice(words, 12).tolist())) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    subjects = {}
    for p in pack_documents(docs, f"{vocabularies}/byte_bpe_50k.json", end_id=0, window=256).collect():
        subjects.setdefault(p.sequence_id, []).append(p.doc_id % 40)
    same = [s.count(s[0]) / len(s) for s in subjects.values()]
    assert np.mean(same) > 0.6
