from collections import Counter

from ragline.llm.mixing import mix_sources, mixing_schedule


def test_every_prefix_is_within_one_block_of_the_targets(spark):
    shares = {"a": 7, "b": 1, "c": 3, "d": 11, None: 2}
    slots = mixing_schedule(spark.createDataFrame(list(shares.items()), "source string, share int")).collect()
    period = sum(shares.values())
    assert sorted(r.slot for r in slots) == list(range(period))
    seen = Counter()
    for t, r in enumerate(sorted(slots, key=lambda r: r.slot), 1):
        assert r.turn == seen[r.source]
        seen[r.source] += 1
        assert all(abs(seen[s] - t * n / period) < 1 for s, n in shares.items())


def test_all_documents_get_one_place(spark):
    # Made-up documents; a third of the rows are one source, and some values are null.
    rows = [(i % 50, "hot" if i % 3 else f"s{i % 7}", "x" * (i % 90), "?") for i in range(600)]
    rows += [(None, None, None, None), (1, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_slot string")
    mixed = mix_sources(docs, {"hot": 1, "s0": 1}, period=10, block_bytes=500).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in mixed) == Counter(r[:3] for r in rows)
    blocks = {}
    for r in mixed:
        blocks.setdefault(r.mix_slot, set()).add((r.source, r.mix_place // 500))
    assert all(len(b) == 1 for b in blocks.values())
    assert mix_sources(docs.limit(0)).count() == 0
