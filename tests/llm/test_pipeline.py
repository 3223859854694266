import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    # Made-up documents; "grumblefoot" stands for an insult.
    pick = random.Random(2)

    def prose(n):
        return " ".join("".join(pick.choices("aeiorstlnmd", k=6)) for _ in range(n))

    passage = prose(60)
    rows = [[i, prose(90), "en", f"s{i % 3}", 0, "x"] for i in range(120)]
    for r in rows[:30]:
        r[1] = r[1].replace(" ", " grumblefoot ", 12)
    rows[40][1] += " " + passage
    rows[41][1] = passage + " " + rows[41][1]
    rows += [[200, rows[50][1] + " more", None, None, None, None], [201, None, "en", "s1", 0, "x"], [202, "", "en", "s1", 0, "x"]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r[0]: r[1] for r in rows}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if name == "toxicity":
            kept = {i: t for i, t in kept.items() if i >= 30}
        if name == "near copies":
            del kept[200]
        if name == "repeated passages":
            kept[40], kept[41] = (kept[i].replace(passage, "") for i in (40, 41))
        if name != "packing":
            found = {r.doc_id: r.text for r in docs.collect()}
            assert docs.columns == schema.replace(" string", "").replace(" long", "").split(", ")
            assert found.keys() == kept.keys()
            assert all(abs(len(found[i] or "") - len(kept[i] or "")) < 4 for i in kept)
    assert {r.doc_id for r in docs.collect()} == set(kept)


def test_repeated_rows_leave_one_whole_document(spark, scratch):
    # Made-up documents: one comes twice, and one id has two texts, of which one is a near copy.
    pick = random.Random(3)
    a, b, c = (" ".join("".join(pick.choices("aeiorstlnmd", k=6)) for _ in range(90)) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (3, b + " more"), (3, c)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/0")
    docs = spark.read.parquet(f"{scratch}/0")
    corpus_pipeline.drop_near_copies(spark, docs, scratch).write.parquet(f"{scratch}/1")
    left = corpus_pipeline.cut_repeats(spark, spark.read.parquet(f"{scratch}/1"), scratch)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, a), (2, b), (3, c)]


def test_sequences_follow_the_mixture(spark, scratch):
    # Made-up documents in files that grow, which are read from the last to the first.
    pick = random.Random(4)
    rows = [(i, " ".join("".join(pick.choices("aeiorstlnmd", k=6)) for _ in range(40 + i // 4))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{scratch}/mixed")
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    first = [(p.doc_id, p.start) for p in sorted(pieces, key=lambda p: p.sequence_id) if p.offset == 0]
    assert len(first) > 100 and first == sorted(first)


def test_columns_named_like_those_of_a_stage_are_kept(spark, scratch):
    names = ["toxicity", "kept", "n_bytes", "n_removed", "n_spans", "mix_slot", "Mix_place"]
    rows = [(i, f"a plain text number {i}", "s", *names) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.mix):
        docs = stage(spark, docs, scratch)
    assert docs.columns[3:] == names and {tuple(r) for r in docs.collect()} == set(rows)
    free, columns = corpus_pipeline.set_aside(docs, "toxicity")
    assert "toxicity" not in free.columns and free.select(*columns).columns == docs.columns
