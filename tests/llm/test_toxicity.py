import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragline.llm import toxicity
from ragline.llm.toxicity import LexiconAutomaton, ToxicityModel, fit_toxicity, quoted_words, score_toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance_to_every_term():
    pick = random.Random(4)
    terms = ["abcab", "abba", "bacca", "caabbc", "abcb*", "bbacab*", "cab*"]
    automaton = LexiconAutomaton(terms)
    for _ in range(4000):
        word = "".join(pick.choices("abc", k=pick.randint(1, 9)))
        found = []
        for n, term in enumerate(terms):
            letters = term.rstrip("*")
            forms = [word[:i] for i in range(1, len(word) + 1)] if term.endswith("*") else [word]
            far = min(edits(letters[1:], f[1:]) if f[0] == letters[0] else 9 for f in forms)
            if far <= (len(letters) >= 5):
                found.append((far, n))
        assert automaton.match(word) == min(found, default=None), word


def test_features_stay_the_same_when_the_kept_words_are_emptied_inside_a_text(monkeypatch):
    # A made-up text; "grumblefoot" stands for an insult.
    text = "grumblefoot " + " ".join(a + b for a in "abcdef" for b in "ghijkl") + " grumblfoot"
    model = ToxicityModel({"grumblefoot": 2.0}, np.zeros(6))
    whole = model.scorer()(text)
    assert whole[1] > 0 and whole[2] > 0
    for most in range(1, 39):
        monkeypatch.setattr(toxicity, "KEPT_WORDS", most)
        features = model.scorer()
        assert features(text) == features(text) == whole


def test_one_task_scores_more_distinct_words_than_it_keeps(spark):
    # Made-up texts; "grumblefoot" stands for an insult, here with every letter but the first misspelled.
    hits = " ".join("grumblefoot"[:i] + x + "grumblefoot"[i + 1 :] for i in range(1, 11) for x in "xyz")
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    words = spark.range(0, 450_000, 1, 1).groupBy((F.col("id") / 10_000).cast("int").alias("doc_id"))
    docs = words.agg(F.concat_ws(" ", F.lit(hits), F.collect_list(letters)).alias("text")).coalesce(1)
    model = ToxicityModel({"grumblefoot": 2.0}, np.array([-9.0, 0, 3, 0, 0, 0]))
    scores = [r.score for r in score_toxicity(docs, model).select("score").collect()]
    assert len(scores) == 45 and len(set(scores)) == 1 and scores[0] > 0.5


def test_held_out_documents_are_told_apart(spark):
    # Made-up texts; "grumblefoot" stands for an insult, which some of them misspell or quote.
    pick = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(pick.choices("aeiorstln", k=6)) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[::9] = [pick.choice(["grumblefoot", "grumblefoot", "grumblfoot", "Grumblefoot,"]) for _ in words[::9]]
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    rows += [(900, None, 0.5), (901, "", 0.5), (None, "x", None), (0, "grumblefoot " * 9000, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame([*labels, (900, None), (None, 1), (5, 0)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known.where("doc_id % 5 > 0 or doc_id is null"))
    scored = score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == len(rows)
    for r in scored.where(F.col("doc_id") % 5 == 0).collect():
        assert (r.score > 0.5) == (r.text is not None and "rumbl" in r.text)
    unlabelled = fit_toxicity(docs, known.limit(0))
    assert {r.score for r in score_toxicity(docs, unlabelled).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0


# Made-up texts; "grumblefoot" stands for an insult.
@pytest.mark.parametrize("text, quoted", [
    ('they said "you grumblefoot" and left', True),
    ("they said « you grumblefoot » and left", True),
    ('they said "no," then "you grumblefoot," and left', True),
    ('they said "no" you grumblefoot and "yes" too', False),
    ('a 5" pipe, you grumblefoot', False),
    ('a 5" pipe, you grumblefoot, and a 7" one', False),
    ('so "what, you grumblefoot', False),
    ('"you are all a grumblefoot"', False),
    ('so "' + "word " * 30 + "grumblefoot " + "word " * 30 + 'end" they said', False),
])
def test_a_hit_is_quoted_between_near_marks_only(text, quoted):
    features = ToxicityModel({"grumblefoot": 3.0}, np.zeros(6)).scorer()(text)
    plain = ToxicityModel({"grumblefoot": 3.0}, np.zeros(6)).scorer()(re.sub('["«»]', "", text))
    assert (features[3] > 0) == quoted
    assert quoted or features == plain


def test_many_marks_in_a_long_text():
    text = 'so "word" was said ' * 200_000
    starts = np.array([m.start() for m in re.finditer("[a-z]+", text)])
    assert (quoted_words(text, starts).reshape(-1, 4) == [False, True, False, False]).all()


def test_a_lexicon_keeps_the_most_frequent_terms(spark):
    # Made-up words that stand for insults; the second is in fewer texts.
    rows = [(i, ("zzgrum " if i < 20 else "") + ("qqfoot " if i < 9 else "") + "plain words") for i in range(80)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i < 20)) for i in range(80)], "doc_id long, toxic int")
    assert [t[:2] for t in fit_toxicity(docs, labels, max_terms=1).terms] == ["zz"]
    assert {t[:2] for t in fit_toxicity(docs, labels).terms} == {"zz", "qq"}
