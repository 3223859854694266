"""Toxicity of texts by a learned lexicon whose terms are also found misspelled.

The lexicon has words, and word beginnings that stand for all their endings. A trie of its
terms is intersected with Levenshtein automata of one edit; the joint automaton is built
while words are read, so a step is one table lookup. Hits are then weighed by their context:
terms inside quotation marks count apart from others, and hits close together count more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.llm.tokens import texts_of

# Labelled documents that a model is fitted on, at most, and terms of its lexicon, unless told otherwise.
FIT_ROWS, MAX_TERMS = 12_000, 500
# A term needs so many toxic documents, and must be so many times as frequent there.
MIN_DOCS, MIN_RATIO = 5, 25.0
STEMS = range(4, 8)
# Shorter terms must be spelled right.
EDIT_FROM = 5
# Words on either side of a hit that are its context.
WINDOW = 25
KEPT_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»]")


def quoted_words(text: str, starts: np.ndarray) -> np.ndarray:
    """Whether each word, given by its start, has an opening and a closing mark within WINDOW words.

    A mark right after a word and before no other, like an inch sign, does not open; one right
    before a word and after none does not close. Marks around the whole text quote nothing.
    """
    quoted, opened = np.zeros(len(starts), bool), None
    for m in _QUOTES.finditer(text):
        before, after = text[max(0, m.start() - 1) : m.start()], text[m.end() : m.end() + 1]
        place = int(np.searchsorted(starts, m.start()))
        touches = bool(before) and not before.isspace()
        if opened is not None and (touches or not after.strip()):
            if opened or place < len(starts):
                quoted[max(opened, place - WINDOW) : min(place, opened + WINDOW)] = True
            opened = None
        elif after.isalnum() or not touches:
            opened = place
    return quoted


class LexiconAutomaton:
    """Finds the term that a word spells with at most one edit after its first letter.

    Terms ending in ``*`` match any word that begins like them. ``match`` returns the number
    of edits and the term's number, the best of those possible, or None.
    """

    def __init__(self, terms: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.word: dict[int, int] = {}
        self.stem: dict[int, int] = {}
        self.edits = [1]
        for number, term in enumerate(terms):
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.edits.append(0)
                node = self.next[node][letter]
                self.edits[node] |= len(letters) >= EDIT_FROM
            (self.stem if term.endswith("*") else self.word)[node] = number
        # Joint states: where the trie may stand after how many edits, and the best stem passed.
        self.states: dict[tuple, int] = {}
        self.parts: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0)}, None)

    def _state(self, places: set[tuple[int, int]], best: tuple[int, int] | None) -> int:
        for node, edits in places:
            if node in self.stem:
                best = min(best or (9, 0), (edits, self.stem[node]))
        places = {(n, e) for n, e in places if not (e and (n, 0) in places)}
        key = (frozenset(places), best)
        if key not in self.states:
            self.states[key] = len(self.parts)
            self.parts.append(key)
            self.steps.append({})
            ends = [(e, self.word[n]) for n, e in places if n in self.word]
            # The last letter may be missing.
            ends += [
                (1, found[child]) for n, e in places if n and not e for child in self.next[n].values()
                for found in (self.word, self.stem) if child in found and self.edits[child]
            ]
            self.ends.append(min([*ends, *([best] if best else [])], default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places, best = self.parts[state]
        after = set()
        for node, edits in places:
            children = self.next[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits and node and self.edits[node]:
                after.add((node, 1))
                for child in children.values():
                    after.add((child, 1))
                    if letter in self.next[child]:
                        after.add((self.next[child][letter], 1))
        after = {(n, e) for n, e in after if not e or self.edits[n]}
        self.steps[state][letter] = found = self._state(after, best)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        state, steps, parts = self.start, self.steps, self.parts
        for letter in word:
            state = steps[state].get(letter) or self._step(state, letter)
            if not parts[state][0]:
                break
        return self.ends[state]


@dataclass
class ToxicityModel:
    """Terms with their weights, and the weights of the features of a text."""

    terms: dict[str, float]
    weights: np.ndarray

    def scorer(self):
        """A function from a text to its features; it keeps the words it has seen."""
        automaton, values = LexiconAutomaton(self.terms), np.array([*self.terms.values(), 0.0])
        seen: dict[str, tuple[int, int] | None] = {}

        def features(text: str) -> list[float]:
            text = text.lower()
            # Held apart from the kept words, which may be emptied in the middle of a text.
            found = {}
            for word in set(_WORD.findall(text)):
                if word not in seen:
                    if len(seen) >= KEPT_WORDS:
                        seen.clear()
                    seen[word] = automaton.match(word)
                if seen[word]:
                    found[word] = seen[word]
            if not found:
                return [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
            marks = _QUOTES.search(text)
            inside = quoted_words(text, np.array([m.start() for m in _WORD.finditer(text)])) if marks else None
            exact = edited = quoted = 0.0
            places, n = [], 0
            for n, m in enumerate(_WORD.finditer(text), 1):
                if m[0] in found:
                    edits, term = found[m[0]]
                    if marks and inside[n - 1]:
                        quoted += values[term]
                    elif edits:
                        edited += values[term]
                    else:
                        exact += values[term]
                        places.append(n)
            at = np.array(places)
            close = (np.searchsorted(at, at + WINDOW, "right") - np.searchsorted(at, at - WINDOW)).max() if places else 0
            return [1.0, *np.log1p([exact, edited, quoted, float(close), 100 * exact / n]).tolist()]

        return features

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _choose_terms(counts: pd.DataFrame, toxic: int, clean: int, most: int) -> dict[str, float]:
    """Terms typical of toxic texts, shortest beginnings first; a term that one of them covers is left out."""
    ratio = ((counts["toxic"] + 0.5) / (toxic + 1)) / ((counts["clean"] + 0.5) / (clean + 1))
    good = counts.assign(weight=np.log(ratio))[(counts["toxic"] >= MIN_DOCS) & (ratio >= MIN_RATIO)]
    good = good.assign(size=good["term"].str.len(), whole=~good["term"].str.endswith("*"))
    chosen: dict[str, tuple[int, float]] = {}
    for r in good.sort_values(["whole", "size", "term"]).itertuples():
        if not any(r.term[:n] + "*" in chosen for n in STEMS if n < len(r.term.rstrip("*")) + r.whole):
            chosen[r.term] = (r.toxic, r.weight)
    kept = sorted(chosen, key=lambda t: (-chosen[t][0], t))[:most]
    return {t: chosen[t][1] for t in kept}


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Learn terms and weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their id, and the lexicon
    keeps the ``max_terms`` terms found in most toxic ones. Null labels are left out. Without any toxic or any clean example the lexicon is empty and all scores are alike.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")).persist()

    def terms(batches):
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall(text.lower()))
                counts[toxic > 0].update(words)
                counts[toxic > 0].update({w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        for names in np.array_split(np.array([*(counts[1] | counts[0])], object), 8):
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(names.tolist(), pa.string()),
                "toxic": pa.array([counts[1][t] for t in names], pa.int64()),
                "clean": pa.array([counts[0][t] for t in names], pa.int64()),
            })

    n = {r["toxic"] > 0: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lexicon = _choose_terms(counts.where(F.col("toxic") >= MIN_DOCS).where(
        F.col("toxic") * n.get(False, 0) >= F.col("clean") * MIN_RATIO * n.get(True, 0)
    ).toPandas(), n.get(True, 0), n.get(False, 0), max_terms) if len(n) == 2 else {}
    model = ToxicityModel(lexicon, np.zeros(6))
    rows = model_features(sample, model, ["toxic"]).toPandas()
    sample.unpersist()
    if len(rows):
        x, y = np.stack(rows["features"].to_numpy()), (rows["toxic"].to_numpy() > 0).astype(float)
        model.weights = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - penalty * w)
    return w


def model_features(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the ``features`` of each text."""
    source = docs.select(*keep, "text")

    def read(batches):
        features = model.scorer()
        for batch in batches:
            found = pa.array([features(t) for t in texts_of(batch.column(len(keep)))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*keep, "features"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(read, ", ".join([*fields, "features array<double>"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1. A null text scores like an empty one.

    A column of that name is replaced. Rows pass through unchanged, in their order.
    """

    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = model.scorer()
        for column in columns:
            found = np.array([features(t) for t in texts_of(column)]).reshape(-1, len(model.weights))
            yield pa.array(model.score(found), pa.float64())

    # Only texts go to Python. Marked so that a filter on the score does not read the texts again.
    scored = F.arrow_udf(read, "double").asNondeterministic()
    return docs.drop(score).withColumn(score, scored(F.col("text").cast("string")))
