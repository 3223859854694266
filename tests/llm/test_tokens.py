import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from plain_ids import plain_ids
from tokenizers import Tokenizer

from ragline.llm import tokens
from ragline.llm.token_counts import token_counts
from ragline.llm.token_files import pack_ids, read_range, read_token_files, unpack_ids, write_token_files
from ragline.llm.tokens import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(vocabularies, odd_texts, name):
    path = f"{vocabularies}/{name}"
    encode = TextEncoder(path)
    for text in odd_texts:
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == plain_ids(path, text), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_column_has_the_ids_of_its_whole_texts(vocabularies, odd_texts, monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 500)
    # Made-up texts of letters, signs and white space in any order.
    pick, parts = random.Random(3), [*"abZ19 \n\t\r.,'\"&-é\xa0\u3000日Σ…“s\u0338\u0301", "'s", "'re", " the"]
    texts = ["cut off", *odd_texts, *("".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(3000))]
    plain = Tokenizer.from_file(f"{vocabularies}/{name}")
    plain.encode_special_tokens = True
    encode = TextEncoder(f"{vocabularies}/{name}")
    found = [ids for part in encode.column(pa.array(texts).slice(1), 7) for ids in part.to_pylist()]
    for text, ids in zip(texts[1:], found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7], text
    assert list(encode.column(pa.array([], pa.string()), 7)) == []


def test_a_new_word_is_encoded_once_whatever_sign_follows(vocabularies, monkeypatch):
    encode, asked = TextEncoder(f"{vocabularies}/byte_bpe_50k.json"), []
    piece = encode.piece
    monkeypatch.setattr(encode, "piece", lambda p: asked.append(p) or piece(p))
    list(encode.column(pa.array(["a grumble, a grumble. A grumble&&& (grumble)\ngrumble"]), 0))
    assert asked.count(" grumble") == 1 and not [p for p in asked if p[-1] in ",.&)" and len(p) > 3]


def test_words_in_use_stay_known_when_many_others_come(vocabularies, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 40)
    encode, asked = TextEncoder(f"{vocabularies}/byte_bpe_50k.json"), []
    word = encode._word
    monkeypatch.setattr(encode, "_word", lambda w: asked.append(w) or word(w))
    # Made-up words, ten new ones in each text.
    for i in range(0, 300, 10):
        list(encode.column(pa.array([" grumble" + "".join(f" x{'abcdefghij'[n // 100]}{'abcdefghij'[n // 10 % 10]}{'abcdefghij'[n % 10]}" for n in range(i, i + 10))]), 0))
    assert asked.count(" grumble") == 1 and len(encode.kept) + len(encode.older) <= 40


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_open_anywhere(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1000).astype("<u4")
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    for start, n in ((0, 1000), (3, 1), (501, 99), (999, 1), (10, 0)):
        assert unpack_ids(packed, width, start, n).tolist() == ids[start : start + n].tolist()


def test_token_files_give_back_every_document(spark, scratch, vocabularies, odd_texts):
    path = f"{vocabularies}/word_bpe_49k.json"
    rows = [(i * 3 % 17, text, "x") for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    write_token_files(docs, scratch, path, end_id=2, block_ids=100)
    found = {r.doc_id: r for r in read_token_files(spark, scratch).collect()}
    start, whole = 0, []
    for name, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain_ids(path, text), 2]
        assert (found[name].start, found[name].n_tokens) == (start, len(ids))
        assert zlib.crc32(found[name].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start, whole = start + len(ids), whole + ids
    assert read_range(spark, scratch, 90, 250).tolist() == whole[90:340]


def test_token_files_of_an_empty_table(spark, scratch, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, scratch, f"{vocabularies}/word_bpe_49k.json", end_id=2)
    assert read_token_files(spark, scratch).count() == 0


def test_length_histogram_answers_every_limit(spark, vocabularies, odd_texts):
    path = f"{vocabularies}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(t, 1) for t in odd_texts * 2], "text string, n_docs int")
    lengths = [len(plain_ids(path, t)) for t in odd_texts * 2]
    found = {r.n_tokens: r for r in token_counts(docs, path).collect()}
    assert set(found) == set(lengths)
    for limit, r in found.items():
        assert r.n_docs == lengths.count(limit)
        assert r.n_longer == sum(n > limit for n in lengths)
        assert r.total_tokens == sum(n for n in lengths if n <= limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert abs(r.quantile - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert token_counts(docs.limit(0), path).count() == 0
