"""Token ids of whole texts, encoded inside Spark tasks.

Words repeat, so each task encodes a word once and keeps its ids. A text is cut
where white space starts; no pre-tokenizer of a byte-level BPE joins text across
such a cut, so the ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode and the tokenizers define it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Bytes by kind: 1 white space, 2 a letter, 3 a sign that ends a run of letters, as an apostrophe may not.
_KINDS = bytes(
    1 if chr(b) in "\t\n\v\f\r " else 2 if chr(b).isalpha() else 3 if 32 < b < 127 and not chr(b).isdigit() and b != 39 else 0
    for b in range(128)
) + bytes(128)
# White space of more than one byte.
_WIDE = re.compile(b"|".join(c.encode() for c in map(chr, range(128, 0x3001)) if re.match(f"[{SPACE}]", c)))
# Pieces kept by one task; the half that was not used lately is let go of when they are as many, which costs time only.
KEPT_PIECES = 700_000
# Characters of the longest piece kept; text written without spaces seldom repeats a longer one.
KEPT_LETTERS = 24
# Texts turned into Python strings at once.
SLICE_ROWS = 256
# Bytes of texts that are cut into pieces at once; a longer text is cut alone.
SLICE_BYTES = 1 << 22


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes printable bytes as themselves and the others, in order, from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Strings of special tokens inside a text are ordinary text. Ids come as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.lower = self.tokenizer.normalizer is not None
        self.letters = _byte_letters()
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Ids of one run of letters, with or without a space before it."""
        raw = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(raw)]).tobytes()

    def piece(self, piece: str) -> bytes:
        """Ids of white space and what follows it, which are kept if it is short."""
        ids = self.older.get(piece) or self._new(piece)
        if len(piece) <= KEPT_LETTERS:
            if len(self.kept) >= KEPT_PIECES // 2:
                self.older, self.kept = self.kept, {}
            self.kept[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        """Ids of a piece that is not kept; letters alone skip the pre-tokenizer."""
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and (not self.lower or word.isascii() or unicodedata.is_normalized("NFC", word)):
            if not self.lower:
                return self._word(piece)
            if "Σ" not in word and "İ" not in word:
                return self._word(word.lower())
        elif word[:1] == "\n" and word[1:].isalpha() and word is piece:
            return self._part("\n") + self._part(word[1:])
        elif (letters := word.rstrip(".,!?;:")).isalpha():
            cut = len(letters) - len(word)
            return self._part(piece[:cut]) + self._part(piece[cut:])
        return self._whole(piece)

    def _part(self, piece: str) -> bytes:
        return self.kept.get(piece) or self.piece(piece)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str) -> bytes:
        get, piece = self.kept.get, self.piece
        return b"".join([get(p) or piece(p) for p in _PIECES.findall(text)])

    def column(self, texts: pa.Array, end_id: int) -> Iterator[pa.Array]:
        """Ids of a column of texts, each followed by ``end_id``, in stretches of rows; null is empty.

        The pieces of a stretch are numbered first, so each distinct one is looked up once.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        edges = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
        for lo, hi in zip([0, *edges], [*edges, len(texts)], strict=True):
            at = offsets[lo : hi + 1] - offsets[lo]
            yield self._stretch(data.slice(offsets[lo], at[-1]) if at[-1] else pa.py_buffer(b""), at, end_id)

    def _stretch(self, data: pa.Buffer, at: np.ndarray, end_id: int) -> pa.Array:
        starts = piece_starts(data, at)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, at[-1])), data])
        numbered = pieces.dictionary_encode()
        get, piece = self.kept.get, self.piece
        found = [get(p) or piece(p) for p in numbered.dictionary.to_pylist()]
        # The end of a text is one more piece.
        found.append(array("I", [end_id]).tobytes())
        after = np.searchsorted(starts, at[1:])
        order = np.insert(numbered.indices.to_numpy(), after, len(found) - 1)
        ids = pa.array(found, pa.large_binary()).take(pa.array(order))
        edges = np.frombuffer(ids.buffers()[1], np.int64)[np.append(0, after + np.arange(1, len(at)))]
        return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(edges), ids.buffers()[2]])


def piece_starts(data: pa.Buffer, at: np.ndarray) -> np.ndarray:
    """Where texts in UTF-8, which stand one after another from ``at`` on, can be cut without a change of their ids.

    That is where white space starts, between a letter and a sign, and between one line end or tab and a letter.
    """
    raw = data.to_pybytes()
    kind = np.frombuffer(raw.translate(_KINDS), np.uint8)
    first = kind == 1
    last = first
    if not raw.isascii():
        last = first.copy()
        for m in _WIDE.finditer(raw):
            first[m.start()] = last[m.end() - 1] = True
    cut = first.copy()
    cut[1:] &= ~last[:-1]
    cut[at[:-1][np.diff(at) > 0]] = True
    letter = kind == 2
    alone = cut & (kind == 1) & (np.frombuffer(raw, np.uint8) != 32)
    cut[1:] |= (letter[:-1] & (kind[1:] == 3)) | (alone[:-1] & letter[1:])
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return TextEncoder(path)


def release_encoders() -> None:
    """Let go of the pieces that earlier stages kept in this Python worker, which Spark uses again."""
    text_encoder.cache_clear()


def texts_of(column: pa.Array) -> Iterator[str]:
    """Texts of an Arrow column, a few at a time; null is empty."""
    for start in range(0, len(column), SLICE_ROWS):
        for text in column.slice(start, SLICE_ROWS).to_pylist():
            yield text or ""


def token_lengths(docs: DataFrame, tokenizer: str, keep: Iterable[str] = (), text: str = "text") -> DataFrame:
    """One row per document: the columns ``keep`` and ``n_tokens``. A null text has no tokens."""
    kept = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    source = docs.select(*kept, F.col(text).alias("text"))

    def count(batches):
        encode = text_encoder(tokenizer)
        for batch in batches:
            n = pa.array([len(encode(t)) // 4 for t in texts_of(batch.column(len(kept)))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], n], [*batch.schema.names[:-1], "n_tokens"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    counted = source.mapInArrow(count, ", ".join([*fields, "n_tokens bigint"]))
    return counted.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "n_tokens")
