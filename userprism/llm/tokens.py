"""Token ids of texts, looked up piece by piece.

Byte-pair encoding never merges across the pieces that a tokenizer's split pattern
makes, so a text's ids are the ids of its pieces in order. Words repeat a great deal:
each batch of texts is split into pieces by Arrow, its distinct pieces are looked up in
the worker's cache, and the tokenizer runs for new ones alone. The cache holds two
generations of bounded size: when the young one is full it becomes the old one, and
pieces still in use move back as they are met again.

Texts that don't fall apart at single blanks and line ends, and texts that hold one of
the tokenizer's special strings, go to the tokenizer whole.
"""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Marks that the tokenizer splits from a letter before them, and how many are looked up apart.
CLOSING = string.punctuation
MOST_CLOSING = 4
LONGEST_KEPT = 64
# Texts looked up at a time, which bounds the memory that their pieces take.
SLICE = 2000
# Marks the first piece of a text, which has no blank before it.
FIRST = "\x1e"


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def without_marks(pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Pieces without the few marks that close a word, and these marks.

    Words are met with many marks after them; apart, each is looked up once.
    """
    words = pc.utf8_rtrim(pieces, CLOSING)
    closing = pc.subtract(pc.binary_length(pieces), pc.binary_length(words))
    last = pc.utf8_slice_codeunits(words, -1)
    latin = pc.and_(pc.utf8_is_alpha(last), pc.less(last, "Ā"))
    cut = pc.and_(latin, pc.less_equal(closing, MOST_CLOSING))
    marks = pc.utf8_slice_codeunits(pieces, 0, 0)
    for n in range(1, MOST_CLOSING + 1):
        marks = pc.if_else(pc.and_(cut, pc.equal(closing, n)), pc.utf8_slice_codeunits(pieces, -n), marks)
    return pc.if_else(cut, words, pieces), marks


class PieceTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, or their number if ``counts``.

    ``frequent`` may hold known values of common pieces; it is never evicted.
    """

    def __init__(self, path: str, counts: bool = False, room: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_space = self._encode(" a") == self._encode("a")
        self.bytes = byte_characters()
        self.before = "" if self.drops_space else self.bytes[ord(" ")]
        self.counts = counts
        self.line_end = self._value(self._encode("\n"))
        self.room = room
        self.young: dict = {}
        self.old: dict = {}
        self.frequent: dict = {}

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _value(self, ids: list[int]):
        return len(ids) if self.counts else struct.pack(f"<{len(ids)}I", *ids)

    def pieces(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Each text's pieces, and which texts must stay whole all the same."""
        whole = np.zeros(len(texts), bool)
        patterns = list(self.special)
        if not self.drops_space:
            patterns.append(FIRST)
            whole |= pc.match_substring_regex(texts, r"\n\n([\n ]|\z)").to_numpy(zero_copy_only=False)
        for pattern in patterns:
            whole |= pc.match_substring(texts, pattern).to_numpy(zero_copy_only=False)
        if self.drops_space:
            texts = pc.replace_substring(texts, "\n", " ")
        else:
            texts = pc.binary_join_element_wise(FIRST, pc.replace_substring(texts, "\n", " \n"), "")
        return pc.split_pattern(texts, " "), whole

    def _source(self, piece: str) -> str:
        """The text that a piece stands for."""
        if self.drops_space or piece[:1] == "\n":
            return piece
        return piece[1:] if piece[:1] == FIRST else " " + piece

    def _learn(self, piece: str):
        """Value of a new piece; None if it shows that its text must stay whole."""
        if piece.isalpha() and piece.isascii():
            return self._value([t.id for t in self.model.tokenize(self.before + (piece.lower() if self.drops_space else piece))])
        if piece[:1] == "\n" and piece[1:].isalpha() and not self.drops_space:
            # A line end is cut off before a letter.
            return self.line_end + self._learn(FIRST + piece[1:])
        text = self._source(piece)
        word = text.removeprefix(" ")
        if not self.drops_space and text and text != "\n" and (rest := word.removeprefix("\n")).split() != [rest]:
            return None
        if word.isalpha() and max(word) < "ɐ":
            lower = word.lower() if self.drops_space else word
            if lower.isalpha():
                mapped = text.replace(word, lower).encode().decode("latin-1").translate(self.bytes)
                return self._value([t.id for t in self.model.tokenize(mapped)])
        return self._value(self._encode(text))

    def recall(self, piece: str):
        """Value of a piece from the table of frequent ones, the cache or the tokenizer."""
        if (value := self.frequent.get(piece)) is not None or (value := self.young.get(piece)) is not None:
            return value
        if (value := self.old.get(piece)) is None and (value := self._learn(piece)) is None:
            return None
        if len(piece) <= LONGEST_KEPT:
            if len(self.young) >= self.room:
                self.old, self.young = self.young, {}
            self.young[piece] = value
        return value

    def _looked_up(self, pieces: pa.Array) -> tuple[list, np.ndarray]:
        """Values of the distinct ones among ``pieces``, and each piece's number among them."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        recent = map(self.young.get, distinct)
        values = [self.recall(x) if value is None else value for x, value in zip(distinct, recent)]
        return values, coded.indices.to_numpy()

    def _parts(self, texts: pa.Array) -> tuple[tuple, tuple, np.ndarray, np.ndarray, np.ndarray]:
        """Looked-up words and closing marks of the distinct pieces, each piece's number among them, where texts begin, which stay whole."""
        pieces, whole = self.pieces(texts)
        offsets = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        words, marks = without_marks(coded.dictionary)
        values, word = self._looked_up(words)
        coded_marks = marks.dictionary_encode()
        before = "" if self.drops_space else FIRST
        closing = [self.recall(before + m) if m else self._value([]) for m in coded_marks.dictionary.to_pylist()]
        if None in values:
            odd = np.array([v is None for v in values])[word]
            whole[np.searchsorted(offsets, np.flatnonzero(odd[codes]), side="right") - 1] = True
            values = [self._value([]) if v is None else v for v in values]
        return (values, word), (closing, coded_marks.indices.to_numpy()), codes, offsets - offsets[0], whole

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; no text may be null."""
        parts = [self._counts(texts.slice(at, SLICE)) for at in range(0, len(texts), SLICE)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit integers; no text may be null."""
        return [x for at in range(0, len(texts), SLICE) for x in self._id_lists(texts.slice(at, SLICE))]

    def _counts(self, texts: pa.Array) -> np.ndarray:
        *parts, codes, offsets, whole = self._parts(texts)
        words, marks = (np.array(values, np.int64)[number] for values, number in parts)
        counts = np.add.reduceat((words + marks)[codes], offsets[:-1])
        for i in np.flatnonzero(whole):
            counts[i] = len(self._encode(texts[i].as_py()))
        return counts

    def _id_lists(self, texts: pa.Array) -> list[np.ndarray]:
        *parts, codes, offsets, whole = self._parts(texts)
        words, marks = (pa.array(values, pa.large_binary()).take(pa.array(number)) for values, number in parts)
        joined = pc.binary_join_element_wise(words, marks, pa.scalar(b"", pa.large_binary())).take(pa.array(codes))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1] // 4
        ids = np.frombuffer(joined.buffers()[2] or b"", "<u4")
        cuts = ends[offsets]
        out = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in np.flatnonzero(whole):
            out[i] = np.array(self._encode(texts[i].as_py()), "<u4")
        return out


@lru_cache(maxsize=4)
def piece_tokenizer(path: str, counts: bool = False) -> PieceTokenizer:
    """This worker's tokenizer for a file, kept from task to task."""
    return PieceTokenizer(path, counts)
