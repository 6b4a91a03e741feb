"""Token ids of whole texts, encoding each distinct piece of text once.

Splitting a text before a blank that a word follows never changes its
byte-level BPE ids, because the tokenizer itself always starts a new piece
there.  Texts repeat most of their pieces, so a batch is cut into pieces,
the pieces not seen lately are encoded, and the ids are put together by
index arithmetic.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where any text may be cut: before a blank followed by a letter, digit or underscore.
SAFE_CUT = re.compile(r"(?= \w)")
REMEMBERED_PIECES = 400_000
#: Text encoded at once: the more, the more pieces repeat.
CHUNK_BYTES = 12 << 20
END_PUNCTUATION = ".,;:!?"
END_ID = 0


class Encoded(NamedTuple):
    """Ids of several documents; ``offsets`` has one more entry than there are documents."""

    ids: np.ndarray
    offsets: np.ndarray


def _byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as bytes, which the garbage collector need not visit."""
    return array("I", ids).tobytes()


class PieceEncoder:
    """Encodes pieces with the tokenizer and remembers those used lately."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.byte_level = self.tokenizer.pre_tokenizer.__class__.__name__ == "ByteLevel"
        self.symbols = _byte_symbols()

    def _word(self, piece: str) -> bytes | None:
        """Ids of a blank, letters and end punctuation, which need no pattern to split; else None."""
        word = piece.rstrip(END_PUNCTUATION)
        if not (self.byte_level and piece[0:1] == " " and word[1:].isalpha()):
            return None
        ids = self.recent.get(word)
        if ids is None:
            symbols = word.encode().decode("latin-1").translate(self.symbols)
            ids = self.recent[word] = _packed(t.id for t in self.tokenizer.model.tokenize(symbols))
        if len(word) < len(piece):
            ids = ids + _packed(t.id for t in self.tokenizer.model.tokenize(piece[len(word) :]))
            self.recent[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> list[bytes]:
        found = [self.recent.get(p) for p in pieces]
        for i in [i for i, ids in enumerate(found) if ids is None]:
            found[i] = self.older.get(pieces[i])
            if found[i] is not None:
                self.recent[pieces[i]] = found[i]
        rest = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            found[i] = self._word(pieces[i])
            if found[i] is None:
                rest.append(i)
        for i, encoding in zip(
            rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True
        ):
            found[i] = self.recent[pieces[i]] = _packed(encoding.ids)
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        return found


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, remembered: int = REMEMBERED_PIECES) -> PieceEncoder:
    """One encoder per Python worker, so later tasks profit from earlier ones."""
    return PieceEncoder(tokenizer_file, remembered)


def vocabulary_size(tokenizer_file: str) -> int:
    return encoder(tokenizer_file).tokenizer.get_vocab_size()


def _cut_at_blanks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Pieces of each text, cut before every blank: piece numbers, offsets, distinct pieces."""
    lists = pc.split_pattern(column, " ")
    offsets = np.asarray(lists.offsets)
    coded = lists.flatten().dictionary_encode()
    codes, words = np.array(coded.indices, np.int64), coded.dictionary.to_pylist()
    heads = offsets[:-1] - offsets[0]
    head_codes, first = np.unique(codes[heads], return_inverse=True)
    codes[heads] = len(words) + first
    return codes, offsets - offsets[0], [" " + w for w in words] + [words[c] for c in head_codes]


def encode_texts(
    column: pa.Array, tokenizer_file: str, end_id: int = END_ID, remembered: int = REMEMBERED_PIECES
) -> Encoded:
    """Ids of every text, each followed by ``end_id``; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    codes, offsets, pieces = _cut_at_blanks(column)
    # A blank before more white space, or at the end, belongs to a longer run:
    # such texts are cut only where that is safe.
    open_blank = np.array([len(p) < 2 or p[1].isspace() for p in pieces], bool)
    heads = np.zeros(len(codes), bool)
    heads[offsets[:-1]] = True
    unsafe = np.add.reduceat((open_blank[codes] & ~heads).astype(np.int64), offsets[:-1]) > 0 if len(codes) else []
    if np.any(unsafe):
        number = {p: i for i, p in enumerate(pieces)}
        parts = np.split(codes, offsets[1:-1])
        for d in np.flatnonzero(unsafe):
            parts[d] = np.array([number.setdefault(p, len(number)) for p in SAFE_CUT.split(column[int(d)].as_py())])
        codes, offsets = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        pieces = list(number)
    used = np.unique(codes)
    place = np.zeros(len(pieces), np.int64)
    place[used] = np.arange(len(used))
    encoded = encoder(tokenizer_file, remembered).encode([pieces[i] for i in used])
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    begins = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    return _assemble(flat, begins, sizes, place[codes], offsets, end_id)


def _assemble(flat, begins, sizes, codes, offsets, end_id) -> Encoded:
    """Lay the ids of the pieces out in text order, with an end id after each text."""
    before = np.concatenate([[0], np.cumsum(sizes[codes])])
    ends = before[offsets[1:]]
    out = np.full(int(before[-1]) + len(ends), end_id, np.uint32)
    source = np.arange(before[-1]) + np.repeat(begins[codes] - before[:-1], sizes[codes])
    target = np.arange(before[-1]) + np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
    out[target] = flat[source]
    return Encoded(out, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]))
