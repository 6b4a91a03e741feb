"""Removing passages that an earlier document already has.

Every run of 13 words that starts in an earlier document too goes, so the first
document keeps its text and later ones lose what they share with it.

Sending all runs of 13 words across the network would cost several times the
corpus.  A long run can only be repeated where shorter runs inside it are, so
lengths are tried in turn, each twice the one before: runs repeated at one
length alone are extended, until the wanted length is reached or none is left.
The shortest length starts with a selection: of the short runs inside each
wanted run only the one with the least hash is sent, which is the same one
wherever the passage occurs.

Documents are dealt to groups of a few megabytes.  A group sends each hash once
or, if several of its documents hold it, twice, so a passage shared by very many
documents costs little.  Hashes meet in buckets; those found repeated go back to
the groups that sent them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import IS_SPACE, Texts, Words, hash_ranges, mix, texts_of, words_of

PASSAGE_WORDS = 13
#: Runs shorter than this repeat everywhere, so they tell little.
LEAST_WORDS = 8
#: Text in a group of documents, and text whose hashes meet in one bucket.
GROUP_BYTES = 3 << 20
BUCKET_BYTES = 32 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
SENT_SCHEMA = "bucket int, part int, hashes binary, documents binary"
FOUND_SCHEMA = "part int, hashes binary, first binary"
KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def lengths(wanted: int, least: int = LEAST_WORDS) -> list[int]:
    """The lengths tried in turn: doubled until ``wanted`` is reached."""
    tried = [min(least, wanted)]
    while tried[-1] < wanted:
        tried.append(min(2 * tried[-1], wanted))
    return tried


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words from each word on, made of those of two shorter runs."""
    have = 1
    while have < length:
        step = min(have, length - have)
        longer = np.zeros_like(words)
        longer[: len(words) - step] = mix(words[: len(words) - step] * _ODD + words[step:])
        words, have = longer, have + step
    return words


def least_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of ``count`` values from each place on."""
    have, values = 1, values.copy()
    while have < count:
        step = min(have, count - have)
        values[: len(values) - step] = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


class Group:
    """The words of a group of documents, in the order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id")
        self.ids = table.column("doc_id").to_numpy()
        self.texts: Texts = texts_of(table.column("text"))
        self.words: Words = words_of(self.texts)
        self.hashes = hash_ranges(self.texts.data, self.words.starts, self.words.ends)
        counts = np.diff(self.words.first)
        self.document = np.repeat(np.arange(len(self.ids)), counts)
        self.left = np.repeat(self.words.first[1:], counts) - np.arange(len(self.hashes))

    def candidates(self, tried: list[int], level: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and documents of the runs tried at a level, given the hashes found repeated at the one before."""
        length = tried[level]
        if level == 0 and len(tried) > 1:
            return self._chosen(tried)
        alive = self.left >= length
        if level == 1:
            alive &= is_in(least_of(run_hashes(self.hashes, tried[0]), length - tried[0] + 1), found)
        elif level > 1:
            shorter, shift = is_in(run_hashes(self.hashes, tried[level - 1]), found), length - tried[level - 1]
            alive &= shorter
            alive[: len(alive) - shift] &= shorter[shift:]
        return run_hashes(self.hashes, length)[alive], self.document[alive]

    def _chosen(self, tried: list[int]) -> tuple[np.ndarray, np.ndarray]:
        whole = self.left >= tried[1]
        chosen = least_of(run_hashes(self.hashes, tried[0]), tried[1] - tried[0] + 1)[whole]
        document = self.document[whole]
        new = np.ones(len(chosen), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
        return chosen[new], document[new]


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def first_and_last(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash with its first document and, if that is another, once more with its last.

    ``documents`` ascend.  The result is sorted by hash.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, documents = hashes[order], documents[order]
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    begins, ends = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    keep = np.zeros(len(hashes), bool)
    keep[ends[documents[ends] != documents[begins]]] = True
    keep[begins] = True
    return hashes[keep], documents[keep]


def _send(tried: list[int], level: int, buckets: int):
    """Cut the hashes of a group into pieces, one for each bucket."""
    last = level == len(tried) - 1

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in _SENT.items()})
        group = Group(table)
        known = np.sort(joined(found.column("hashes"), np.uint64))
        hashes, documents = first_and_last(*group.candidates(tried, level, known))
        cuts = np.searchsorted(hashes, np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets))
        # Which document comes first matters only for the wanted length.
        ids = group.ids[documents] if last else np.zeros(0, np.int64)
        pieces = [
            (bucket, table.column("part")[0].as_py(), own.tobytes(), ids[low : low + len(own)].tobytes())
            for bucket, (own, low) in enumerate(zip(np.split(hashes, cuts), [0, *cuts.tolist()], strict=True))
            if len(own)
        ]
        columns = zip(*pieces, strict=True) if pieces else [[]] * 4
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(_SENT.items(), columns, strict=True)})

    return send


_SENT = {"bucket": pa.int32(), "part": pa.int32(), "hashes": pa.binary(), "documents": pa.binary()}


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _meet(bucket: pa.Table) -> pa.Table:
    """For each group, those of its hashes that several documents hold, with the first such document."""
    hashes, documents = joined(bucket.column("hashes"), np.uint64), joined(bucket.column("documents"), np.int64)
    counts = [len(piece) // 8 for piece in bucket.column("hashes").to_pylist()]
    distinct, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    if len(documents):
        np.minimum.at(first, place, documents)
    rows, low = [], 0
    for part, count in zip(bucket.column("part").to_pylist(), counts, strict=True):
        own = place[low : low + count]
        own = np.unique(own[times[own] > 1])
        if len(own):
            rows.append((part, distinct[own].tobytes(), first[own].tobytes() if len(documents) else b""))
        low += count
    part, found, firsts = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table({"part": pa.array(part, pa.int32()), "hashes": pa.array(found, pa.binary()), "first": pa.array(firsts, pa.binary())})


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words from one of the marked ``starts``."""
    change = np.zeros(len(starts) + length + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change)[: len(starts)] > 0


def kept_texts(group: Group, removed: np.ndarray) -> list[bytes]:
    """The remaining words of each document, joined by one blank."""
    data, offsets = group.texts
    starts, ends = group.words.starts[~removed], group.words.ends[~removed]
    limit = offsets[1:][group.document[~removed]]
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[np.minimum(ends + 1, limit)] -= 1  # with the blank after the word, if there is one
    keep = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    blank = np.where(IS_SPACE[data], np.uint8(32), data)[keep].tobytes()
    before = np.concatenate([[0], np.cumsum(keep)])[offsets].tolist()
    return [blank[low:high].removesuffix(b" ") for low, high in zip(before[:-1], before[1:], strict=True)]


def _clean(length: int):
    def clean(table: pa.Table, found: pa.Table) -> pa.Table:
        kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()}
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
        group = Group(table)
        known, first = joined(found.column("hashes"), np.uint64), joined(found.column("first"), np.int64)
        order = np.argsort(known)
        known, first = known[order], first[order]
        hashes = run_hashes(group.hashes, length)
        later = (group.left >= length) & is_in(hashes, known)
        later[later] = first[np.searchsorted(known, hashes[later])] < group.ids[group.document[later]]
        removed = covered(later, length)
        n_removed = np.bincount(group.document[removed], minlength=len(group.ids))
        columns = [group.ids, np.diff(group.words.first), n_removed, [t.decode() for t in kept_texts(group, removed)]]
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})

    return clean


def without_repeats(documents: DataFrame, words: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents without the passages that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the remaining
    words, joined by one blank.  A passage is ``words`` words in a row; it is
    removed from every document but the one with the smallest id, and judged on
    the texts as they came in.  Words are runs of anything but ASCII white
    space, taken as they are.

    NULL and empty texts have no words.  A text of fewer words than a passage
    stays whole.  Repetitions inside one document don't count.  Rows that repeat
    an id count as one document.  A very long text is handled whole; a group's
    memory follows it.  Passages are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = 1 + size // GROUP_BYTES, 1 + size // BUCKET_BYTES
    # Every step reads the same shuffled groups, which Spark keeps.
    groups = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).groupBy("part")
    tried, found = lengths(words), documents.sparkSession.createDataFrame([], FOUND_SCHEMA)
    for level in range(len(tried)):
        sent = groups.cogroup(found.groupBy("part")).applyInArrow(_send(tried, level, buckets), SENT_SCHEMA)
        found = sent.groupBy("bucket").applyInArrow(_meet, FOUND_SCHEMA)
    return groups.cogroup(found.groupBy("part")).applyInArrow(_clean(words), KEPT_SCHEMA)

