"""Finding benchmark items in documents, edited copies included.

Comparing every item with every place in every document by edit distance is
out of the question, so places are found by hashing.  A random walk over a
word sequence copies the word it stands on and then moves on or stays, as a
random bit of that word says (the CGK embedding).  Two sequences that differ
by few edits fall into step again after each edit, so their walks agree at
most positions: edit distance has become Hamming distance, and a few sampled
positions make a hash key.  Several walks with their own bits and samples are
hashed from every word of an item, and walks from every word of every
document look them up.  Each hit fixes an item-sized window, whose edit
distance to the item is then computed exactly.

Words are runs of letters and digits in lower case, so punctuation and case
make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shared
from tidemark.llm.repeated_text import run_hashes
from tidemark.llm.text import LOWER, Texts, Words, chunks, hash_ranges, mix, texts_of, words_of

SIMILARITY = 0.8
#: Items of fewer words have no room for an edit; they are searched for word by word.
LEAST_WORDS = 5
#: Items searched for in one pass over the documents; more take further passes.
ITEMS_AT_ONCE = 20_000
WALKS = 8
#: For items of at least so many words: steps of a walk, and positions sampled besides the first.
#: A walk must fit between two edits, which lie closer in short items.  With these, the walks find
#: at least 99 of 100 items whose edits reach the limit of ``SIMILARITY``, even if spread evenly.
SCALES = ((LEAST_WORDS, 4, 3), (12, 10, 6))

_ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)]) | (np.arange(256) >= 128)
_TABLE = np.uint64((1 << 20) - 1)
#: Text searched at once.
PIECE_BYTES = 1 << 20
FOUND_SCHEMA = "doc_id long, item_id long, similarity double, edits int, first_word long, item_words int"


def word_stream(texts: Texts) -> tuple[np.ndarray, Words]:
    lower = LOWER[texts.data]
    words = words_of(Texts(lower, texts.offsets), ~_ALPHANUMERIC)
    return hash_ranges(lower, words.starts, words.ends), words


def sampled_steps(walk: int, steps: int, samples: int) -> set[int]:
    return set(np.random.default_rng([walk, steps]).choice(np.arange(1, steps + 1), samples, replace=False).tolist())


def walk_keys(
    words: np.ndarray, starts: np.ndarray, limit: np.ndarray, walk: int, steps: int, samples: int, table: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Keys of one walk from each start that stays below its ``limit``.

    ``table`` has one bit for each sampled position, which tells what keys can
    still become those of an item; other starts are given up early.  Returns
    the starts left, their keys, and the keys at each sampled position.
    """
    seed, chosen = mix(np.array([walk + 1], np.uint64))[0], sampled_steps(walk, steps, samples)
    at, key, trail = starts, mix(words[starts] ^ seed), []
    for step in range(1, steps + 1):
        at = at + (mix(words[at] ^ seed) >> np.uint64(step) & np.uint64(1)).astype(np.int64)
        alive = at < limit
        if step in chosen:
            key = mix(key + words[np.minimum(at, len(words) - 1)])
            if table is not None:
                alive &= (table[key & _TABLE] >> len(trail) & 1).astype(bool)
            trail.append(key[alive])
        if not alive.all():
            starts, at, key, limit = starts[alive], at[alive], key[alive], limit[alive]
    return starts, key, trail


@dataclass
class ItemIndex:
    """Keys of all walks over a bounded set of items, ready to be looked up."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    scales: list[tuple[int, int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    #: For each number of words below ``LEAST_WORDS``: the hashes of items that long, sorted, and the items.
    short: list[tuple[int, np.ndarray, np.ndarray]]

    @staticmethod
    def build(ids: np.ndarray, column: pa.Array) -> ItemIndex:
        hashes, words = word_stream(texts_of(column))
        sizes, first, scales = np.diff(words.first), words.first, []
        owner = np.repeat(np.arange(len(sizes)), sizes)
        for i, (least, steps, samples) in enumerate(SCALES):
            most = SCALES[i + 1][0] if i + 1 < len(SCALES) else np.inf
            own = np.flatnonzero(((sizes >= least) & (sizes < most))[owner])
            for walk in range(WALKS) if len(own) else ():
                table = np.zeros(int(_TABLE) + 1, np.uint8)
                starts, keys, _ = walk_keys(hashes, own, first[owner[own] + 1], walk, steps, samples)
                # Keys at each sampled position, of walks that stay within their item to the end.
                _, _, trail = walk_keys(hashes, starts, first[owner[starts] + 1], walk, steps, samples)
                for bit, part in enumerate(trail):
                    table[part & _TABLE] |= np.uint8(1 << bit)
                order = np.argsort(keys, kind="stable")
                scales.append((walk, steps, samples, keys[order], starts[order], np.unique(hashes[starts]), table))
        short = []
        for size in range(1, LEAST_WORDS):
            items = np.flatnonzero(sizes == size)
            if len(items):
                keys = run_hashes(hashes, size)[first[items]]
                order = np.argsort(keys, kind="stable")
                short.append((size, keys[order], items[order]))
        return ItemIndex(ids, hashes, first, scales, short)


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between an item and any stretch of a region, and where the stretch ends."""
    across = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item, 1):
        below = np.empty_like(row)
        below[0] = i
        below[1:] = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(below - across) + across
    return int(row.min()), int(row.argmin())


def _alike(places: np.ndarray, words: np.ndarray, index: ItemIndex, similarity: float) -> np.ndarray:
    """Which windows hold enough of their item's words to be within reach at all.

    A window is counted word by word, all windows at once, including the words
    by which it may be shifted.
    """
    _, item, start = places.T
    size = index.first[item + 1] - index.first[item]
    slack = (size * (1 - similarity)).astype(np.int64) + 1
    owned = np.repeat(np.arange(len(index.ids)), np.diff(index.first)).astype(np.uint64)
    known = np.unique(mix(index.words ^ mix(owned)))
    table = np.zeros(int(_TABLE) + 1, bool)
    table[known & _TABLE] = True
    shared, salt = np.zeros(len(places), np.int64), mix(item.astype(np.uint64))
    for step in range(int((size + 2 * slack).max(initial=0))):
        at = start - slack + step
        inside = (at >= 0) & (at < len(words)) & (step < size + 2 * slack)
        shared += inside & table[mix(words[np.clip(at, 0, len(words) - 1)] ^ salt) & _TABLE]
    return shared >= similarity * size


def _matches(found: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``found`` and in the sorted ``keys`` that hold the same key, every pair of them."""
    low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
    many = high - low
    return np.repeat(np.arange(len(found)), many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


def _short_items(hashes: np.ndarray, words: Words, limit: np.ndarray, index: ItemIndex) -> list[tuple[int, int, float, int, int, int]]:
    """The first place in each text of every item that is too short for an edit."""
    found = []
    for size, keys, items in index.short:
        starts = np.flatnonzero(limit - np.arange(len(hashes)) >= size)
        at, key = _matches(run_hashes(hashes, size)[starts], keys)
        text = np.searchsorted(words.first, starts[at], "right") - 1
        pairs, first = np.unique(np.stack([text, items[key]]), axis=1, return_index=True)
        places = starts[at[first]] - words.first[pairs[0]]
        found += [(t, i, 1.0, 0, place, size) for t, i, place in zip(*pairs.tolist(), places.tolist(), strict=True)]
    return found


def find_items(texts: Texts, index: ItemIndex, similarity: float = SIMILARITY) -> list[tuple[int, int, float, int, int, int]]:
    """(text, item, similarity, edits, first word of the window, item's words), the best place of each pair."""
    hashes, words = word_stream(texts)
    if not len(hashes):
        return []
    limit = np.repeat(words.first[1:], np.diff(words.first))
    item_of = np.repeat(np.arange(len(index.ids)), np.diff(index.first))
    begun, hits = {}, [np.zeros(0, np.int64)]
    # A hit is its item, its text and how far from the text's begin the item would start, which may be before it.
    longest, n_texts = int(np.diff(index.first).max(initial=0)), len(texts.offsets) - 1
    for walk, steps, samples, keys, places, first_words, table in index.scales:
        if steps not in begun:
            known = np.zeros(int(_TABLE) + 1, bool)
            known[first_words & _TABLE] = True
            for other in index.scales:
                if other[1] == steps:
                    known[other[5] & _TABLE] = True
            begun[steps] = np.flatnonzero(known[hashes & _TABLE])
        starts = begun[steps]
        starts, found, _ = walk_keys(hashes, starts, limit[starts], walk, steps, samples, table)
        at, key = _matches(found, keys)
        starts, place = starts[at], places[key]
        item, text = item_of[place], np.searchsorted(words.first, starts, "right") - 1
        begins = starts - words.first[text] - (place - index.first[item]) + longest
        hits.append(np.unique((item * n_texts + text) << 32 | begins))
    best, hits = {}, np.unique(np.concatenate(hits))
    item, text = np.divmod(hits >> 32, n_texts)
    places = np.stack([text, item, (hits & 0xFFFFFFFF) - longest + words.first[text]], 1)
    for text, item, start in places[_alike(places, hashes, index, similarity)].tolist():
        wanted = index.words[index.first[item] : index.first[item + 1]]
        slack = int(len(wanted) * (1 - similarity)) + 1
        known = best.get((text, item))
        if known and (known[1] == 0 or abs(known[4] - start) <= slack):
            continue  # the same window again
        low = max(int(words.first[text]), start - slack)
        edits, end = edit_distance(wanted, hashes[low : min(int(words.first[text + 1]), start + len(wanted) + slack)])
        if known is None or edits < known[1]:
            first_word = max(0, low + end - len(wanted) - int(words.first[text]))
            best[text, item] = (1 - edits / len(wanted), edits, first_word, len(wanted), start)
    long = [(t, i, *found[:4]) for (t, i), found in best.items() if found[0] >= similarity - 1e-9]
    return long + _short_items(hashes, words, limit, index)


def contaminated(
    documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """Pairs of documents and the benchmark items found in them.

    ``similarity`` is one minus word edits per item word.  The items are
    searched for in blocks of ``at_once``, one pass over the documents each,
    so memory has a bound however large the benchmark is.  Items without words,
    NULL included, are in no document; those of fewer than ``LEAST_WORDS``
    words are found only as they are.  Repeated items are reported under each
    of their ids.  An empty benchmark or table gives no pairs.  Very long texts
    are searched whole.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-items.count() // at_once))
    found = spark.createDataFrame([], FOUND_SCHEMA)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = ItemIndex.build(own["item_id"].to_numpy(), own["text"])
        if index.scales or index.short:
            found = found.union(texts.mapInArrow(_search(index, similarity), FOUND_SCHEMA))
    return found


def _search(index: ItemIndex, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FOUND_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64(), pa.int32()]
        for batch in chunks(batches, "text", PIECE_BYTES):
            rows = find_items(texts_of(batch.column("text")), index, similarity)
            if rows:
                text, item, *rest = zip(*rows, strict=True)
                doc_ids = batch.column("doc_id").take(pa.array(text))
                columns = [doc_ids, index.ids[list(item)], *rest]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return search


def without_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents in which no item is found, with their own columns."""
    return shared.without(documents, contaminated(documents, benchmark, similarity))
