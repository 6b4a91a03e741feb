"""Near-duplicate documents: weighted MinHash over bags of word shingles.

A document is the bag of its runs of five words, repeats counted.  BagMinHash
gives it a signature whose entries agree between two documents with a
probability equal to their weighted Jaccard similarity (shared shingles over
all shingles, with counts).  Entries are banded into buckets; what shares a
bucket is compared exactly.

Buckets are not expanded into pairs.  Each bucket first compares its members
with one of them, which settles most groups of copies.  Where a bucket still
holds several classes, blocks of its members compare short sketches of their
signatures.  Only texts that look alike by those are then sent there and
compared in full.  Only links leave a task, so texts that share a passage but
are no copies cost time but no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shared
from tidemark.llm.components import connected_components
from tidemark.llm.text import Texts, chunks, hash_ranges, mix, texts_of, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares one of 24 bands of 7 entries in 99.6 % of cases.
BANDS, ROWS = 24, 7
#: Members of a bucket that one task compares with as many others.
BLOCK = 512
#: Links a member gets in one pass over a cell; cells where some member has more are passed over again.
CLOSEST = 4
#: Text handled at once, and texts: a shingle's key has 16 bits for the number of its text.
PIECE_BYTES, PIECE_TEXTS = 1 << 20, 1 << 16

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = np.uint64(48)


class Bags(NamedTuple):
    """Distinct shingles of several texts with their counts; ``first`` has each text's offset."""

    shingles: np.ndarray
    counts: np.ndarray
    first: np.ndarray


def bags_of(texts: Texts, size: int = SHINGLE_WORDS) -> Bags:
    """Shingle bags.  A text of fewer than ``size`` words is one shingle, one without words has none.

    A shingle is its text's number and 48 bits of hash, so that one sort
    counts the shingles of all texts.
    """
    words = words_of(texts)
    hashes, n = hash_ranges(texts.data, words.starts, words.ends), len(words.starts)
    per_text = np.diff(words.first)
    left = np.repeat(words.first[1:], per_text) - np.arange(n)  # words from here to the text's end
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        here = slice(0, n - k)
        joined[here] = np.where(left[here] > k, mix(joined[here] + hashes[k:] * _GOLDEN), joined[here])
    owner = np.repeat(np.arange(len(per_text)), per_text)
    begins = (left >= size) | (np.arange(n) == words.first[owner])
    keys = np.sort((joined[begins] >> (np.uint64(64) - _HASH_BITS)) | (owner[begins].astype(np.uint64) << _HASH_BITS))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[new], np.diff(np.concatenate([new, [len(keys)]]))
    numbers = np.arange(len(per_text) + 1, dtype=np.uint64)
    return Bags(keys, counts, np.searchsorted(keys, numbers << _HASH_BITS))


def pieces(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each of their text columns fits memory."""
    for column in columns:
        batches = chunks(batches, column, PIECE_BYTES)
    for batch in batches:
        for low in range(0, batch.num_rows, PIECE_TEXTS):
            yield batch.slice(low, PIECE_TEXTS)


def bag_signatures(bags: Bags, entries: int = BANDS * ROWS) -> np.ndarray:
    """Weighted MinHash signatures of bags, by Poisson processes over discretised weights.

    The weight of a shingle is cut into the ranges 0-1, 1-2, 2-4, 4-8, ...
    Each range has a Poisson process of its own, as dense as it is wide; a
    point has a time, an entry of the signature and a weight, and counts for a
    bag whose count exceeds that weight.  An entry is the earliest point.
    Points are made in the order of time, and late ones never: about
    ``entries * log(entries)`` of them decide a signature, however long the
    text.  Texts with an entry still open are done again with more time.
    """
    n_texts = len(bags.first) - 1
    out = np.zeros((n_texts, entries), np.uint64)
    owner = np.repeat(np.arange(n_texts), np.diff(bags.first))
    weight = np.bincount(owner, bags.counts, n_texts)
    identity = mix(bags.shingles & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)))
    ranges = 1 + np.ceil(np.log2(bags.counts)).astype(np.int64)  # how many the count reaches into
    unit = np.repeat(np.arange(len(owner)), ranges)
    level = np.arange(len(unit)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    state = mix(identity[unit] + level.astype(np.uint64) * _GOLDEN)
    text, count = owner[unit], bags.counts[unit]
    until, open_texts = (np.log(entries) + 4) / np.maximum(weight, 1), weight > 0
    while open_texts.any():
        best = np.full(n_texts * entries, np.inf)
        own = np.flatnonzero(open_texts[text])
        s, time, points = state[own], np.zeros(len(own)), []
        while len(own):
            s = mix(s + _GOLDEN)
            time = time - np.log(((s >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (entries * width[own])
            early = time < until[text[own]]
            own, s, time = own[early], s[early], time[early]
            detail = mix(s ^ _GOLDEN)
            at = low[own] + width[own] * ((detail >> np.uint64(32)).astype(np.float64) * 2.0**-32)
            counts_for = at < count[own]
            entry = text[own] * entries + ((detail & np.uint64(0xFFFFFFFF)) % np.uint64(entries)).astype(np.int64)
            points.append((entry[counts_for], time[counts_for], s[counts_for]))
        entry, time, s = (np.concatenate(p) for p in zip(*points, strict=True))
        np.minimum.at(best, entry, time)
        first = time == best[entry]
        out.reshape(-1)[entry[first]] = s[first]
        open_texts &= np.isinf(best.reshape(n_texts, entries)).any(1)
        until = until * 2
    return out


def bands_of(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One bucket key per band."""
    parts = signatures.reshape(len(signatures), -1, rows)
    key = np.arange(parts.shape[1], dtype=np.uint64) * _GOLDEN + np.zeros((len(parts), 1), np.uint64)
    for k in range(rows):
        key = mix(key + parts[:, :, k])
    return key


def similarities(left: Texts, right: Texts) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of texts at the same place."""
    a, b = bags_of(left), bags_of(right)
    _, in_a, in_b = np.intersect1d(a.shingles, b.shingles, assume_unique=True, return_indices=True)
    n = len(left.offsets) - 1
    text = (a.shingles[in_a] >> _HASH_BITS).astype(np.int64)
    both = np.bincount(text, np.minimum(a.counts[in_a], b.counts[in_b]), n)
    total = sum(np.bincount(np.repeat(np.arange(n), np.diff(x.first)), x.counts, n) for x in (a, b))
    return np.where(total > 0, both / np.maximum(total - both, 1), 1.0)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = texts_of(batch.column("text"))
        signatures = bag_signatures(bags := bags_of(texts))
        keys, filled = bands_of(signatures).view(np.int64), np.diff(bags.first) > 0
        sizes = np.where(filled, keys.shape[1], 0)  # texts without words have no buckets
        bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), keys[filled].reshape(-1))
        same = [hashlib.blake2b(texts.slice(i), digest_size=16).digest() for i in range(batch.num_rows)]
        sketches = [row.tobytes() for row in signatures.astype(np.uint8)]
        columns = [batch.column("id"), pa.array(same, pa.binary()), pa.array(sketches, pa.binary()), bands]
        yield pa.RecordBatch.from_arrays(columns, ["id", "same", "sketch", "bands"])


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "left", "right"):
            alike = similarities(texts_of(batch.column("left")), texts_of(batch.column("right")))
            alike = pa.array(alike >= similarity - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), alike], ["a", "b", "alike"])

    return compare


def least_agreement(similarity: float, entries: int = BANDS * ROWS) -> float:
    """Equal entries that texts of this similarity have but for one pair in 30,000."""
    return entries * similarity - 4 * (entries * similarity * (1 - similarity)) ** 0.5


def _bags_in_turn(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle number and count for the bags of a table's ``text``, made a few megabytes at a time."""
    parts, row = [], 0
    for batch in pieces(texts.to_batches(), "text"):
        bags = bags_of(texts_of(batch.column("text")))
        owner = row + np.repeat(np.arange(batch.num_rows), np.diff(bags.first))
        parts.append((owner, bags.shingles & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), bags.counts))
        row += batch.num_rows
    owner, shingles, counts = (np.concatenate(part) for part in zip(*parts, strict=True))
    return owner, np.unique(shingles, return_inverse=True)[1], counts


def _look_alikes(cell: pa.Table, similarity: float) -> dict[int, np.ndarray]:
    """For rows of a cell, those of other classes that their sketches resemble.

    A pair that shares several buckets is listed in the first of them alone.
    """
    least = least_agreement(similarity)
    kind, block = (cell.column(name).to_numpy() for name in ("class", "block"))
    sketches = texts_of(cell.column("sketch")).data.reshape(len(kind), -1)
    bands = cell.column("bands").combine_chunks().flatten().to_numpy().reshape(len(kind), -1)
    bucket, low, high = (cell.column(name)[0].as_py() for name in ("bucket", "low", "high"))
    right = np.flatnonzero(block == high)
    others, near = sketches[right], {}
    for i in np.flatnonzero(block == low):
        agree = np.count_nonzero(others == sketches[i], axis=1)
        alike = right[(agree >= least) & (kind[right] != kind[i])]
        alike = alike[bands[i][np.argmax(bands[alike] == bands[i], axis=1)] == bucket]
        if len(alike):
            near[i] = alike
    return near


def _with_look_alikes(similarity: float):
    """The members of a cell whose texts must be compared."""

    def select(cell: pa.Table) -> pa.Table:
        near = _look_alikes(cell, similarity)
        rows = np.unique(np.concatenate([list(near), *near.values()])) if near else np.zeros(0, np.int64)
        return cell.take(pa.array(rows.astype(np.int64)))

    return select


def _links_in_cell(similarity: float):
    """Links between classes in a cell: for each member at most ``CLOSEST``, to those most like it.

    ``more`` tells that a member has further ones.
    """

    def links(cell: pa.Table) -> pa.Table:
        near = _look_alikes(cell, similarity)
        node, found, more = cell.column("node").to_numpy(), [np.zeros((2, 0), np.int64)], [np.zeros(0, bool)]
        owner, shingle, count = _bags_in_turn(cell.select(["text"]))
        first = np.searchsorted(owner, np.arange(len(node) + 1))
        total, own = np.bincount(owner, count, len(node)), np.zeros(shingle.max(initial=0) + 1, np.int64)
        for i, alike in near.items():
            mine = slice(first[i], first[i + 1])
            own[shingle[mine]] = count[mine]
            both = np.bincount(owner, np.minimum(own[shingle], count), len(node))[alike]
            own[shingle[mine]] = 0
            degree = both / (total[i] + total[alike] - both)
            best = np.argsort(-degree, kind="stable")
            best = best[degree[best] >= similarity - 1e-9]
            linked = node[alike[best[:CLOSEST]]]
            found.append(np.stack([np.full(len(linked), node[i]), linked]))
            more.append(np.full(len(linked), len(best) > CLOSEST))
        a, b = np.concatenate(found, axis=1)
        place = {name: pa.array(np.full(len(a), cell.column(name)[0].as_py())) for name in ("bucket", "low", "high")}
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), **place, "more": np.concatenate(more)})

    return links


CELL = ["bucket", "low", "high"]
CELL_SCHEMA = "bucket long, low long, high long, block long, node long, class long, sketch binary, bands array<long>"


def _cells(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of buckets with several classes, once for each pair of blocks they take part in."""
    mixed = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("class").alias("one"), F.max("class").alias("two"))
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = members.join(mixed.where("one < two").select("bucket", blocks.alias("blocks")), "bucket").select(
        "*", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    return placed.join(sketches, "node").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "class", "sketch", "bands"
    )


def _links(members: DataFrame, sketches: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of similar nodes that connect all classes, from ``members`` (``bucket, node, leads``).

    Sketches alone tell which texts a cell has to compare, so only those are sent to it.
    """
    leaders = members.where("leads").select("bucket", F.col("node").alias("leader"))
    others = members.where("not leads").select("bucket", "node")
    led = others.join(leaders, "bucket").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    texts = led.distinct().join(bodies.select(F.col("node").alias("a"), F.col("text").alias("left")), "a").join(
        bodies.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"
    )
    results = texts.select("a", "b", "left", "right").mapInArrow(_compare(similarity), "a long, b long, alike boolean")
    links, unsettled = shared.stored(results.where("alike").select("a", "b"), "links"), None
    while unsettled is None or not unsettled.isEmpty():
        roots = connected_components(links)
        classed = others.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("class"))
        cells = _cells(classed, sketches)
        if unsettled is not None:
            cells = cells.join(unsettled, CELL, "left_semi")
        alike = shared.stored(cells.groupBy(*CELL).applyInArrow(_with_look_alikes(similarity), CELL_SCHEMA), "look-alikes")
        compared = alike.join(bodies, "node").select(*alike.columns, "text").groupBy(*CELL)
        schema = "a long, b long, bucket long, low long, high long, more boolean"
        found = shared.stored(compared.applyInArrow(_links_in_cell(similarity), schema), "links")
        links = links.union(found.select("a", "b").distinct())
        unsettled = found.where("more").select(*CELL).distinct()
    return links


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its class: those connected by links of at least ``similarity``.

    Returns ``doc_id``, ``class_id`` (the class's smallest id), ``copies``
    (documents with exactly this text) and ``links`` (comparisons that found a
    different text similar to this one; none are made within a known class).
    Exact copies share their text's class without being compared.  Texts without words, NULL included, are copies of each other
    only where they are identical (NULL equals empty).  Ids must be unique and
    not NULL; rows that repeat an id are taken as one document's.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    signed = shared.stored(texts.mapInArrow(_sign, "id long, same binary, sketch binary, bands array<long>"), "signatures")
    first = [F.min_by(name, "id").alias(name) for name in ("sketch", "bands")]
    nodes = shared.stored(signed.groupBy("same").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), *first), "texts")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    # Two orders, so that a text between two others leads in some buckets.
    banded = banded.withColumn("order", F.xxhash64("node", F.pmod("bucket", F.lit(2))))
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("order").alias("least")).where("size > 1")
    members = banded.join(buckets, "bucket").select("bucket", "node", (F.col("order") == F.col("least")).alias("leads"))
    members = shared.stored(members, "buckets")
    wanted = shared.distinct_ids(members.select("node"), "wanted")
    bodies = shared.stored(
        texts.select(F.col("id").alias("node"), "text").join(wanted, "node", "left_semi").dropDuplicates(["node"]), "bodies"
    )
    links = _links(members, nodes.select("node", "sketch", "bands"), bodies, similarity)
    roots = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classes = nodes.select("same", "node", "copies").join(roots, "node", "left").join(degree, "node", "left")
    return signed.select("id", "same").join(classes, "same").select(
        F.col("id").alias("doc_id"),
        F.coalesce("root", "node").alias("class_id"),
        "copies",
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, with its own columns."""
    return shared.without(documents, near_duplicates(documents, similarity).where("doc_id <> class_id"))
