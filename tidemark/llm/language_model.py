"""Language-model scores of documents: byte contexts (PPM) beside word counts.

The byte model predicts each byte from the longest context it knows and
escapes to shorter ones (prediction by partial matching, method D).  A byte
that the longer context has seen is excluded from the shorter one's
distribution, since it would have been coded there.

All grams of the training documents count.  The contexts seen most often travel
with the tasks, in a trie of bounded size, each with every byte that followed
it.  The end of a context is seen at least as often as the context, so the trie
scores whatever follows one of its longest contexts exactly.  Other grams are
scored where the counts of their rare contexts lie: both are dealt out by the
shortest end of the context that the trie lacks.

A byte's code length depends only on the ``ORDER`` bytes before it, so each
distinct gram of a batch is scored once.

Word counts give a plain unigram score to compare with.  Frequent words' counts
travel with the tasks, in a table of bounded size; all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import shared
from tidemark.llm.text import LOWER, Texts, Words, chunks, hash_ranges, mix, texts_of, words_of

#: Bytes of context.
ORDER = 5
#: Grams of all lengths in the trie at most, and words whose counts travel with the tasks.
MOST_GRAMS = 2_000_000
MOST_WORDS = 1_000_000
#: Grams with rare contexts that one task holds, about.
RARE_AT_ONCE = 250_000
CHUNK_BYTES = 4 << 20
#: Distinct keys that a task puts together before it hands them on.
HELD_KEYS = 3_000_000
#: What each distinct byte after a context gives of its count to leaving that context.
DISCOUNT = 0.5
BLANK, END = 32, 10
END_WORD = mix(np.array([END], np.uint64)).view(np.int64)[0]

COUNT_SCHEMA = "key long, n long"
PARTIAL_SCHEMA = (
    "row long, doc_id long, n_tokens long, known long, log_counts double, score double, rare array<struct<word:long,n:long>>, "
    "rare_grams array<struct<gram:long,times:long>>"
)
DEALT_SCHEMA = "place long, key long, n long"
NATS_SCHEMA = "gram long, nats double"


def lower_words(texts: Texts) -> tuple[Texts, Words]:
    lower = Texts(LOWER[texts.data], texts.offsets)
    return lower, words_of(lower)


def word_hashes(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and of an end after each text, and the text each belongs to."""
    n = len(texts.offsets) - 1
    hashes = np.concatenate([hash_ranges(texts.data, words.starts, words.ends).view(np.int64), np.full(n, END_WORD)])
    return hashes, np.concatenate([np.repeat(np.arange(n), np.diff(words.first)), np.arange(n)])


def grams(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER + 1`` bytes at each coded byte, as numbers, and each byte's text.

    A text is coded as its words, each with a blank after it, and an end byte,
    so the model codes exactly the words.  Before a text lie end bytes only.
    """
    n = len(texts.offsets) - 1
    closing = words.first[1:]  # after the last word of each text come ``ORDER`` end bytes
    starts = np.insert(words.starts, closing, 0)
    lengths = np.insert(words.ends - words.starts + 1, closing, ORDER)
    ends_text = np.insert(np.zeros(len(words.starts), bool), closing, True)
    owner = np.insert(np.repeat(np.arange(n), np.diff(words.first)), closing, np.arange(n))
    at = np.concatenate([[0], np.cumsum(lengths)])
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)
    data = np.append(texts.data, np.uint8(BLANK))
    stream = data[np.minimum(source, len(data) - 1)]
    stream[at[1:] - 1] = BLANK
    coded = ~np.repeat(ends_text, lengths)
    stream[~coded] = END
    coded[at[:-1][ends_text]] = True  # only the first end byte is coded
    stream = np.concatenate([np.full(ORDER, END, np.uint8), stream])
    key = np.zeros(int(at[-1]), np.uint64)
    for back in range(ORDER + 1):
        key |= stream[ORDER - back : len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    return key[coded], np.repeat(owner, lengths)[coded]


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, minlength=len(distinct))


def tallies(pieces: Iterator[np.ndarray], held: int = HELD_KEYS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts, put together over pieces until ``held`` keys are there."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in pieces:
        distinct, n = tally(piece.view(np.int64))
        codes, keys = pd.factorize(np.concatenate([keys, distinct]))
        counts = np.bincount(codes, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        if len(keys) > held:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    yield keys, counts


def counted(documents: DataFrame, keys_of: Callable[[Texts, Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``key`` and ``n``: how often each key occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (texts_of(batch.column("text")) for batch in chunks(batches, "text", CHUNK_BYTES))
        for keys, n in tallies(keys_of(*lower_words(own))[0] for own in texts):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return documents.select("text").mapInArrow(count, COUNT_SCHEMA).groupBy("key").agg(F.sum("n").alias("n"))


def count_that_keeps(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` keys reach."""
    # Large counts that differ by few percent share a row, so the table stays small.
    alike = counts.groupBy(F.floor(16 * F.log2("n")))
    levels = alike.agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("keys")).orderBy(F.desc("n"))
    kept, least = 0, (1 << 63) - 1
    for row in levels.collect():
        if (kept := kept + row["keys"]) > most:
            break
        least = row.n
    return least


class Contexts(NamedTuple):
    """All contexts of one length, sorted.

    ``direct`` is the log of the denominator of a byte coded here first,
    ``enter`` the log-probability of leaving every context from here down,
    ``below`` what a byte costs besides its count if found one context down.
    """

    keys: np.ndarray
    direct: np.ndarray
    enter: np.ndarray
    below: np.ndarray


class Trie(NamedTuple):
    """Per gram length: sorted grams with log counts, and the contexts they follow."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[Contexts]
    unseen: float


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _low(keys: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of grams."""
    return keys & np.uint64((1 << 8 * size) - 1)


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
    """Turn gram counts (keys and counts for lengths 1, 2, ...) into log-probabilities.

    With ``n`` bytes seen after a context, ``q`` of them distinct, a byte seen
    ``c`` times has probability ``(c - 1/2) / n`` and leaving has ``q / 2n``.
    After a longer context was left, its bytes are excluded from both.
    """
    grams, contexts, totals = [], [], []
    for size, (keys, counts) in enumerate(levels, 1):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        own, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        n, q = np.bincount(at, counts, len(own)), np.bincount(at, minlength=len(own)).astype(np.float64)
        with np.errstate(divide="ignore"):
            if size == 1:
                left = below = np.zeros(len(own))
            else:
                # What is still open one context down, after exclusion.
                down, _ = _find(contexts[-1].keys, _low(own, size - 2))
                shorter, _ = _find(grams[-1][0], _low(keys, size - 1))
                rest = totals[-1][0][down] - np.bincount(at, np.exp(grams[-1][1][shorter]) + DISCOUNT, len(own))
                kinds = totals[-1][1][down] - q
                open_count = np.maximum(np.round(rest), 1)
                leave = np.where(kinds > 0, np.log(DISCOUNT * np.maximum(kinds, 1) / open_count), 0.0)
                left = leave + totals[-1][2][down]
                below = -left - np.log(open_count)
        contexts.append(Contexts(own, np.log(n), np.log(DISCOUNT * q / n) + left, below))
        grams.append((keys, np.log(counts - DISCOUNT)))
        totals.append((n, q, left))
    known = len(levels[0][0])
    return Trie(grams, contexts, float(-np.log(max(1, 256 - known))))


def log_probabilities(trie: Trie, keys: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last byte of each gram after the bytes before it."""
    out, entered = np.zeros(len(keys)), np.zeros(len(keys), bool)
    after, todo = np.zeros(len(keys)), np.arange(len(keys))  # cost if found one context down
    for size in range(len(trie.grams), 0, -1):
        context, (known, logs) = trie.contexts[size - 1], trie.grams[size - 1]
        own = keys[todo]
        place, exists = _find(context.keys, _low(own >> np.uint64(8), size - 1))
        at, seen = _find(known, _low(own, size))
        first = exists & ~entered[todo]
        direct, later = seen & first, seen & ~first
        out[todo[direct]] = logs[at[direct]] - context.direct[place[direct]]
        out[todo[later]] += logs[at[later]] + after[todo[later]]
        entering = first & ~seen
        out[todo[entering]] = context.enter[place[entering]]
        entered[todo[first]] = True
        after[todo[exists]] = context.below[place[exists]]
        todo = todo[~seen]
    out[todo] += trie.unseen
    return out


def fit_trie(counts: DataFrame, most: int) -> tuple[Trie, bool]:
    """The contexts seen most often, with all grams that begin with them, at most ``most`` in all.

    ``counts`` has all grams of full length.  Also tells whether the trie lacks any.
    """
    sizes = [
        counts.groupBy(F.lit(size).alias("size"), F.col("key").bitwiseAND((1 << 8 * size) - 1).alias("key")).agg(F.sum("n").alias("n"))
        for size in range(1, ORDER + 2)
    ]
    context = Window.partitionBy("size", F.shiftright("key", 8))
    every = shared.stored(reduce(DataFrame.union, sizes).withColumn("total", F.sum("n").over(context)), "contexts")
    least = count_that_keeps(every.select(F.col("total").alias("n")), most)
    own = every.where(F.col("total") >= least).select("size", "key", "n").toArrow()
    size, keys, n = own["size"].to_numpy(), own["key"].to_numpy().view(np.uint64), own["n"].to_numpy()
    lacks = not every.where(F.col("total") < least).isEmpty()
    return build_trie([(keys[size == i], n[size == i]) for i in range(1, ORDER + 2)]), lacks


def rare_sizes(trie: Trie, keys: np.ndarray) -> np.ndarray:
    """Length of the shortest end of each gram's context that the trie lacks, ``ORDER + 1`` if none."""
    sizes = np.full(len(keys), ORDER + 1)
    for size in range(ORDER, -1, -1):
        _, known = _find(trie.contexts[size].keys, _low(keys >> np.uint64(8), size))
        sizes[~known] = size
    return sizes


def places(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for the last ``sizes`` bytes of each gram's context."""
    bits = np.uint64(8) * sizes.astype(np.uint64)
    return (keys >> np.uint64(8)) & ((np.uint64(1) << bits) - np.uint64(1)) | np.uint64(1) << bits


def rare_trie(trie: Trie, keys: np.ndarray, counts: np.ndarray) -> Trie:
    """The rare contexts of these grams, and of ``trie`` the contexts they end in."""
    sizes, levels = rare_sizes(trie, keys), []
    for size, (known, logs) in enumerate(trie.grams, 1):
        ends = np.unique(_low(keys >> np.uint64(8), size - 1)) << np.uint64(8)
        low, high = np.searchsorted(known, ends), np.searchsorted(known, ends | np.uint64(255), "right")
        many = high - low
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        rare = sizes < size
        short, codes = np.unique(_low(keys[rare], size), return_inverse=True)
        n = np.bincount(codes, counts[rare], len(short))
        levels.append((np.concatenate([known[at], short]), np.concatenate([np.rint(np.exp(logs[at]) + DISCOUNT), n])))
    return build_trie(levels)


def score_rare(wanted: DataFrame, counts: DataFrame, trie: Trie) -> DataFrame:
    """``gram`` and ``nats``: log-probabilities of distinct grams whose contexts the trie lacks."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            sizes = rare_sizes(trie, keys)
            rare = np.flatnonzero(sizes <= ORDER)
            place = places(keys[rare], sizes[rare]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), *(c.take(pa.array(rare)) for c in batch.columns)], ["place", "key", "n"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = [], None
        for batch in batches:
            place, keys, n = (c.to_numpy() for c in batch.columns)
            learned, keys = n > 0, keys.view(np.uint64)
            if learned.any():
                held.append((place[learned], keys[learned], n[learned]))
            if learned.all():
                continue
            if own is None and held:  # counts come first, so all are there
                there, *grams_there = map(np.concatenate, zip(*held, strict=True))
                there, own = np.unique(there), rare_trie(trie, *grams_there)
            place, keys = place[~learned], keys[~learned]
            nats = log_probabilities(trie, keys)  # right where training documents lack the context too
            if own is not None:
                _, rare = _find(there, place)
                nats[rare] = log_probabilities(own, keys[rare])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nats)], ["gram", "nats"])

    dealt = shared.stored(
        counts.select("key", "n").union(wanted.select("gram", F.lit(0).cast("long"))).mapInArrow(deal, DEALT_SCHEMA), "rare-grams"
    )
    tasks = 1 + dealt.count() // RARE_AT_ONCE
    return dealt.repartition(tasks, "place").sortWithinPartitions(F.desc("n")).mapInArrow(score, NATS_SCHEMA)


def score_documents(documents: DataFrame, training: Column, most_grams: int = MOST_GRAMS) -> DataFrame:
    """Scores of every document under models of those that ``training`` selects.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that training documents have), ``train_tokens``, ``base_score`` (unigram,
    counts raised by one half) and ``score`` (byte model), both as the log10
    probability of the text.  Texts are compared in lower case (A to Z).
    NULL and empty texts are an end alone, very long ones are scored whole.  Without training documents every
    byte and token counts as unseen.  ``most_grams`` bounds what travels with
    the tasks and changes no score.
    """
    learned = documents.where(training)
    gram_counts = shared.stored(counted(learned, grams), "grams")
    trie, lacks = fit_trie(gram_counts, most_grams)
    counts = shared.stored(counted(learned, word_hashes), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = count_that_keeps(counts, MOST_WORDS)
    often = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(often["key"].to_numpy())
    frequent, frequent_n = often["key"].to_numpy()[order], often["n"].to_numpy()[order]
    names = [c.split()[0] for c in PARTIAL_SCHEMA.split(", ")]

    def per_text(owner: np.ndarray, codes: np.ndarray, own: np.ndarray, n: int, fields: list[str]) -> pa.ListArray:
        """The distinct keys of each text and how often it has them."""
        pairs, times = np.unique(np.stack([owner, codes]), axis=1, return_counts=True)
        keys = pa.StructArray.from_arrays([pa.array(own[pairs[1]].view(np.int64)), pa.array(times)], fields)
        return pa.ListArray.from_arrays(np.searchsorted(pairs[0], np.arange(n + 1)).astype(np.int32), keys)

    def score_grams(texts: Texts, words: Words, n: int) -> tuple[np.ndarray, pa.ListArray]:
        """Log-probability of each text's grams as far as the trie has their contexts, and the others."""
        keys, owner = grams(texts, words)
        codes, own = pd.factorize(keys)
        here = _find(trie.contexts[ORDER].keys, own >> np.uint64(8))[1] if lacks else np.ones(len(own), bool)
        nats = np.bincount(owner, np.where(here, log_probabilities(trie, own), 0.0)[codes], n)
        rare = np.flatnonzero(~here[codes])
        return nats, per_text(owner[rare], codes[rare], own, n, ["gram", "times"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            n, (texts, words) = batch.num_rows, lower_words(texts_of(batch.column("text")))
            nats, grams_left = score_grams(texts, words, n)
            hashes, owner = word_hashes(texts, words)
            codes, own = pd.factorize(hashes)
            at, known = _find(frequent, own)
            logs = np.where(known, np.log10(frequent_n[at] + 0.5), 0.0) if len(frequent) else np.zeros(len(own))
            rare = np.flatnonzero(~known[codes])
            columns = [
                batch.column("row"),
                batch.column("doc_id"),
                np.bincount(owner, minlength=n),
                np.bincount(owner, known[codes], n).astype(np.int64),
                np.bincount(owner, logs[codes], n),
                nats / np.log(10),
                per_text(owner[rare], codes[rare], own, n, ["word", "n"]),
                grams_left,
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    partial = shared.stored(texts.mapInArrow(score, PARTIAL_SCHEMA), "scores")
    left = partial.select("row", F.inline("rare")).join(
        counts.where(F.col("n") < least).select(F.col("key").alias("word"), F.col("n").alias("c")), "word", "left"
    )
    seen = F.coalesce("c", F.lit(0))
    left = left.groupBy("row").agg(
        F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("more_known"), F.sum(F.col("n") * F.log10(seen + 0.5)).alias("more")
    )
    if lacks:
        rows = partial.select("row", F.inline("rare_grams"))
        rare_nats = score_rare(rows.select("gram").distinct(), gram_counts, trie)
        nats = rows.join(rare_nats, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("nats")).alias("nats"))
        partial = partial.join(nats, "row", "left").withColumn("score", F.col("score") + F.coalesce("nats", F.lit(0.0)) / math.log(10))
    scale = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return partial.join(left, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )
