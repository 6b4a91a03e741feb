"""Document quality from its lines: a conditional random field judges each line
with its neighbours, and the longer lines weigh more.

Junk comes in stretches: markup, symbol noise, shouting and repeated words
fill lines next to each other.  Each line is described by coarse shares (of
symbols, capitals, digits, repeated words) and by those of the lines beside
it.  The field gives the probability that a line is good; their mean weighted
by length, passed through a logistic curve, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import crf, labels as labelled
from tidemark.llm.text import IS_SPACE, Texts, chunks, hash_ranges, texts_of, words_of

#: Labelled documents that the model learns from at most.
TRAINING_DOCUMENTS = 6_000
#: Documents from this score on count as good.
GOOD_SCORE = 0.5
SHARES = np.array([0.0, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5])
BUCKETS = len(SHARES) + 2  # one more for "there is no such line"
NO_LINE = BUCKETS - 1
LENGTHS = 16

_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), range(97, 123)) | (np.arange(256) >= 128)
_DIGIT = np.isin(np.arange(256), range(48, 58))
_PLAIN = _UPPER | _LOWER | _DIGIT | IS_SPACE | np.isin(np.arange(256), list(b".,'-"))

SCORE_SCHEMA = "doc_id long, score double"


@dataclass
class QualityModel:
    lines: crf.Crf
    intercept: float
    slope: float


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start of every line and the end, and for each text the offset of its first line."""
    breaks = np.flatnonzero(texts.data == 10) + 1
    owner = np.searchsorted(texts.offsets, breaks - 1, side="right") - 1
    inside = breaks < texts.offsets[owner + 1]  # a closing line feed opens no further line
    n = len(texts.offsets) - 1
    first = np.concatenate([[0], np.cumsum(1 + np.bincount(owner[inside], minlength=n))])
    starts = np.zeros(first[-1], np.int64)
    later = np.ones(first[-1], bool)
    later[first[:-1]] = False
    starts[first[:-1]], starts[later] = texts.offsets[:-1], breaks[inside]
    return np.concatenate([starts, texts.offsets[-1:]]), first


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature codes of every line, the lines' lengths and each text's first line."""
    bounds, first = lines_of(texts)
    length = np.diff(bounds)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum(kind[texts.data], out=total[1:])
        return np.diff(total[bounds])

    words = words_of(texts)
    hashes = hash_ranges(texts.data, words.starts, words.ends)
    again = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(hashes[1:] == hashes[:-1], out=again[2:]) if len(hashes) > 1 else None
    at = np.searchsorted(words.starts, bounds)
    n_words, upper = np.diff(at), count(_UPPER)

    def bucket(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.searchsorted(SHARES, part / np.maximum(whole, 1))

    own = [
        bucket(count(~_PLAIN), length),
        bucket(upper, upper + count(_LOWER)),
        bucket(np.diff(again[at]), n_words),
    ]
    columns = [
        *own,
        bucket(count(_DIGIT), length),
        np.minimum(np.log2(length + 1).astype(np.int64), LENGTHS - 1),
        np.minimum(length // np.maximum(n_words, 1), LENGTHS - 1),
    ]
    begins, ends = first[:-1], first[1:] - 1
    for codes in own:
        before, after = np.roll(codes, 1), np.roll(codes, -1)
        before[begins], after[ends] = NO_LINE, NO_LINE
        columns += [before, after]
    return np.stack(columns, 1), length, first


FEATURE_SIZES = [BUCKETS] * 4 + [LENGTHS] * 2 + [BUCKETS] * 6


def _evidence(model: crf.Crf, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-odds of the length-weighted share of good lines."""
    good = crf.marginals(model, features, first)[:, 1]
    weight = length + 1.0
    share = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Learn from a sample of labelled documents; None where there are none.

    Every line takes its document's label: lines that good and bad documents
    share end up undecided.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            features, length, first = line_features(texts_of(batch.column("text")))
            per_text = [
                (features[a:b].astype(np.uint8).tobytes(), length[a:b].tobytes())
                for a, b in zip(first[:-1], first[1:], strict=True)
            ]
            columns = [pa.array(c, pa.binary()) for c in zip(*per_text, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("label")], ["features", "length", "label"])

    sample = labelled.labelled_sample(documents, labels, label, most)
    rows = sample.mapInArrow(describe, "features binary, length binary, label int").collect()
    if not rows:
        return None
    features = np.concatenate([np.frombuffer(r.features, np.uint8).reshape(-1, len(FEATURE_SIZES)) for r in rows]).astype(np.int64)
    length = np.concatenate([np.frombuffer(r.length, np.int64) for r in rows])
    first = np.concatenate([[0], np.cumsum([len(r.length) // 8 for r in rows])])
    truth = np.array([r.label for r in rows])
    model = crf.fit(features, np.repeat(truth, np.diff(first)), first, FEATURE_SIZES, 2)
    return QualityModel(model, *labelled.logistic(_evidence(model, features, length, first), truth))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    NULL and empty texts count as one empty line, very long ones are read with
    all their lines.  Without a model every document scores 0.5.
    """
    if model is None:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            evidence = _evidence(model.lines, *line_features(texts_of(batch.column("text"))))
            scores = 1 / (1 + np.exp(-(model.intercept + model.slope * evidence)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORE_SCHEMA)
