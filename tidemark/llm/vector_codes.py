"""Short codes for vectors: one byte per part, from codebooks learned on all vectors.

Components become integers, so every distance is exact and every run gives the
same codes.  A vector is cut into equal parts, and each part position has a
codebook whose entries move to the mean of the parts they stand for.

No distance is computed vector by vector.  Vectors are kept as dictionary
codes: each dimension lists the distinct integers that occur in it, and a
component is a place in that list.  For a codebook, the squared difference of
every listed integer to every entry is tabulated once; the distances of a part
are then sums of table rows picked by its codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shared

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Integers per unit of a component.
SCALE = 1024
#: Integers beyond this could overflow the sum of squared differences.
LARGEST = 1 << 26
BLOCK_VECTORS = 4096

BLOCK_SCHEMA = "ids array<long>, labels array<int>, sizes array<int>, integers array<long>, places binary"


class Block(NamedTuple):
    """Some vectors as dictionary codes: ``integers[d][places[d]]`` are the components of dimension ``d``."""

    ids: np.ndarray
    labels: pa.Array
    integers: list[np.ndarray]
    places: np.ndarray


def as_integers(column: pa.Array) -> np.ndarray:
    """The components of equally long vectors as integers, rounded down."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    integers = np.floor(flat * SCALE)
    if len(set(np.diff(column.offsets.to_numpy()))) > 1 or (np.abs(integers) > LARGEST).any():
        raise ValueError(f"vectors must be equally long, with components up to {LARGEST // SCALE}")
    return integers.astype(np.int64).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low in range(0, whole.num_rows, BLOCK_VECTORS):
            batch = whole.slice(low, BLOCK_VECTORS)
            listed, places = zip(*(np.unique(d, return_inverse=True) for d in as_integers(batch.column("vector")).T), strict=True)
            row = {
                "ids": batch.column("id").to_pylist(),
                "labels": batch.column("label").to_pylist(),
                "sizes": [len(d) for d in listed],
                "integers": np.concatenate(listed).tolist(),
                "places": np.stack(places).astype("<u2").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)


_BLOCK_ARROW = pa.schema(
    [
        ("ids", pa.list_(pa.int64())),
        ("labels", pa.list_(pa.int32())),
        ("sizes", pa.list_(pa.int32())),
        ("integers", pa.list_(pa.int64())),
        ("places", pa.binary()),
    ]
)


def blocks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels, sizes, integers = (batch.column(name)[i].values for name in ("ids", "labels", "sizes", "integers"))
            ends = np.cumsum(sizes.to_numpy())
            places = np.frombuffer(batch.column("places")[i].as_py(), "<u2").reshape(len(ends), -1)
            yield Block(ids.to_numpy(), labels, np.split(integers.to_numpy(), ends[:-1]), places)


def nearest(block: Block, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part of each vector, and the squared distances.

    ``codebooks`` has the axes part, entry, position.  Of equally near entries
    the first counts.
    """
    parts, entries, width = codebooks.shape
    n = len(block.ids)
    index, distance = np.empty((parts, n), np.int64), np.empty((parts, n), np.int64)
    for part in range(parts):
        total = np.zeros((n, entries), np.int64)
        for position in range(width):
            dimension = part * width + position
            squares = (block.integers[dimension][:, None] - codebooks[part, :, position]) ** 2
            total += squares[block.places[dimension]]
        index[part] = total.argmin(1)
        distance[part] = total[np.arange(n), index[part]]
    return index, distance


def _sums(codebooks: np.ndarray):
    """How many parts each entry stands for, and their sums, one row per number and task."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for block in blocks_in(batches):
            for part, own in enumerate(nearest(block, codebooks)[0]):
                totals[part, :, width] += np.bincount(own, minlength=entries)
                for position in range(width):
                    dimension = part * width + position
                    components = block.integers[dimension][block.places[dimension]]
                    totals[part, :, position] += np.bincount(own, components, entries).astype(np.int64)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.reshape(-1)[cells])], ["cell", "total"])

    return sums


def moved(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """The codebooks after one round: each entry at the rounded-down mean of its parts, unused ones unchanged."""
    parts, entries, width = codebooks.shape
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    # As many rows as the codebooks have numbers, whatever the number of vectors.
    sums = blocks.mapInArrow(_sums(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def _code(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_in(batches):
            index, distance = nearest(block, codebooks)
            codes = [bytes(own).hex() for own in index.T.astype(np.uint8)]
            columns = [pa.array(block.ids), block.labels, pa.array(codes, pa.string()), pa.array(distance.sum(0))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return code


def usable(embeddings: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(column).isNotNull() & finite)


def compress_vectors(
    embeddings: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``vec_id, label, code, error``) and the codebooks they refer to.

    A code has two hexadecimal digits per part; ``error`` is the squared
    distance between the vector and what its code stands for.  Codebooks have
    the axes part, entry, position and start from the vectors with the
    smallest ids.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Rows that repeat an id are coded each; labels may be NULL.  Fewer vectors
    than ``entries`` give smaller codebooks, an empty table gives empty ones.
    Vectors of unequal length, or of a length that ``parts`` does not divide,
    raise a ``ValueError``.
    """
    spark = embeddings.sparkSession
    vectors = usable(embeddings, vector_column).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"), F.col(vector_column).alias("vector")
    )
    first = vectors.orderBy("id", "vector").select("vector").limit(entries).toArrow()["vector"]
    if not len(first):
        return spark.createDataFrame([], "vec_id long, label int, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    start = as_integers(first)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    blocks = shared.stored(vectors.mapInArrow(_blocks, BLOCK_SCHEMA), "vectors")
    for _ in range(rounds):
        codebooks = moved(codebooks, blocks)
    return blocks.mapInArrow(_code(codebooks), "vec_id long, label int, code string, error long"), codebooks
