"""Packing documents into training sequences: concatenate all ids, cut every N.

Every document's ids follow those of the document before it in one long
stream, which is cut into sequences of equal length.  Only the last sequence
can be short, so padding is at most one sequence for the whole corpus.

The stream is never built.  A first pass stores each document's ids with its
place inside its partition; prefix sums over the partitions' totals turn that
into a global place; a second pass cuts each document where sequences end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import encoding, shared
from tidemark.llm.text import chunks

SEQUENCE_TOKENS = 1024

ENCODED_SCHEMA = "doc_id long, part long, place long, tokens long, ids binary"
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long"
)


def encoded_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    text_bytes: int = encoding.CHUNK_BYTES,
    remembered: int = encoding.REMEMBERED_PIECES,
) -> DataFrame:
    """Ids of each document with its place among those of its partition, on shared storage."""

    narrow = encoding.vocabulary_size(tokenizer_file) <= 1 << 16

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in chunks(batches, "text", text_bytes):
            ids, offsets = encoding.encode_texts(batch.column("text"), tokenizer_file, remembered=remembered)
            small = ids.astype("<u2" if narrow else "<u4")
            ends = pa.py_buffer((offsets * small.itemsize).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(small)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.full(batch.num_rows, part)),
                    pa.array(place + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    packed,
                ],
                ["doc_id", "part", "place", "tokens", "ids"],
            )
            place += len(ids)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return shared.stored(texts.mapInArrow(encode, ENCODED_SCHEMA), "encoded")


def cut(begin: int, tokens: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document that begins at ``begin`` in the stream."""
    at = 0
    while at < tokens:
        length = min(tokens - at, size - (begin + at) % size)
        yield at, length
        at += length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = True,
    text_bytes: int = encoding.CHUNK_BYTES,
    remembered: int = encoding.REMEMBERED_PIECES,
) -> DataFrame:
    """Boundary records of all sequences: which piece of which document lies where.

    A piece is ``length`` ids of a document from ``start``, put at ``offset``
    in sequence ``sequence_id``; ``ids`` holds them as little-endian 32-bit
    integers (left out with ``with_ids=False``).  ``sequence_length`` is the
    length after padding: ``size``, or a power of two where the last sequence
    happens to fill one exactly.  A NULL text counts as empty and gives one
    end id; an empty table gives no pieces.

    A worker encodes ``text_bytes`` of text at once and remembers the ids of
    about ``remembered`` pieces of text.  Lower values save it up to some
    hundred megabytes and cost time; the result is the same.
    """
    encoded = encoded_documents(documents, tokenizer_file, id_column, text_column, text_bytes, remembered)
    begins, total = [], 0
    for row in encoded.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect():
        begins.append((row.part, total))
        total += row.tokens
    last = total % size
    last_length = last if last & (last - 1) == 0 and last else size

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, begin, tokens, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                width = len(ids) // tokens
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                for start, length in cut(begin, tokens, size):
                    own = ids[start : start + length].tobytes()
                    sequence, offset = divmod(begin + start, size)
                    padded = last_length if sequence == total // size else size
                    row = (doc_id, start, length, zlib.crc32(own), tokens, sequence, offset, padded)
                    rows.append((*row, own) if with_ids else row)
            if rows:
                types = [pa.int64()] * 8 + [pa.binary()] * with_ids
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECE_SCHEMA + ", ids binary" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    starts = documents.sparkSession.createDataFrame(begins, "part long, begin long")
    placed = encoded.join(F.broadcast(starts), "part")  # one row per partition of the first pass
    return placed.select("doc_id", (F.col("begin") + F.col("place")).alias("begin"), "tokens", "ids").mapInArrow(pieces, schema)
