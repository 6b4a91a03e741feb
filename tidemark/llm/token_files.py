"""Token-id files: fixed-width bit packing with random access.

One file holds the ids of many documents in ascending id order::

    header    magic, bits per id, ids per block
    blocks    ids packed into the fewest bits that hold the vocabulary
    tables    byte offset of each block, document ids, ids up to each document's end
    footer    sizes of the tables, magic

A reader finds any range of ids through the block offsets and unpacks whole
blocks with numpy.  Files are written by tasks under names of their own; the
list of files is a Spark-written table, so a retried task leaves no file that
a reader would see.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import encoding, shared
from tidemark.llm.text import chunks

MAGIC = b"TIDEBITS"
HEADER = struct.Struct("<8sII")
FOOTER = struct.Struct("<QQQ8s")
#: Ids per block: a multiple of 64, so that every block ends on a whole 64-bit word.
BLOCK_IDS = 16_384
NO_ID = np.iinfo(np.int64).min

FILE_SCHEMA = "position long, path string, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each; the last group of 64 is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.T)
    out = np.zeros((bits, lanes.shape[1]), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        out[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            out[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    words = np.ascontiguousarray(np.frombuffer(data, np.uint64).reshape(-1, bits).T)
    out = np.empty((64, words.shape[1]), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        out[lane] = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            out[lane] |= words[word + 1] << np.uint64(64 - shift)
    out &= np.uint64((1 << bits) - 1)
    return np.ascontiguousarray(out.T).reshape(-1)[:count].astype(np.uint32)


class TokenFileWriter:
    """Writes ids as they come; only the open block and the document table stay in memory."""

    def __init__(self, stream, bits: int, block_ids: int = BLOCK_IDS):
        self.stream, self.bits, self.block_ids = stream, bits, block_ids
        self.written, self.total = HEADER.size, 0
        self.open = np.zeros(0, np.uint32)
        self.blocks: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        stream.write(HEADER.pack(MAGIC, bits, block_ids))

    def add(self, doc_ids: np.ndarray, encoded: encoding.Encoded) -> None:
        self.doc_ids.append(doc_ids)
        self.ends.append(self.total + encoded.offsets[1:])
        self.total += len(encoded.ids)
        ids = np.concatenate([self.open, encoded.ids])
        whole = len(ids) - len(ids) % self.block_ids
        for low in range(0, whole, self.block_ids):
            self._block(ids[low : low + self.block_ids])
        self.open = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.written)
        self.written += self.stream.write(pack(ids, self.bits))

    def close(self) -> None:
        if len(self.open):
            self._block(self.open)
        doc_ids = np.concatenate([np.zeros(0, np.int64), *self.doc_ids]).astype(np.int64)
        ends = np.concatenate([np.zeros(0, np.int64), *self.ends]).astype(np.int64)
        for table in (np.array([*self.blocks, self.written], np.int64), doc_ids, ends):
            self.stream.write(table.tobytes())
        self.stream.write(FOOTER.pack(len(self.blocks), len(doc_ids), self.total, MAGIC))
        self.stream.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source = source
        source.seek(0)
        magic, self.bits, self.block_ids = HEADER.unpack(source.read(HEADER.size))
        source.seek(source.size() - FOOTER.size)
        blocks, documents, self.total, end = FOOTER.unpack(source.read(FOOTER.size))
        if magic != MAGIC or end != MAGIC:
            raise ValueError("not a token file, or one that was not finished")
        tables = 8 * (blocks + 1 + 2 * documents)
        source.seek(source.size() - FOOTER.size - tables)
        table = np.frombuffer(source.read(tables), np.int64)
        self.block_at, self.doc_ids, self.ends = np.split(table, [blocks + 1, blocks + 1 + documents])

    def ids(self, low: int, high: int) -> np.ndarray:
        """Ids ``low`` to ``high`` of the file, reading only the blocks that hold them."""
        if low >= high:
            return np.zeros(0, np.uint32)
        first, last = low // self.block_ids, (high - 1) // self.block_ids + 1
        self.source.seek(int(self.block_at[first]))
        data = self.source.read(int(self.block_at[last] - self.block_at[first]))
        count = min(last * self.block_ids, self.total) - first * self.block_ids
        return unpack(data, self.bits, count)[low - first * self.block_ids : high - first * self.block_ids]

    def documents(self, at_once: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, ids before it, its ids) in file order, reading many documents at once."""
        low, n = 0, len(self.ends)
        while low < n:
            begin = int(self.ends[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(self.ends, begin + at_once, side="right")))
            ids = self.ids(begin, int(self.ends[high - 1]))
            at = begin
            for d in range(low, high):
                end = int(self.ends[d])
                yield int(self.doc_ids[d]), at, ids[at - begin : end - begin]
                at = end
            low = high


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, in ascending document id order, into files under ``folder``.

    Returns the table of files (``position``, ``path``, ``documents``,
    ``tokens``).  A NULL text counts as empty and still gets its end id;
    documents without an id come first; equal ids follow each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared.open_folder(folder)
        writer, documents = None, 0
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in chunks(batches, "text", encoding.CHUNK_BYTES):
            if writer is None:
                files.create_dir(root, recursive=True)
                bits = bits_for(encoding.vocabulary_size(tokenizer_file))
                writer = TokenFileWriter(files.open_output_stream(f"{root}/{name}"), bits)
            ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            writer.add(ids, encoding.encode_texts(batch.column("text"), tokenizer_file))
            documents += batch.num_rows
        if writer is not None:
            writer.close()
            row = [TaskContext.get().partitionId()], [f"{folder}/{name}"], [documents], [writer.total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["position", "path", "documents", "tokens"])

    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    return shared.stored(ordered.mapInArrow(write, FILE_SCHEMA), "token-files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row per document, from the files: id, ids before it, its ids' count and CRC-32.

    The table of files is small (one row per file) and gives each file its
    place in the whole; the ids themselves are read by the tasks.
    """
    listed, start = [], 0
    for file in files.orderBy("position").collect():
        listed.append((file.path, start))
        start += file.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                filesystem, path = shared.open_folder(file["path"])
                with filesystem.open_input_file(path) as source:
                    rows = [
                        (None if doc == NO_ID else doc, file["start"] + at, len(ids), zlib.crc32(ids.astype("<u4").data))
                        for doc, at, ids in TokenFile(source).documents()
                    ]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
    return table.mapInArrow(read, DOCUMENT_SCHEMA)
