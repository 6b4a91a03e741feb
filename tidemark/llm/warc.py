"""Web archives: write pages as WARC, normalise one-piece gzip files, read by offset.

A crawler often compresses a whole archive as one gzip stream, which can only
be read from its start.  The normaliser inflates such a file once and writes
every record as a gzip member of its own, with a sidecar index of offsets, so
that any record can then be read alone.

Each archive is handled by one task as a stream: memory holds one record at a
time.  File names are new for each attempt, and only the files that the
Spark-written file table lists count, so a lost executor leaves nothing behind
that a reader would see.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import shared

#: Smaller payloads are always stored; a reference would hardly be shorter.
REVISIT_BYTES = 100
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for the gzip format
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

FILE_SCHEMA = "path string, records long"
ARCHIVE_SCHEMA = "path string, index string, records long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Pages as ``page_id, url, payload, digest, refers_to, refers_url``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id is stored and the others refer to it.  A NULL page counts as
    empty.  Rows that repeat the smallest id are all stored.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    refers = F.col("first.page_id") != F.col("page_id")
    return keyed.join(repeated, "digest", "left").select(
        "page_id",
        "url",
        "payload",
        "digest",
        F.when(refers, F.col("first.page_id")).alias("refers_to"),
        F.when(refers, F.col("first.url")).alias("refers_url"),
    )


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2] if record_id else "none"
    return None if number == "none" else int(number)


def record(page: dict, written_at: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit with its headers alone."""
    payload = page["payload"].encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": written_at,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": _record_id(page["refers_to"]) if revisit else None,
        "WARC-Refers-To-Target-URI": page["refers_url"] if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{k}: {quote(str(v), safe='!#$%&()*+,/:;<=>?@[]~ ')}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + END


def headers(text: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in text.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file piece by piece, whether it has one member or many."""
    member = zlib.decompressobj(GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            # The limit keeps a highly compressed stretch from filling memory.
            yield member.decompress(data, 8 * READ_BYTES)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(GZIP)
    yield member.flush()


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an uncompressed WARC stream."""
    held, need, length = bytearray(), 0, None
    for piece in pieces:
        held += piece
        while len(held) >= need:
            if length is None:
                end = held.find(END)
                if end < 0:
                    need = len(held) + 1
                    break
                length = end + 2 * len(END) + int(headers(bytes(held[:end]))["content-length"])
                need = length
                continue
            yield bytes(held[:length])
            del held[:length]
            need, length = 1, None
    if held:
        raise ValueError(f"the archive ends within a record ({len(held)} bytes left)")


def write_archives(pages: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write each partition of ``with_revisits`` rows as one archive in one gzip stream."""
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = shared.open_folder(folder)
        name, stream, count = f"{uuid.uuid4().hex}.warc.gz", None, 0
        packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
        for batch in batches:
            for i in range(batch.num_rows):
                if stream is None:
                    filesystem.create_dir(root, recursive=True)
                    stream = filesystem.open_output_stream(f"{root}/{name}", compression=None)
                stream.write(packer.compress(record(batch.slice(i, 1).to_pylist()[0], written_at)))
                count += 1
        if stream is not None:
            stream.write(packer.flush())
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return shared.stored(pages.mapInArrow(write, FILE_SCHEMA), "archives")


def _one_task_each(files: DataFrame) -> DataFrame:
    """The file table dealt out so that each archive is read by a task of its own."""
    listed = files.collect()  # one row per archive
    spark = files.sparkSession
    return spark.createDataFrame(listed, files.schema).repartition(max(1, len(listed)))


def normalise_archives(files: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite archives with one gzip member per record, each with a sidecar index.

    A line of the index is ``offset length record-id``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = shared.open_folder(folder)
        target.create_dir(root, recursive=True)
        for file in (f for batch in batches for f in batch.to_pylist()):
            source, path = shared.open_folder(file["path"])
            name, at, count = uuid.uuid4().hex, 0, 0
            with (
                source.open_input_file(path) as packed,
                target.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out,
                target.open_output_stream(f"{root}/{name}.index") as index,
            ):
                for one in records(inflated(packed)):
                    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                    member = packer.compress(one) + packer.flush()
                    out.write(member)
                    identity = headers(one[: one.find(END)]).get("warc-record-id", "-")
                    index.write(f"{at} {len(member)} {identity}\n".encode())
                    at, count = at + len(member), count + 1
            row = [f"{folder}/{name}.warc.gz"], [f"{folder}/{name}.index"], [count]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["path", "index", "records"])

    return shared.stored(_one_task_each(files).mapInArrow(rewrite, ARCHIVE_SCHEMA), "normalised")


def read_member(source, offset: int, length: int) -> bytes:
    """One record, read by its place alone."""
    source.seek(offset)
    return zlib.decompress(source.read(length), GZIP)


def described(one: bytes) -> tuple:
    """A record's page, the size and SHA-256 of its full payload, its type and what it refers to."""
    end = one.find(END)
    fields, block = headers(one[:end]), one[end + len(END) : -len(END)]
    body = block.find(END)
    size = int(headers(block[:body])["content-length"])
    digest = fields["warc-payload-digest"].rpartition(":")[2]
    if fields["warc-type"] == "response":
        payload = block[body + len(END) :]
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    refers = fields.get("warc-refers-to")
    return _page_id(fields["warc-record-id"]), size, digest, fields["warc-type"], _page_id(refers)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their sidecar indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.to_pylist()):
            filesystem, path = shared.open_folder(file["path"])
            _, index = shared.open_folder(file["index"])
            with filesystem.open_input_stream(index) as lines:
                places = [line.split(b" ")[:2] for line in lines.read().splitlines()]
            with filesystem.open_input_file(path) as source:
                rows = [described(read_member(source, int(at), int(length))) for at, length in places]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    return _one_task_each(archives).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, normalise them and return what they hold.

    An empty table gives no archives and no rows.
    """
    raw = write_archives(with_revisits(pages), shared.new_folder(spark, "warc"))
    return read_archives(normalise_archives(raw, shared.new_folder(spark, "warc-normalised")))
