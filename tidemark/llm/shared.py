"""Folders on storage that the driver and every executor share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session

#: Ids that are sent to every task at most, about 50 MB in memory.
BROADCAST_IDS = 1_000_000


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir`` for one run of one operator."""
    return f"{session.shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Work done before it is not repeated, and an executor that is lost later
    takes no part of the result with it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS, S3, GCS) and the path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def distinct_ids(ids: DataFrame, purpose: str) -> DataFrame:
    """The distinct rows of a column of ids, to join documents with.

    Up to ``BROADCAST_IDS`` ids travel to every task, so documents stay where
    they are; more are joined by shuffling both sides.
    """
    ids = stored(ids.distinct(), purpose)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``dropped`` (one ``doc_id`` column), with their own columns."""
    ids = distinct_ids(dropped.select(F.col("doc_id").alias("__dropped")), "dropped")
    return documents.join(ids, documents["doc_id"] == ids["__dropped"], "left_anti")
