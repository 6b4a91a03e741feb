"""Exact duplicate removal: equal texts by content hash, confirmed by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shared


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one blank; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Decide for every document whether it stays.

    Returns ``document`` (a struct of all input columns), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when they
    are identical after ``normalised``; the smallest id of a group stays.

    Groups form on the hash together with the text, so texts that share a
    hash by chance are told apart by their bytes.  The aggregation combines
    copies before the shuffle, so each partition sends one row per distinct
    text, however many copies it holds.  Groups of one are then dropped, and
    what is left joins back by hash; adaptive execution splits a group that
    holds a large part of the rows.  Rows are numbered once, on shared storage:
    numbered anew for each side of the join they could differ, and a group
    would lose all its rows.

    A NULL text equals the empty one.  Of rows that repeat both id and text,
    one stays.  Input columns may have any name.  Very long texts are hashed
    and compared whole.
    """
    numbered = shared.stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    keyed = numbered.select(
        "document",
        F.col("document").getField(id_column).alias("id"),
        "row",
        normalised(F.col("document").getField(text_column)).alias("body"),
    )
    groups = (
        keyed.groupBy(digest(F.col("body")).alias("hash"), "body")
        .agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select("hash", F.sha2("body", 256).alias("sha256"), "first", "size")
    )
    rows = keyed.select("document", "id", "row", digest(F.col("body")).alias("hash"), F.sha2("body", 256).alias("sha256"))
    return rows.join(groups, ["hash", "sha256"], "left").select(
        "document",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def without_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    return exact_duplicates(documents, id_column, text_column).where("kept").select("document.*")
