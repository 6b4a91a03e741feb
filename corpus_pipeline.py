"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns what the next one reads: the documents it keeps, with their own
columns, and at the end the packed pieces.  ``run`` writes each result to the
folder that ``spark.checkpoint.dir`` names before the next step reads it, so a
lost executor costs no more than the step it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import contamination, exact_dedup, near_duplicates, packing, queries, shared, toxicity
from tidemark.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, as learned from the labels, stays below the limit."""
    return toxicity.without_toxic(docs, load(spark, data_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of all documents with the same text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_contaminated(docs, load(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as pieces of full training sequences, with their token ids.

    Python workers still hold what earlier stages loaded, so this one saves memory.
    """
    return packing.pack_documents(docs, queries.tokenizer_file(), text_bytes=2 << 20, remembered=250_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = shared.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
