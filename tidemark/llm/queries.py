"""Ready-made runs of the operators over a folder of corpus tables.

Each function takes ``(spark, data_dir)``.  The tokenizer's file is found in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    contamination,
    exact_dedup,
    language_model,
    merkle,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_text,
    shared,
    token_files,
    toxicity,
    vector_codes,
    warc,
)
from tidemark.llm.labels import fold
from tidemark.sources.tables import load


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and describe what the files hold."""
    documents = load(spark, data_dir, "documents")
    files = token_files.write_token_files(documents, shared.new_folder(spark, "tokens"), tokenizer_file())
    return token_files.read_token_files(spark, files)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fourth fold of the labels is held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    scored = toxicity.scored_documents(documents, labels.where(fold("doc_id", 4) != 2))
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
        "evidence",
        "clauses",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    decided = exact_dedup.exact_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"))
    return decided.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary records of all documents packed into sequences."""
    return packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_file(), with_ids=False)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, normalise those and read them back."""
    return warc.archived_pages(spark, load(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; every third fold of the labels is held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels.where(fold("doc_id", 3) != 1))
    return quality.score_quality(documents, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest id among the documents it is a near copy of."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or slightly edited."""
    return contamination.contaminated(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data; the counts are those of the plain forms."""
    found = personal_data.find_personal_data(load(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    every = F.array_sort(F.concat("base", "added"))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.written("base"), 256).alias("base_sha256"), personal_data.written(every).alias("spans")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; every fifth fold takes no part in the models."""
    documents = load(spark, data_dir, "documents")
    scored = language_model.score_documents(documents, fold("doc_id", 5) != 1)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every vector, what it loses, and what all vectors of the same label lose together."""
    coded, codebooks = vector_codes.compress_vectors(load(spark, data_dir, "embeddings"))
    coded = shared.stored(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    written = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(written).alias("codebooks_sha256")
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents against one manifest, and whether they hold after some texts were changed."""
    documents = load(spark, data_dir, "documents")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "source", merkle.row_digest(*columns, F.col("text")).alias("leaf"), merkle.row_digest(*columns, found).alias("found")
    )
    manifest = merkle.build_manifest(leaves)
    proved = merkle.proofs(manifest).withColumn("folded_root", merkle.folded(F.col("found"), F.col("siblings")))
    root = F.lit(manifest.root)
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        merkle.proof_digest(F.col("siblings")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and the digest of what stays."""
    cleaned = repeated_text.without_repeats(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
