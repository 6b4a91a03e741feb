"""A dataset's manifest as a Merkle tree, with proofs for single documents.

Every document is a leaf.  Sixteen neighbours become a node whose digest is
that of their digests, and so on up to one root for each source; these form a
tree of their own.  The root stands for the whole dataset: with it and the
digests beside a leaf's way up, anybody can check one document.

The tree is kept as records from a node's digest to those of its children.  To
prove a leaf, one descends from the root.  The leaf's rank, written to base 16,
tells which child to take at each step; the others are collected.  That lists
them from the root down, so the segments are reversed at the end.  Leaves with
the same parent share all but the last step, so the way is walked once for
every parent, not for every leaf.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm import shared
from tidemark.operators.ordering import global_row_number

FANOUT = 16


class Manifest(NamedTuple):
    """``leaves`` have the number of their ``tree`` and their ``rank`` in it.

    ``levels[h]`` has the records (``digest``, ``children``) of nodes ``h + 1``
    steps above the leaves, ``top_levels[h]`` those above the subroots.
    """

    root: str | None
    leaves: DataFrame
    levels: list[DataFrame]
    top_levels: list[DataFrame]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the given values; each is preceded by its length, so no two rows run together."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def heights(size: int) -> int:
    """Levels above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _parents(nodes: DataFrame) -> DataFrame:
    """Parents of all nodes (``tree, size, rank, digest``) that are not alone in their tree, with their ``children``."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"])
    grouped = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("rank") / FANOUT).alias("parent"))
    return grouped.agg(children.alias("children")).select(
        "tree",
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.col("parent").alias("rank"),
        F.sha2(F.array_join("children", ""), 256).alias("digest"),
        "children",
    )


def _build(nodes: DataFrame, size: int) -> tuple[DataFrame, list[DataFrame]]:
    """Roots (``tree, digest``) of all trees over these nodes, the largest of ``size``, and each level's records."""
    roots, records = nodes.where("size = 1").select("tree", "digest"), []
    for _ in range(heights(size)):
        nodes = shared.stored(_parents(nodes), "manifest-level")
        roots = roots.union(nodes.where("size = 1").select("tree", "digest"))
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
    return roots, records


def build_manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> Manifest:
    """The manifest of rows that have their ``digest``, one tree for each value of ``group``.

    Leaves and trees follow the order of ``order`` and ``group``, NULL first.
    Rows that tie are ordered by digest.  Further columns are kept with the
    leaves; none may be called ``tree``, ``rank`` or ``size``.  A tree of one
    leaf has that leaf as its root; without rows the manifest has no root.
    """
    session.ensure_checkpoint_dir(leaves.sparkSession)
    ranked = shared.stored(global_row_number(leaves, [F.col(group), F.col(order), F.col(digest)], "place"), "manifest-leaves")
    sizes = ranked.groupBy(F.col(group).alias("__group")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = shared.stored(global_row_number(sizes, [F.col("first")], "number"), "manifest-trees")
    trees = trees.withColumn("tree", F.col("number") - 1).drop("number")
    count, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = ranked.join(trees, F.col(group).eqNullSafe(F.col("__group")))
    placed = placed.select(*leaves.columns, "tree", "size", (F.col("place") - F.col("first")).alias("rank"))
    subroots, levels = _build(placed.select("tree", "size", "rank", F.col(digest).alias("digest")), largest or 0)
    top = subroots.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("rank"), "digest")
    roots, top_levels = _build(top, count)
    root = roots.first()
    return Manifest(root["digest"] if root else None, placed, levels, top_levels)


def _segment(digit: Column) -> Column:
    """The children beside the one that is taken, as joined digests before and after it."""
    before = F.slice("children", F.lit(1), digit)
    after = F.slice("children", digit + 2, F.lit(FANOUT))
    return F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def _descend(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """The children of all nodes (``node, digest, path`` and others), with what lies beside them added to the path.

    Nodes without a record here belong to a lower tree, which begins further down; they stay.
    """
    others = [c for c in nodes.columns if c not in ("node", "digest", "path")]
    found = F.coalesce("children", F.array("digest"))
    opened = nodes.join(records, "digest", "left").select(*others, "node", "path", "children", F.posexplode(found).alias("digit", "digest"))
    lower = F.col("children").isNull()
    return opened.select(
        *others,
        F.when(lower, F.col("node")).otherwise(F.col("node") * FANOUT + F.col("digit")).alias("node"),
        "digest",
        F.when(lower, F.col("path")).otherwise(F.concat("path", _segment(F.col("digit")))).alias("path"),
    )


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf with its ``subroot`` and its ``siblings``: what lies beside its way up to the root, level by level."""
    spark = manifest.leaves.sparkSession
    none = F.array().cast("array<struct<before:string,after:string>>")
    nodes = spark.createDataFrame([(0, manifest.root)], "node long, digest string").where("digest is not null").withColumn("path", none)
    for records in reversed(manifest.top_levels):
        nodes = _descend(nodes, records)
    nodes = nodes.select(F.col("node").alias("tree"), F.lit(0).cast("long").alias("node"), "digest", F.col("digest").alias("subroot"), "path")
    for records in reversed(manifest.levels[1:]):
        nodes = _descend(nodes, records)
    if manifest.levels:
        nodes = nodes.join(manifest.levels[0], "digest", "left")
    else:
        nodes = nodes.withColumn("children", F.lit(None).cast("array<string>"))
    parents = nodes.select("tree", "node", "subroot", "path", "children")
    leaves = manifest.leaves.withColumn("node", F.floor(F.col("rank") / FANOUT))
    digit = (F.col("rank") % FANOUT).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", _segment(digit)))
    columns = [c for c in manifest.leaves.columns if c not in ("tree", "size", "rank")]
    return leaves.join(parents, ["tree", "node"]).select(*columns, "subroot", F.reverse(path).alias("siblings"))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings in their order."""
    return F.sha2(F.array_join(F.transform(siblings, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
