"""A folder of versioned Parquet tables with one writer.

Parquet cannot be overwritten while a plan still reads it, and a crash in
the middle of an overwrite would lose the table.  So every write of a
table goes to a new numbered folder (``<root>/<table>/v000001``) and
becomes visible only once Spark has committed it (its ``_SUCCESS`` marker
exists).  Readers take the newest committed version.  A table with no
version of its own is read from an optional base folder of landed tables
(``<base>/<table>.parquet``), so a store can start from existing data
without copying it.

Tables that are upserted by key are laid out in buckets of keys.  A small
load writes only the buckets it touches, to a folder of its own
(``u000002``); readers take each bucket from the newest folder that has it,
back to the last complete version.  All other files stay as they were.

Partitioned tables (the daily snapshot) are the exception: they live in
one folder and are rewritten a partition at a time with dynamic partition
overwrite.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session

#: ``v``: a complete version; ``u``: the buckets that one upsert rewrote.
_VERSION = re.compile(r"^([vu])(\d{6})$")
SUCCESS = "_SUCCESS"

#: Partition column of tables in buckets; its values read like ``3of16``.
BUCKET = "key_bucket"
_BUCKET_FOLDER = re.compile(rf"^{BUCKET}=(\d+)of(\d+)$")
LEAST_BUCKETS = 16
ROWS_PER_BUCKET = 2_000_000


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket a key belongs to; NULL keys share one."""
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths ---------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it does not exist."""
        folder = self._Path(path)
        if not self._fs.exists(folder):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]

    def _versions(self, name: str) -> list[tuple[int, str, bool]]:
        """Number, folder and whether it is committed, oldest first."""
        found = [(m, folder) for folder in self._folders(self.table_dir(name)) if (m := _VERSION.match(folder))]
        return sorted((int(m[2]), folder, self._exists(f"{self.table_dir(name)}/{folder}/{SUCCESS}")) for m, folder in found)

    def _next(self, name: str, kind: str) -> str:
        taken = [v for v, _, _ in self._versions(name)]
        return f"{self.table_dir(name)}/{kind}{(max(taken) + 1 if taken else 1):06d}"

    def latest_paths(self, name: str) -> list[str]:
        """The folders that make up the table as it stands, none if there is no such table.

        A table in buckets has one folder for each, any other table a single one.
        """
        buckets: dict[str, str] = {}
        for _, folder, committed in reversed(self._versions(name)):
            if not committed:
                continue
            path = f"{self.table_dir(name)}/{folder}"
            for part in filter(_BUCKET_FOLDER.match, self._folders(path)):
                buckets.setdefault(part, f"{path}/{part}")
            if folder.startswith("v"):
                return list(buckets.values()) or [path]
        base = f"{self.base_dir}/{name}.parquet"
        return [base] if self.base_dir and self._exists(base) else []

    # -- reading and writing --------------------------------------------
    def has(self, name: str) -> bool:
        return bool(self.latest_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest committed version, or ``schema``'s empty table, or None."""
        paths = self.latest_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(*paths)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder.

        Version numbers are never reused, so a write that died half way is
        simply skipped by readers and left for inspection.
        """
        path = self._next(name, "v")
        df.write.mode("errorifexists").parquet(path)
        return path

    # -- tables in buckets -----------------------------------------------
    def _write_buckets(self, path: str, key: str, df: DataFrame, buckets: int) -> str:
        """Write ``df`` to ``path`` with a folder for each bucket.

        Writing sorts a task's rows by bucket, so a task must not get more of
        them as the table grows: adaptive execution deals a large bucket to
        several tasks, each with a file of its own, and small ones to one task.
        """
        laid_out = df.withColumn(BUCKET, bucket_of(key, buckets)).hint("rebalance", BUCKET)
        laid_out.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        return path

    def write_in_buckets(self, name: str, key: str, df: DataFrame) -> str:
        """Write ``df`` whole as the next version, laid out in buckets, so that later upserts touch few files.

        ``df`` is read twice, first for its size; pass it materialised.
        """
        rows = df.count()
        if not rows:  # without a row there would be no bucket, and so no schema
            return self.write(name, df)
        buckets = max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)
        return self._write_buckets(self._next(name, "v"), key, df, buckets)

    def upsert(self, name: str, key: str, batch: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> str:
        """Apply ``merge`` to the buckets that hold keys of ``batch`` and write those alone.

        ``merge`` gets the stored rows of these buckets and returns what they
        hold afterwards; ``batch`` must be materialised.  A table without
        buckets is laid out in them first, which writes it whole, as does a
        batch that touches them all.
        """
        stored = {path.rsplit("/", 1)[-1]: path for path in self.latest_paths(name)}
        layout = [m for part in stored if (m := _BUCKET_FOLDER.match(part))]
        current = self.read(name, batch.schema).select(*batch.columns)
        buckets = int(layout[0][2]) if layout else max(LEAST_BUCKETS, current.count() // ROWS_PER_BUCKET)
        touched = {f"{BUCKET}={r[0]}" for r in batch.select(bucket_of(key, buckets)).distinct().collect()}
        partial = bool(layout) and not set(stored) <= touched
        if partial:
            paths = [path for part, path in stored.items() if part in touched]
            current = self.spark.read.schema(batch.schema).parquet(*paths) if paths else current.limit(0)
        return self._write_buckets(self._next(name, "u" if partial else "v"), key, merge(current), buckets)

    # -- partitioned tables ----------------------------------------------
    def partitioned_dir(self, name: str) -> str | None:
        """The table's committed folder; one left behind by a crash does not count."""
        committed = [folder for _, folder, ok in self._versions(name) if ok]
        return f"{self.table_dir(name)}/{committed[0]}" if committed else None

    def has_partitioned(self, name: str) -> bool:
        return self.partitioned_dir(name) is not None

    def read_partitioned(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.partitioned_dir(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str) -> str:
        """Replace exactly the partitions present in ``df``; others stay."""
        path = self.partitioned_dir(name)
        if path is None:
            path = self._next(name, "v")
            df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
            return path
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(path)
        )
        return path
