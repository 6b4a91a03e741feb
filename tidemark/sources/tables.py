"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; columns are pruned by later selects."""
    return spark.read.parquet(table_path(base_dir, name))


class TableSet:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.base_dir, name)


def export_glob(base_dir: str, name: str) -> str:
    """Every Parquet export of ``name`` in ``base_dir``: the table itself and
    later drops named ``<name>-<suffix>.parquet``, as a file stream sees them."""
    return f"{base_dir.rstrip('/')}/{name}{{,-*}}.parquet"
