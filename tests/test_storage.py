"""Storage of the raw layer: upserts by bucket, files a stream reads, numbers as text."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.functions.render import plain_number_text
from tidemark.operators.upsert import replace_by_key
from tidemark.plans import jobs
from tidemark.sources.contracts import OPPORTUNITY
from tidemark.sources.store import TableStore
from tidemark.sources.tables import export_glob, load

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_small_load_leaves_other_buckets_as_they_were(spark, scratch, sf0001):
    store = TableStore(spark, scratch, base_dir=sf0001)
    feed = load(spark, sf0001, "opportunity_feed")
    first = jobs.Run(dt.datetime(2026, 3, 14, 2, tzinfo=UTC), "first")
    jobs.ingest_object(store, feed, OPPORTUNITY, first)
    files = {path: path.stat().st_mtime_ns for path in Path(scratch, OPPORTUNITY.raw_table).rglob("*.parquet")}
    raw = store.read(OPPORTUNITY.raw_table)
    assert raw.columns == list(OPPORTUNITY.raw_columns)
    before, buckets = rows(raw), set(store.latest_paths(OPPORTUNITY.raw_table))

    few = feed.where(F.col("Id").isin([r[0] for r in feed.select("Id").distinct().orderBy("Id").limit(2).collect()]))
    expected = replace_by_key(raw, jobs.extract_batch(few, OPPORTUNITY, None, first)[0], ["Id"])
    expected = rows(expected)
    path = jobs.write_raw(store, OPPORTUNITY, jobs.extract_batch(few, OPPORTUNITY, None, first)[0].checkpoint(), 2)
    after = set(store.latest_paths(OPPORTUNITY.raw_table))
    assert rows(store.read(OPPORTUNITY.raw_table)) == expected and before
    assert 1 <= len(after - buckets) <= 2 and all(p.startswith(path) for p in after - buckets)
    assert {p: p.stat().st_mtime_ns for p in files} == files


def test_a_write_that_died_is_not_read_and_a_whole_one_replaces_all(spark, scratch):
    store = TableStore(spark, scratch)
    frame = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "k string, v int")
    upsert = lambda batch: store.upsert("t", "k", batch, lambda old: replace_by_key(old, batch, ["k"]))
    upsert(frame(["a", "b", "c", None], 1))
    assert upsert(frame(["b"], 2)).rsplit("/", 1)[1].startswith("u")
    broken = upsert(frame(["c", None], 3))
    Path(broken, "_SUCCESS").unlink()
    assert rows(store.read("t")) == rows(frame(["a", "c", None], 1).union(frame(["b"], 2)))
    store.write("t", frame(["z"], 9))
    assert rows(store.read("t")) == rows(frame(["z"], 9))
    upsert(frame(["y"], 8))
    assert rows(store.read("t")) == rows(frame(["z"], 9).union(frame(["y"], 8)))


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    store = TableStore(spark, scratch)
    batch = spark.range(0, 40_000, 1, 8).select(F.lit("a").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "500k")
    try:
        whole = store.upsert("t", "k", batch, lambda old: replace_by_key(old, batch, ["k"]))
        again = store.write_in_buckets("t", "k", batch)
    finally:
        spark.conf.set(size, before)
    for path in (whole, again):
        assert len(list(Path(path).rglob("*.parquet"))) > 2
        assert rows(spark.read.parquet(path).select("k", "v")) == rows(batch)


def test_a_stream_reads_only_the_named_export(spark, scratch):
    for name in ("feed.parquet", "feed-2.parquet", "feed_next.parquet"):
        spark.createDataFrame([(name,)], "name string").write.parquet(f"{scratch}/{name}")
    found = spark.read.parquet(export_glob(scratch, "feed"))
    assert sorted(r.name for r in found.collect()) == ["feed-2.parquet", "feed.parquet"]


def test_large_amounts_print_the_fewest_digits_that_read_back(spark):
    draw = random.Random(1)
    values = [2e23, 8.41e21, -1e23, 3.5e8, 1e-5, 1.0, 0.1, 12345678.123456789]
    values += [float(f"{draw.randrange(1, 10 ** draw.randrange(1, 16))}e{draw.randrange(-8, 12)}") for _ in range(5_000)]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number_text(F.col("v")).alias("t")).collect()
    plain = lambda v: format(Decimal(repr(v)), "f")
    assert [r for r in found if r.t != (plain(r.v).rstrip("0").rstrip(".") if "." in plain(r.v) else plain(r.v))] == []
