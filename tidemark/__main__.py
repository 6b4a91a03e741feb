"""Command line: run the daily extraction or the gated refresh.

    python -m tidemark extract --store hdfs:///crm --exports /landing/crm \\
        --run-time 2026-03-14T02:00:00Z --run-id scheduled__2026-03-13T02:00:00+00:00
    python -m tidemark refresh --store hdfs:///crm --run-time 2026-02-14T03:00:00Z

The store folder holds the raw tables, state tables and models; ``--base``
names a folder of already landed tables the store starts from.  Each command
prints one JSON line describing what it did and exits non-zero when a load
failed or an error check failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from tidemark.plans import jobs
from tidemark.sources.contracts import FEED_TABLES, OBJECTS
from tidemark.sources.store import TableStore
from tidemark.sources.tables import load


def _time(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _default_run_id(kind: str, when: dt.datetime) -> str:
    return f"manual__{kind}__{when.strftime('%Y-%m-%dT%H:%M:%S%z')}"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--store", required=True, help="folder of the table store")
        p.add_argument("--base", help="folder of landed tables the store starts from")
        p.add_argument("--run-time", required=True, help="ISO time of the run, e.g. 2026-03-14T02:00:00Z")
        p.add_argument("--run-id", help="run id stamped on loaded rows")
        if name == "extract":
            p.add_argument("--exports", required=True, help="folder of <object>_feed.parquet exports")
            p.add_argument("--monotonic", action="store_true", help="never move a watermark backwards")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    store = TableStore(spark, args.store, base_dir=args.base)
    when = _time(args.run_time)
    run = jobs.Run(when, args.run_id or _default_run_id(args.command, when))

    if args.command == "extract":
        sources = {spec.sf_object: load(spark, args.exports, FEED_TABLES[spec.sf_object]) for spec in OBJECTS}
        results = jobs.extraction_run(store, sources, run, monotonic=args.monotonic)
        print(json.dumps([
            {"object": r.sf_object, "rows": r.batch_rows, "watermark": str(r.watermark),
             "skipped_fields": r.skipped_fields, "error": r.error}
            for r in results
        ]))
        return 1 if any(r.error for r in results) else 0

    result = jobs.refresh_warehouse(store, run)
    print(json.dumps({
        "ran": result.ran,
        "marker_recorded": result.marker_recorded,
        "checks": [dict(zip(("check", "model", "severity", "failures", "status"), r)) for r in result.report],
    }, default=str))
    return 1 if any(r[4] == "fail" for r in result.report) else 0


if __name__ == "__main__":
    sys.exit(main())
