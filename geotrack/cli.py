"""Command-line entry points (``spark-submit -m``-style or ``python -m geotrack.cli``).

  import-logs  backfill a store from a recorder log tree
  export       write stored locations as ZSTD Parquet ordered by user, device, tst
  record       run the live recorder over a folder of message-stream files
  report       run one report over a folder of tables and write it as Parquet
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import SparkSession

from geotrack.operators.export import export_parquet
from geotrack.operators.importer import import_lines
from geotrack.operators.store import LocationFilter
from geotrack.plans import (
    export_jobs, import_jobs, ingest_reports, request_reports, store_reports, stream_jobs, track_reports,
)
from geotrack.session import ensure_conf
from geotrack.sources.logtree import list_log_files, read_log_lines
from geotrack.sources.store import Store
from geotrack.streaming import recorder as RC

REPORT_MODULES = [store_reports, track_reports, ingest_reports, request_reports, import_jobs, export_jobs,
                  stream_jobs]


def _store(args) -> Store:
    return Store(args.store, args.base_locations, args.base_messages)


def cmd_import(spark: SparkSession, args) -> None:
    store = _store(args)
    lines = read_log_lines(spark, args.tree, args.user, args.device)
    files = list_log_files(spark, args.tree, args.user, args.device)
    result = import_lines(lines, store, args.tree, batch=args.batch or f"import-{uuid.uuid4().hex[:8]}",
                          user=args.user, device=args.device, files=files)
    print(json.dumps(result.counts.first().asDict()))


def cmd_export(spark: SparkSession, args) -> None:
    flt = LocationFilter(args.user, args.device, args.from_tst, args.to_tst)
    n = export_parquet(_store(args).locations(spark, with_raw=False), args.out, flt)
    print(json.dumps({"rows": n, "out": args.out}))


def cmd_record(spark: SparkSession, args) -> None:
    source = RC.read_bus_stream(spark, args.stream, args.glob, args.max_files_per_trigger)
    query = RC.record_stream(source, _store(args), RC.RecorderPaths(args.state),
                             available_now=args.processing_time is None, processing_time=args.processing_time,
                             topic_filter=args.topic_filter)
    query.awaitTermination()


def cmd_report(spark: SparkSession, args) -> None:
    for module in REPORT_MODULES:
        fn = getattr(module, args.name, None)
        if callable(fn):
            df = fn(spark, args.tables)
            if args.out:
                df.write.mode("errorifexists").parquet(args.out)
            else:
                df.show(args.show, truncate=False)
            return
    raise SystemExit(f"unknown report: {args.name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="geotrack")
    sub = p.add_subparsers(dest="cmd", required=True)

    def store_args(sp):
        sp.add_argument("--store", required=True, help="writable store folder")
        sp.add_argument("--base-locations", help="read-only Parquet of locations stored before")
        sp.add_argument("--base-messages", help="read-only Parquet of messages stored before")

    sp = sub.add_parser("import-logs")
    store_args(sp)
    sp.add_argument("--tree", required=True, help="log tree root: <root>/<user>/<device>/*.rec")
    sp.add_argument("--user")
    sp.add_argument("--device")
    sp.add_argument("--batch", help="name of this run's message batch")
    sp.set_defaults(run=cmd_import)

    sp = sub.add_parser("export")
    store_args(sp)
    sp.add_argument("--out", required=True)
    sp.add_argument("--user")
    sp.add_argument("--device")
    sp.add_argument("--from", dest="from_tst", help="integer seconds or RFC 3339")
    sp.add_argument("--to", dest="to_tst", help="integer seconds or RFC 3339")
    sp.set_defaults(run=cmd_export)

    sp = sub.add_parser("record")
    store_args(sp)
    sp.add_argument("--stream", required=True, help="folder receiving message-stream Parquet files")
    sp.add_argument("--glob", help="file-name pattern of the stream files")
    sp.add_argument("--state", required=True, help="recorder state folder (checkpoint, ledger, tables)")
    sp.add_argument("--max-files-per-trigger", type=int)
    sp.add_argument("--topic-filter", help="subscription filter with bus wildcards, e.g. 'owntracks/#'")
    sp.add_argument("--processing-time", help="run continuously with this trigger, e.g. '10 seconds'")
    sp.set_defaults(run=cmd_record)

    sp = sub.add_parser("report")
    sp.add_argument("name")
    sp.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    sp.add_argument("--out")
    sp.add_argument("--show", type=int, default=20)
    sp.set_defaults(run=cmd_report)

    args = p.parse_args(argv)
    spark = ensure_conf(SparkSession.builder.appName(f"geotrack-{args.cmd}").getOrCreate())
    args.run(spark, args)


if __name__ == "__main__":
    main()
