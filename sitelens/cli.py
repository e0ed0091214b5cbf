"""Command-line entry points, for ``spark-submit`` or ``python -m sitelens.cli``.

    site-counts       ';'-delimited sites extract -> counts CSV at <output>_ds2
    coordinates       ';'-delimited sites extract -> one carrier's coordinates CSV at <output>_ds1
    ingest            carrier-info topics (Kafka) -> keyed table, audit, checkpoint
    backfill          retained message log (Parquet) -> keyed table, in one batch
    compact           keyed site-count table -> new snapshot version

Cluster settings (master, executors, memory, ``spark.checkpoint.dir``) come
from ``spark-submit``; the commands take only their inputs and outputs.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from sitelens.plans.jobs import carrier_coordinates_report, compact_keyed_table, site_counts_report, sitecount_table
from sitelens.sources.kafka import DEFAULT_TOPICS, kafka_stream, read_log
from sitelens.streaming.carrier_info import CarrierInfoIngest, backfill_carrier_info


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sitelens")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("site-counts", help="count 2G/3G/4G sites per carrier and region")
    s.add_argument("--extract", required=True)
    s.add_argument("--output", required=True)

    c = sub.add_parser("coordinates", help="one carrier's coordinates per region")
    c.add_argument("--extract", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--carrier", default="Orange")

    i = sub.add_parser("ingest", help="stream carrier-info messages into the keyed table")
    i.add_argument("--bootstrap-servers", required=True)
    i.add_argument("--topics", default=",".join(DEFAULT_TOPICS))
    i.add_argument("--table", required=True)
    i.add_argument("--audit", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--quarantine")
    i.add_argument("--interval", default="10 seconds")
    i.add_argument("--max-offsets-per-trigger", type=int)
    i.add_argument("--audit-files-per-batch", type=int, default=8)
    i.add_argument("--compact-every", type=int, default=360)

    b = sub.add_parser("backfill", help="rebuild the keyed carrier-info table from a retained log")
    b.add_argument("--log", required=True)
    b.add_argument("--table", required=True)

    k = sub.add_parser("compact", help="publish the keyed site-count table as a snapshot")
    k.add_argument("--table", required=True)
    k.add_argument("--snapshot", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"sitelens-{args.command}").getOrCreate()
    if args.command == "site-counts":
        _, report = site_counts_report(spark, args.extract, args.output)
        logging.info("wrote %d rows to %s", report.rows, report.path)
    elif args.command == "coordinates":
        _, report = carrier_coordinates_report(spark, args.extract, args.output, args.carrier)
        logging.info("wrote %d rows to %s", report.rows, report.path)
    elif args.command == "ingest":
        source = kafka_stream(
            spark,
            args.bootstrap_servers,
            [t for t in args.topics.split(",") if t],
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
        job = CarrierInfoIngest(
            spark,
            args.table,
            args.audit,
            args.checkpoint,
            quarantine_path=args.quarantine,
            compact_every=args.compact_every,
            audit_files_per_batch=args.audit_files_per_batch,
        )
        job.start(source, {"processingTime": args.interval}).awaitTermination()
    elif args.command == "backfill":
        backfill_carrier_info(spark, read_log(spark, args.log), args.table)
    elif args.command == "compact":
        compact_keyed_table(sitecount_table(spark, args.table), args.snapshot)


if __name__ == "__main__":
    main()
