"""Command-line entry for the batch jobs.

    python -m cardlake transform-batch --landing L --processed P --status-log S --job-id 5a5a5
    python -m cardlake transform-pending --landing L --processed P --status-log S
    python -m cardlake stream-reports --landing L --processed P --checkpoint C [--status-log S --keep-running]
    python -m cardlake extract-batch --pools T --landing L --status-log S --job-id 0fa1c [--spec F --rows N --seed K --year Y]

Paths are folders every executor can reach. The session's
``spark.checkpoint.dir`` must name such a folder too.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from cardlake.plans import batches
from cardlake.session import build_session
from cardlake.sources.tables import value_pools
from cardlake.streaming import jobs


def print_rows(df: DataFrame) -> None:
    """Every row of a job's result, one per line."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("transform-batch", help="run, save and record the ten reports of one batch")
    pending = sub.add_parser("transform-pending", help="transform every batch whose job is EXTRACTED")
    extract = sub.add_parser("extract-batch", help="fabricate and land one batch")
    stream = sub.add_parser("stream-reports", help="keep the reports of landed batches current as files land")
    stream.add_argument("--checkpoint", required=True, help="folder for the stream's progress")
    stream.add_argument("--keep-running", action="store_true", help="look for new files every 30 seconds")
    for p in (one, pending, extract, stream):
        p.add_argument("--landing", required=True, help="root of the job_id=<id> batch folders")
    for p in (one, pending, extract, stream):
        p.add_argument("--status-log", required=p is not stream, help="status change-log table")
    for p in (one, pending, stream):
        p.add_argument("--processed", required=True, help="root of the saved reports")
    for p in (one, extract):
        p.add_argument("--job-id", required=True)
    extract.add_argument("--pools", required=True, help="folder holding value_pools.parquet")
    extract.add_argument("--spec", help="JSON file with the fields to land, if not the usual 14")
    extract.add_argument("--rows", type=int, default=1_000_000)
    extract.add_argument("--seed", type=int, default=0)
    extract.add_argument("--year", type=int, default=2026)
    args = parser.parse_args(argv)

    spark = build_session("cardlake-" + args.command)
    if args.command == "transform-batch":
        print_rows(batches.transform_batch(spark, args.landing, args.processed, args.status_log, args.job_id))
    elif args.command == "transform-pending":
        print_rows(batches.transform_pending_batches(spark, args.landing, args.processed, args.status_log))
    elif args.command == "stream-reports":
        landed = jobs.landed_csv_stream(spark, args.landing)
        once = not args.keep_running
        jobs.incremental_reports(
            landed, args.landing, args.processed, args.checkpoint, once, log_path=args.status_log
        ).awaitTermination()
        print_rows(batches.read_manifest(spark, args.processed))
    else:
        pools = value_pools(spark, args.pools)
        landed = batches.extract_batch(
            spark, pools, args.landing, args.status_log, args.job_id,
            n=args.rows, seed=args.seed, year=args.year, spec_path=args.spec,
        )
        print_rows(landed.groupBy("job_id").count())
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
