"""Command line for the end-to-end jobs.

    python -m marquee catalog-report   INPUT_CSV  OUTPUT_DIR
    python -m marquee catalog-ingest   INPUT_CSV  TABLE_DIR  QUARANTINE_DIR
    python -m marquee docs-report      INPUT_JSON OUTPUT_DIR
    python -m marquee docs-ingest      INPUT_JSON TABLE_DIR
    python -m marquee manifest-report  INPUT_CSV  OUTPUT_DIR
    python -m marquee train            CLEAN_CSV  OUTPUT_DIR
    python -m marquee ratings-merge    DELIVERIES TABLE_DIR
    python -m marquee ratings-stream   DELIVERIES TABLE_DIR TOTALS_DIR CHECKPOINT_DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings apply. ``--overwrite`` replaces existing outputs; ``--continuous`` keeps the
stream running instead of processing what is there and stopping.
"""

from __future__ import annotations

import argparse
import sys

JOBS = {
    "catalog-report": 2,
    "catalog-ingest": 3,
    "docs-report": 2,
    "docs-ingest": 2,
    "manifest-report": 2,
    "train": 2,
    "ratings-merge": 2,
    "ratings-stream": 4,
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m marquee", description="Run a marquee job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    parser.add_argument("--continuous", action="store_true", help="keep a stream running")
    args = parser.parse_args(argv)
    if len(args.paths) != JOBS[args.job]:
        parser.error(f"{args.job} takes {JOBS[args.job]} paths")
    return args


def run(args: argparse.Namespace, spark) -> None:
    from marquee import streaming
    from marquee.plans import catalog, docs, manifest, ratings

    mode = "overwrite" if args.overwrite else "errorifexists"
    p = args.paths
    if args.job == "catalog-report":
        catalog.run_catalog_job(spark, p[0], p[1], mode=mode).show(truncate=False)
    elif args.job == "catalog-ingest":
        catalog.ingest_catalog(spark, p[0], p[1], p[2], mode=mode)
    elif args.job == "docs-report":
        docs.run_docs_job(spark, p[0], p[1], mode=mode).show(truncate=False)
    elif args.job == "docs-ingest":
        docs.ingest_docs(spark, p[0], p[1], mode=mode)
    elif args.job == "manifest-report":
        print(manifest.run_manifest_job(spark, p[0], p[1], mode=mode).count(), "clean rows")
    elif args.job == "train":
        manifest.run_training_job(spark, p[0], p[1], mode=mode).show(truncate=False)
    elif args.job == "ratings-merge":
        print(ratings.merge_delivery_folder(spark, p[0], p[1]).count(), "events in the table")
    elif args.job == "ratings-stream":
        query = streaming.start_counts(spark, p[0], p[1], p[2], p[3], available_now=not args.continuous)
        query.awaitTermination()
        streaming.latest_totals(spark, p[2]).show()


def main(argv: list[str] | None = None) -> None:
    args = parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    run(args, SparkSession.builder.appName(f"marquee {args.job}").getOrCreate())


if __name__ == "__main__":
    main()
