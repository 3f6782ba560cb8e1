"""Command line: ``python -m marquee <command>`` (or ``spark-submit`` with this module).

Commands:
  report CATALOG_DIR OUTPUT_DIR [--persist]   profile, clean, answer the 45 questions, write CSV
  stage DUMP_DIR CATALOG_DIR [--partitions N] convert the seven dumps to Parquet tables
  run JOB CATALOG_DIR OUTPUT_DIR              run one job and write its rows as Parquet

The session comes from the environment (``spark-submit`` settings or defaults); set
``spark.checkpoint.dir`` to shared storage for jobs that keep state.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.catalog import DUMP_FILE_NAMES, Catalog
from marquee.plans.report import catalog_report
from marquee.sources.tsv import stage_catalog_tables


def _job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and name not in {"catalog_job", "Catalog", "Callable", "Job"}
        and getattr(value, "__module__", "").startswith("marquee")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description="Film and TV catalog analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    rep = commands.add_parser("report", help="profile, clean and answer every question as CSV")
    rep.add_argument("catalog_dir")
    rep.add_argument("output_dir")
    rep.add_argument("--persist", action="store_true", help="keep the tables in memory for the run")
    stage = commands.add_parser("stage", help="convert the seven dumps into Parquet tables")
    stage.add_argument("dump_dir")
    stage.add_argument("catalog_dir")
    stage.add_argument("--partitions", type=int, default=None)
    run = commands.add_parser("run", help="run one job and write its rows as Parquet")
    run.add_argument("job", choices=_job_names())
    run.add_argument("catalog_dir")
    run.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    if args.command == "report":
        catalog_report(Catalog.from_parquet(spark, args.catalog_dir), args.output_dir, persist=args.persist).show(
            45, truncate=False
        )
    elif args.command == "stage":
        folder = args.dump_dir.rstrip("/")
        dumps = {name: f"{folder}/{file}" for name, file in DUMP_FILE_NAMES.items()}
        stage_catalog_tables(spark, dumps, args.catalog_dir, partitions=args.partitions).show()
    else:
        getattr(jobs, args.job)(spark, args.catalog_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
