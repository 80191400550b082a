"""Run the reconciliation as a batch job.

    python -m remitmatch --data-dir <folder with the Parquet tables> --out <JSON folder>
    python -m remitmatch --invoices <csv> --payments <csv> --notes <jsonl> --out <JSON folder>

With ``spark-submit``, pass this file's path instead of ``-m remitmatch``.
The session is taken from the environment (``getOrCreate``); jobs that need
scratch space use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="remitmatch", description="Reconcile payments against invoices.")
    parser.add_argument("--data-dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--invoices", help="invoice CSV files (instead of --data-dir)")
    parser.add_argument("--payments", help="payment CSV files (instead of --data-dir)")
    parser.add_argument("--notes", help="notes JSON Lines files (instead of --data-dir)")
    parser.add_argument("--replies", help="optional Parquet table of rewriter replies")
    parser.add_argument("--out", required=True, help="output folder for the JSON records (replaced)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("remitmatch").getOrCreate()
    from remitmatch.plans.batch import reconcile_files
    from remitmatch.plans.reconcile import Reconciler
    from remitmatch.sources.sink import write_records_json

    if args.data_dir:
        write_records_json(Reconciler.from_dir(spark, args.data_dir).records(), args.out)
    elif args.invoices and args.payments and args.notes:
        replies = spark.read.parquet(args.replies) if args.replies else None
        reconcile_files(spark, args.invoices, args.payments, args.notes, args.out, replies)
    else:
        parser.error("give --data-dir, or --invoices, --payments and --notes")
    return 0


if __name__ == "__main__":
    sys.exit(main())
