"""Run the whole analysis over a folder of loan tables from the command line.

    python -m loanlab TABLES_DIR [--master MASTER]

Runs (or resumes) the five stages and prints the stage row counts and both
model comparisons. Stage outputs go under the session's checkpoint folder.
"""

from __future__ import annotations

import argparse

from loanlab.plans import jobs
from loanlab.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanlab", description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir", help="folder holding loans.parquet and loan_lenders.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        jobs.full_analysis_run(spark, args.tables_dir).show(truncate=False)
        jobs.regression_comparison_job(spark, args.tables_dir).show(truncate=False)
        jobs.classification_comparison_job(spark, args.tables_dir).show(truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
