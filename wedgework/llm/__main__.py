"""Run a built-in corpus job: ``python -m wedgework.llm <job> <tables> --output <new folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wedgework.llm.jobs import JOBS
from wedgework.plans.scratch import ScratchScope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    job_help = "\n".join(
        f"{name:25}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "wedgework.llm",
        epilog=job_help.replace("``", ""),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("tables", help="folder that holds the <name>.parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("wedgework").getOrCreate()
    with ScratchScope() as scratch:
        jobs_by_name[args.job](spark, args.tables).write.parquet(args.output)
        scratch.sweep()


if __name__ == "__main__":
    main()
