"""Run a ready-made corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from railcast.llm.queries import JOBS
from railcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, reusing the active Spark session if there is one."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="railcast.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
