"""Run one corpus job: `python -m outlay.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from outlay.llm import jobs
from outlay.session import build_session, tune_shuffle_partitions

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.simhash_groups,
        jobs.benchmark_contamination,
        jobs.license_findings,
        jobs.language_model_scores,
        jobs.token_counts,
        jobs.source_mix,
        jobs.packed_tokens,
        jobs.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m outlay.llm",
        description="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result and the job's files"
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(spark, options.data)
    spark.conf.set(jobs.OUTPUT_DIR_KEY, options.output)
    JOBS[options.job](spark, options.data).write.parquet(
        f"{options.output}/{options.job}"
    )


if __name__ == "__main__":
    main()
