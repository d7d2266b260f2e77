"""Run a corpus job on a data directory: ``python -m basketmill.llm JOB data_dir output_path``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketmill.llm import queries
from basketmill.plans.workspace import scratch
from basketmill.sources.tables import write_table

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_pages,
        queries.main_texts,
        queries.license_findings,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.document_fingerprints,
        queries.language_model_scores,
        queries.piece_round_trip,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "basketmill.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir", help="folder with documents, labels and pages as Parquet"
    )
    parser.add_argument("output_path", help="where the result is written as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"basketmill {args.job}").getOrCreate()
    with scratch(spark):
        write_table(JOBS[args.job](spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
