"""Readers and writers for run summaries and dataset statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from basketmill.functions.literals import quoted
from basketmill.operators.sweep import SupportRun, build_summary_table
from basketmill.sources import files

# The CSV headers of a run summary and of a tagged run table.
SUMMARY_HEADER = "minSup,m_rows,minCount,freq_itemsets_k<=2,time_sec"
TAGGED_HEADER = "frequent_itemsets,m,min_count,min_sup,tag,time_sec"

# Maps each summary column to its data type and its aliases in those headers.
SUMMARY_COLUMNS = {
    "min_sup": ("double", ("min_sup", "minSup")),
    "m_rows": ("bigint", ("m_rows", "m")),
    "min_count": ("bigint", ("min_count", "minCount")),
    "n_itemsets": ("bigint", ("freq_itemsets_k<=2", "frequent_itemsets")),
    "time_sec": ("double", ("time_sec",)),
    "cores": ("bigint", ("cores",)),
    "tag": ("string", ("tag",)),
}
REQUIRED_COLUMNS = ("min_sup", "time_sec")


def write_summary(
    spark: SparkSession,
    runs: Iterable[SupportRun],
    path: str,
    digits: int | None = None,
) -> None:
    """Write a single CSV file sorted by support, rounding times to ``digits`` decimals if given."""
    rows = [
        (
            run.min_sup,
            run.m_rows,
            run.min_count,
            run.n_itemsets,
            _round_seconds(run, digits),
        )
        for run in runs
    ]
    _write_csv(spark, SUMMARY_HEADER, sorted(rows), path)


def write_tagged_runs(
    spark: SparkSession, runs: Iterable[SupportRun], run_name: str, folder: str
) -> DataFrame:
    """Overwrite ``folder`` with the runs as one CSV part file, and return them as a DataFrame."""
    runs_df = (
        build_summary_table(spark, runs, run_name)
        .withColumnsRenamed({"m_rows": "m", "n_itemsets": "frequent_itemsets"})
        .select(*TAGGED_HEADER.split(","))
    )
    files.require_replaceable(spark, folder)
    runs_df.coalesce(1).write.csv(folder, mode="overwrite", header=True)
    return runs_df


def read_summary(
    spark: SparkSession, path: str, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Read a plain, tagged or core-scaling summary, normalizing columns to ``SUMMARY_COLUMNS``.

    Raises if the file or a required column is missing. Unparseable values become null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no run summary at {path}")
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    cast_exprs = {}
    for name, (data_type, aliases) in SUMMARY_COLUMNS.items():
        if matches := [column for column in raw_df.columns if column in aliases]:
            cast_exprs[name] = (
                f"try_cast({quoted(matches[0])} AS {data_type}) AS {name}"
            )
    if missing := [name for name in required_columns if name not in cast_exprs]:
        raise ValueError(f"{path} lacks the columns {missing}; found {raw_df.columns}")
    return raw_df.selectExpr(*cast_exprs.values())


def write_statistics(
    spark: SparkSession,
    profile: Row,
    path: str,
    dataset: str,
    n_bins: int,
    rel_error: float,
) -> None:
    """Write the statistics of an encoded dataset as six ``key=value`` lines."""
    encoding = f"quantile_bins={n_bins}, relError={rel_error}"
    entries = {"dataset": dataset, **profile.asDict(), "encoding": encoding}
    lines = (
        f"{key}={'' if value is None else value}\n" for key, value in entries.items()
    )
    files.write_text(spark, path, "".join(lines))


def _round_seconds(run: SupportRun, digits: int | None) -> float:
    return run.time_sec if digits is None else round(run.time_sec, digits)


def _write_csv(spark: SparkSession, header: str, rows: list[tuple], path: str) -> None:
    lines = [header, *(",".join(map(str, row)) for row in rows)]
    files.write_text(spark, path, "\n".join(lines) + "\n")
