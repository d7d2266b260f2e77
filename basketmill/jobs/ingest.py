"""Ingestion jobs that accept valid rows and quarantine invalid rows with a reason."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmill.operators.binning import N_BINS
from basketmill.operators.validation import diagnose_transactions
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.workspace import materialize
from basketmill.sources.raw_lines import (
    parse_feature_lines,
    parse_summary_lines,
    parse_summary_headers,
)
from basketmill.sources.tables import write_table

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The ``outcome=accepted`` and ``outcome=set_aside`` partitions written by an ingest job."""

    accepted: DataFrame
    set_aside: DataFrame


def ingest_features(
    lines: DataFrame, columns: Sequence[str], output_path: str
) -> IngestResult:
    """Write valid feature lines as a typed table; quarantine the rest with raw text and status."""
    parsed = parse_feature_lines(lines, columns)
    parsed = parsed.withColumn("line", F.expr("IF(status = 'ok', NULL, line)"))
    valid, invalid = _write_by_outcome(parsed, "status = 'ok'", output_path)
    return IngestResult(
        valid.drop("line", "status"), invalid["file_id", "line_no", "line", "status"]
    )


def ingest_summaries(lines: DataFrame, report_path: str) -> DataFrame:
    """Report files with missing required columns, then parse the run summary lines."""
    headers = materialize(parse_summary_headers(lines))
    invalid_headers = headers.where("size(missing) > 0").selectExpr(
        "file_id", "missing", "names AS found"
    )
    if n_files := write_table(invalid_headers, report_path).count():
        log.info(
            "%d summary files lack a required column; see %s", n_files, report_path
        )
    return parse_summary_lines(lines, headers)


def validate_transactions(
    transactions: DataFrame,
    features: Sequence[str],
    output_path: str,
    n_bins: int = N_BINS,
) -> IngestResult:
    """Write rows with exactly one valid token per feature; quarantine others with a ``reason``."""
    diagnosed = diagnose_transactions(
        repartition_if_small(transactions), features, n_bins
    )
    valid, invalid = _write_by_outcome(diagnosed, "reason IS NULL", output_path)
    return IngestResult(valid.drop("reason"), invalid)


def _write_by_outcome(df: DataFrame, valid_condition: str, path: str) -> IngestResult:
    outcome = F.expr(f"IF({valid_condition}, 'accepted', 'set_aside')")
    stored = write_table(
        df.withColumn("outcome", outcome), path, partition_by=["outcome"]
    )
    partitions = (
        stored.where(F.col("outcome") == name).drop("outcome")
        for name in IngestResult._fields
    )
    return IngestResult(*partitions)
