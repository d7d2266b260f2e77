"""Save and load fitted bin edges so that item encoding stays consistent across runs."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from basketmill.operators.binning import Bins, FeatureCuts
from basketmill.sources import files


def write_bins(spark: SparkSession, bins: Bins, path: str) -> None:
    """Write ``bins`` to a single JSON file. Doubles round-trip exactly, including infinities."""
    files.write_text(spark, path, json.dumps(asdict(bins), indent=1))


def read_bins(spark: SparkSession, path: str) -> Bins:
    payload = json.loads(files.read_text(spark, path))
    feature_cuts = (
        FeatureCuts(entry["feature"], entry["n_values"], tuple(entry["cuts"]))
        for entry in payload["fitted"]
    )
    return Bins(tuple(feature_cuts), payload["ties"])
