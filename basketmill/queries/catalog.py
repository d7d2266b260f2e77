"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketmill.queries import (
    estimates,
    features,
    intake,
    pairs,
    patterns,
    predictions,
    runs,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            intake,
            features,
            pairs,
            patterns,
            runs,
            predictions,
            estimates,
            updates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
