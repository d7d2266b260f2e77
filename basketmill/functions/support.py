"""Minimum support validation and conversion to count thresholds."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default support thresholds for sweeps and for jobs that mine at a single support.
SUPPORTS = (0.001, 0.002, 0.003, 0.004, 0.005)
MIN_SUP = 0.005


def validate_support(min_sup: float) -> float:
    """Return ``min_sup`` as a float, or raise if it is not a share between 0 and 1."""
    if not 0 <= min_sup <= 1:
        raise ValueError(f"a support must lie between 0 and 1, not {min_sup!r}")
    return float(min_sup)


def pruning_support(min_sup: float) -> float:
    """Return a pruning threshold just below ``min_sup`` to allow for floating-point rounding."""
    return validate_support(min_sup) * (1 - 1e-9)


def ordered_supports(supports: Iterable[float]) -> list[float]:
    """Validate and deduplicate a sweep's supports, and return them in ascending order."""
    ordered = sorted({validate_support(min_sup) for min_sup in supports})
    if not ordered:
        raise ValueError("a sweep needs at least one support")
    return ordered


def min_count(min_sup: float, m_rows: int) -> int:
    """Return the minimum support count, ``ceil(min_sup * m_rows)``, using double precision."""
    return math.ceil(validate_support(min_sup) * m_rows)


def meets_min_support(
    min_sup: float, freq: str = "freq", m_rows: str = "m_rows"
) -> Column:
    """Test whether an itemset's count is positive and meets the ``min_count`` threshold."""
    return F.expr(
        f"{freq} >= greatest(1, ceil({validate_support(min_sup)!r}D * {m_rows}))"
    )


def exact_product_sql(left: str, right: str) -> str:
    """Build SQL to multiply two counts as decimals, as bigint overflows past three billion rows."""
    return f"(CAST({left} AS decimal(16, 0)) * CAST({right} AS decimal(16, 0)))"
