"""Date truncation and filtering expressions.

Timestamps are cast to dates first, so the session time zone has no effect on timestamps without
a time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketmill.functions.literals import in_list_sql


def week_start(time_column: Column | str) -> Column:
    """Return the Monday on or before ``time_column``."""
    return F.trunc(F.to_date(time_column), "week")


def month_start(time_column: Column | str) -> Column:
    """Return the first day of the month containing ``time_column``."""
    return F.trunc(F.to_date(time_column), "month")


def is_in_days(date_column: str, epoch_days: Iterable[int]) -> Column:
    """Test whether a date column is in ``epoch_days``, in a form that allows predicate pushdown."""
    return F.expr(
        in_list_sql(
            date_column, (f"date_from_unix_date({day})" for day in sorted(epoch_days))
        )
    )
