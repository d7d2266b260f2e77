"""Identifiers and literals for expressions that span hundreds of columns or values.

Every ``Column`` built in Python costs several calls into the JVM, so wide expressions are passed
whole, as SQL text or as a single JSON literal that Catalyst constant-folds.
"""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LITERAL_PATTERN = re.compile(r"[\w #.<=-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name so it parses as one identifier even with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(value: str) -> str:
    """Build a SQL string literal. Unsafe text is hex-encoded so parser settings cannot alter it."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS string)"


def in_list_sql(expression: str, literals: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for ``expression``, or ``false`` if ``literals`` is empty."""
    in_list = ", ".join(literals)
    return f"{expression} IN ({in_list})" if in_list else "false"


def double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into one ``array<double>``."""
    casts = ", ".join(f"CAST({quoted(name)} AS double)" for name in columns)
    return F.expr(f"CAST(array({casts}) AS array<double>)")


def array_literal(value: list, data_type: str) -> Column:
    """Convert a nested Python list to a single literal of the given array type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
