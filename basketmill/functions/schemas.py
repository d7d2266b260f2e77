"""Schema validation and construction helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise ``ValueError`` if required columns are missing, listing missing and actual columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks the columns {missing}; found {df.columns}")


def require_items(df: DataFrame, label: str) -> None:
    """Raise ``ValueError`` with the actual schema unless ``df`` has ``items array<string>``."""
    if dict(df.dtypes).get("items") != "array<string>":
        actual_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in df.dtypes
        )
        raise ValueError(
            f"{label} needs a column items array<string>; found: {actual_schema}"
        )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def build_output_schema(
    df: DataFrame, keep: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a kernel's output schema: the ``keep`` columns followed by the ``extra_ddl`` fields."""
    return StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(extra_ddl)]
    )
