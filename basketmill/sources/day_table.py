"""A day-partitioned Parquet sink with exactly-once writes per load ID."""

from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.plans.partitioning import get_parallelism
from basketmill.sources import files
from basketmill.sources.load_log import LoadLog

_PARTITION_COLUMN = "unix_day"


class DayPartitionedTable(LoadLog):
    """A table partitioned by the non-null date column ``day``, as days since the Unix epoch.

    Appends, overwrites and reads open only the files in the affected partitions. Once a day has
    ``fan_in`` parts of the same generation, they are compacted into one using ``merge``, which
    must be associative.

    By default, large partitions are split across write tasks. Set ``small_days`` when partition
    sizes are bounded and file-open overhead dominates: days are then distributed across all cores,
    with each day written by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 8,
        small_days: bool = False,
    ):
        super().__init__(spark, path, fan_in)
        self.day = day
        self.merge = merge
        self.small_days = small_days

    def add(self, load_id: str, df: DataFrame) -> None:
        """Append ``df`` to the table unless ``load_id`` has already been committed."""
        self.replace_days(load_id, df, ())

    def replace_days(self, load_id: str, df: DataFrame, days: Collection[int]) -> None:
        """Drop the ``days`` partitions and append ``df``, skipping already committed loads."""
        if self.has(load_id):
            return
        commit = self._last_commit()
        self._require_same_columns(commit, df)
        retained_parts = self._folded(
            commit, [part for part in commit["parts"] if part["day"] not in days]
        )
        new_parts = [part | {"load": load_id} for part in self._write(df, 0)]
        self._commit(commit, load_id, [*retained_parts, *new_parts], df.schema)

    def newest_days(self) -> set[int]:
        """Return the days that received rows in the latest load."""
        commit = self._last_commit()
        return {
            part["day"]
            for part in commit["parts"]
            if part.get("load") == commit["load"]
        }

    def parts(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the stored rows for ``days`` (all days by default) without applying ``merge``."""
        commit = self._last_commit()
        return self._scan(
            commit, [p for p in commit["parts"] if days is None or p["day"] in days]
        )

    def _folded(
        self, commit: dict, parts: list[dict], generation: int = 0
    ) -> list[dict]:
        parts_per_day = Counter(
            part["day"] for part in parts if part["generation"] == generation
        )
        parts_to_compact, remaining_parts = [], []
        for part in parts:
            needs_compaction = (
                part["generation"] == generation
                and parts_per_day[part["day"]] >= self.fan_in
            )
            (parts_to_compact if needs_compaction else remaining_parts).append(part)
        if not parts_to_compact:
            return parts
        compacted_parts = self._write(
            self.merge(self._scan(commit, parts_to_compact)), generation + 1
        )
        return self._folded(
            commit, [*remaining_parts, *compacted_parts], generation + 1
        )

    def _write(self, df: DataFrame, generation: int) -> list[dict]:
        folder = self._new_folder()
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.unix_date(self.day))
        if self.small_days:
            partitioned_df = partitioned_df.repartition(
                get_parallelism(df), _PARTITION_COLUMN
            )
        else:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.parquet(
            self._part_path(folder), partitionBy=_PARTITION_COLUMN
        )
        return [
            {
                "folder": f"{folder}/{name}",
                "day": int(name.split("=")[1]),
                "generation": generation,
            }
            for name in files.list_names(self.spark, self._part_path(folder))
            if name.startswith(_PARTITION_COLUMN)
        ]
