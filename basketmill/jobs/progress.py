"""Progress tracking for resumable jobs."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from basketmill.sources import files

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track completed steps with records written atomically to ``<folder>/_progress``.

    The first run stores its settings. A later run with different settings or a changed input
    is rejected to avoid mixing incompatible results.
    """

    def __init__(self, spark: SparkSession, folder: str, input_path: str, **settings):
        self.spark = spark
        self.folder = f"{folder}/_progress"
        input_fingerprint = {"path": input_path, **files.fingerprint(spark, input_path)}
        self.settings = {"input": input_fingerprint, **settings}
        files.pin_settings(spark, f"{self.folder}/settings.json", self.settings)

    def run(
        self,
        step: str,
        step_fn: Callable[[], dict | None],
        output_path: str | None = None,
        after: str | None = None,
    ) -> dict:
        """Return the record for ``step``, calling ``step_fn`` unless a valid record exists.

        A record is valid if the Spark output at ``output_path`` is complete and was built from the
        latest attempt of the upstream step ``after``. Each attempt is numbered before it starts,
        invalidating the old record and, in turn, all downstream records, even if the attempt fails.
        """
        upstream_attempt = self._attempt(after) if after else None
        record = self.record(step)
        is_complete = output_path is None or files.is_write_complete(
            self.spark, output_path
        )
        if record is not None and record["source"] == upstream_attempt and is_complete:
            log.info("reusing step %s", step)
            return record
        log.info("running step %s", step)
        files.commit_text(
            self.spark, self._path(step, self._attempt(step) + 1, "started"), ""
        )
        record = {"source": upstream_attempt, **(step_fn() or {})}
        self.finish(step, record)
        return record

    def record(self, step: str) -> dict | None:
        """Return the record for the latest attempt of ``step``, or None if it has not finished."""
        path = self._path(step, self._attempt(step))
        is_finished = files.exists(self.spark, path)
        return json.loads(files.read_text(self.spark, path)) if is_finished else None

    def finish(self, step: str, record: dict) -> None:
        files.commit_text(
            self.spark, self._path(step, self._attempt(step)), json.dumps(record)
        )

    def _attempt(self, step: str) -> int:
        attempt = 0
        while files.exists(self.spark, self._path(step, attempt + 1, "started")):
            attempt += 1
        return attempt

    def _path(self, step: str, attempt: int, extension: str = "json") -> str:
        return f"{self.folder}/{step}.{attempt}.{extension}"
