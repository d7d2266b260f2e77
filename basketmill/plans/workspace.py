"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketmill.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the context's checkpoint directory.

    Only a local-mode session may leave both unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="basketmill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if (folders := _scratch_folders.get(None)) is not None:
        folders.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Suits large tables read repeatedly or by column."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    _scratch_folders.get([]).append(path)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def release_shuffles(frame: DataFrame) -> None:
    """Delete the shuffle files of ``frame`` from the executors once it has been materialized.

    Spark otherwise keeps them until a later garbage collection. Rerunning ``frame`` recomputes them.
    """
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only what ``materialize`` and ``materialize_as_parquet`` wrote in this context.

    Use this for jobs that write their final output elsewhere.
    """
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            files.delete_folder(spark, folder)
