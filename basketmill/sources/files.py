"""Utilities for small text files (summaries, logs, markers) on the cluster's file system."""

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_SPARK_OUTPUT = (
    "{part-*,outcome=accepted,outcome=set_aside,_SUCCESS,_temporary,__magic*,.*.crc}"
)
# Hadoop option for a conditional write: the object store rejects the upload if the path exists.
_IF_ABSENT = "fs.option.create.conditional.overwrite"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    io_utils = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
    stream = fs.open(hadoop_path)
    try:
        return bytes(io_utils.toByteArray(stream)).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file, creating parent directories and overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _write_and_close(fs.create(hadoop_path, True), text)


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, failing if it already exists.

    Only one concurrent writer succeeds. This uses a conditional write where supported, a hard link
    on a mounted file system, and otherwise a rename, which never overwrites on HDFS. Storage with
    none of these guarantees requires a single writer at a time.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was committed by another writer")
    if fs.hasPathCapability(hadoop_path, _IF_ABSENT):
        _write_and_close(
            fs.createFile(hadoop_path).must(_IF_ABSENT, "true").build(), text
        )
        return
    temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )[1]
    try:
        _write_and_close(fs.create(temp_path, False), text)
        if not _publish(fs, temp_path, hadoop_path):
            raise FileExistsError(f"{path} was committed by another writer")
    finally:
        fs.delete(temp_path, False)


def pin_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Persist a job's settings on the first run, and raise if they differ on a later run."""
    settings_json = json.dumps(settings, sort_keys=True)
    if not exists(spark, path):
        commit_text(spark, path, settings_json)
    elif (stored_json := read_text(spark, path)) != settings_json:
        raise ValueError(
            f"{path} records {stored_json}, not {settings_json}; use another output folder"
        )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists and contains anything other than previous Spark output.

    Spark's overwrite mode deletes everything at the target, so this guards against mistyped paths.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        output_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            _SPARK_OUTPUT
        )
        if len(fs.listStatus(hadoop_path, output_filter)) < len(
            fs.listStatus(hadoop_path)
        ):
            raise FileExistsError(
                f"{path} holds more than earlier output; choose another path"
            )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on one the caller named and wrote in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, length, modificationTime)`` per data file for a file, directory or glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"no input at {path}")
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def fingerprint(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the file count, total size and a hash of the file metadata, for change detection."""
    digest_sql = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    stats_df = list_files(spark, path).selectExpr(
        "count(*) AS files", "sum(length) AS bytes", digest_sql
    )
    return stats_df.first().asDict()


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _publish(system, draft, location) -> bool:
    """Link or rename the temp file ``draft`` to ``location`` unless the target already exists.

    Local file systems try a hard link first, because a local rename would overwrite the target.
    """
    if system.getUri().getScheme() == "file":
        try:
            os.link(
                *(
                    system.makeQualified(path).toUri().getPath()
                    for path in (draft, location)
                )
            )
        except OSError:
            # Either the target exists or this mount does not support hard links.
            pass
        else:
            return True
    return not system.exists(location) and system.rename(draft, location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
