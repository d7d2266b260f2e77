"""Write WARC 1.1 web archives, make them seekable, and read them by index.

An archive gzipped as a whole is not splittable: a single task must read it from the start.
``normalize`` decompresses it once, rewrites each record as a separate gzip member and stores the
offsets in a sidecar index. This allows random access to any record and lets any number of tasks
read the same file in parallel.

Tasks open archives through PyArrow, so their folders must be on a file system that it supports:
a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns
from basketmill.llm import batches
from basketmill.llm.documents import clean_text
from basketmill.plans.joins import join_lookup
from basketmill.sources import files

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, type string, id string, uri string"
)
MANIFEST_SCHEMA = "source string, archive string, n_records bigint, damage string"

_CRLF = "\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` to a new folder of whole-file gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the
    smallest page id become response records, and the rest become revisit records that refer to it.
    Null html is written as an empty payload and a null url as ``about:blank``. A null id is never
    treated as the smallest.
    """
    require_columns(pages, ["page_id", "url", "html"], "a page table")
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        _target_uri(F.col("url").cast("string")).alias("uri"),
        clean_text("html"),
    ).selectExpr("*", "sha2(html, 256) AS digest", "octet_length(html) AS n_bytes")
    originals = (
        payloads.where(f"n_bytes >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.expr("count(*) AS n_pages"))
        .where("n_pages > 1")
        .select("digest", "original")
    )
    records = join_lookup(payloads, originals, ["digest"], "left").select(
        _format_record(captured_at or datetime.now(UTC))
    )
    # These archives are read only once, so compression speed matters more than size.
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def normalize(
    spark: SparkSession, source: str, folder: str, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite the ``*.gz`` archives under ``source`` as seekable archives in a new ``folder``.

    Record bytes are preserved exactly. Each archive is streamed by one task, which holds one
    compressed record in memory at a time, and gets an index with one JSON line (``INDEX_SCHEMA``)
    per record. Files are moved to their final names only when complete, so tasks are safe to retry.
    A corrupt archive fails the job unless ``salvage`` is set, which keeps the records before the
    corruption and reports the error in the manifest.

    Returns the manifest (``MANIFEST_SCHEMA``).
    """
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} is already there; choose a new folder")
    inputs = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    rewrite = partial(
        _normalize_archive,
        folder=files.qualify_path(spark, folder),
        level=level,
        salvage=salvage,
    )
    schema = spark.createDataFrame([], MANIFEST_SCHEMA).schema

    def rewrite_batches(paths: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in paths:
            yield from map(rewrite, batch["path"].to_pylist())

    manifest_path = f"{folder}/manifest"
    uris = inputs.selectExpr("_metadata.file_path AS path")
    uris.mapInArrow(rewrite_batches, schema).write.parquet(manifest_path)
    return spark.read.schema(schema).parquet(manifest_path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalized folder, with one ``INDEX_SCHEMA`` row per record."""
    if not files.is_write_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no finished run of normalize")
    reader = spark.read.schema(INDEX_SCHEMA).options(
        mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return reader.json(folder)


def read_records(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read all records of a normalized folder, or only those listed in ``index``.

    Returns ``(archive, offset, headers, http_headers, payload)``. Header names are lowercased. For
    a record that is not an HTTP message, ``http_headers`` is empty and the payload is the whole
    content block.
    """
    locations = read_index(spark, folder) if index is None else index
    return locations.select("archive", "offset", "length").mapInArrow(
        partial(_fetch_batches, folder=files.qualify_path(spark, folder)),
        "archive string, offset bigint, headers map<string, string>, "
        "http_headers map<string, string>, payload binary",
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by ``write_pages`` back to page rows.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, html)``. For a
    response, the size and digest are computed from the payload. For a revisit, they are taken from
    the headers and ``html`` is null.
    """
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"

    def extract_page_id(field: str) -> Column:
        return F.regexp_extract(headers[field], r"^<urn:page:(-?\d+):", 1).try_cast(
            "bigint"
        )

    return records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        F.when(is_revisit, F.col("http_headers")["content-length"].cast("bigint"))
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.substring_index(headers["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        F.when(~is_revisit, F.col("payload").cast("string")).alias("html"),
    )


def _target_uri(url: Column) -> Column:
    """Sanitize a URL to prevent header injection."""
    sanitized = F.regexp_replace(F.regexp_replace(url, r"\p{Cntrl}", ""), " ", "%20")
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("about:blank"))


def _format_record(captured_at: datetime) -> Column:
    def format_header(name: str, *parts: Column | str) -> Column:
        """Return a header line, or null if any part is null so that ``concat_ws`` skips it."""
        return F.concat(
            *(F.lit(part).cast("string") for part in (f"{name}: ", *parts, _CRLF))
        )

    def format_record_id(id_col: str) -> Column:
        return F.expr(
            f"concat('<urn:page:', coalesce(string({id_col}), ''), ':', digest, '>')"
        )

    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        format_header("Content-Length", F.col("n_bytes")),
        F.lit(_CRLF),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat_ws(
        "",
        F.lit(f"WARC/1.1{_CRLF}"),
        format_header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", format_record_id("page_id")),
        format_header("WARC-Date", f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        format_header("WARC-Target-URI", F.col("uri")),
        format_header("WARC-Payload-Digest", "sha256:", F.col("digest")),
        format_header("WARC-Profile", F.when(is_revisit, profile)),
        format_header(
            "WARC-Refers-To", F.when(is_revisit, format_record_id("original"))
        ),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header("Content-Length", F.octet_length(block)),
        F.lit(_CRLF),
        block,
    )


def _normalize_archive(
    source: str, folder: str, level: int, salvage: bool
) -> pa.RecordBatch:
    """Normalize one archive and return its manifest row."""
    source_fs, source_path = _resolve_filesystem(source)
    target_fs, folder_path = _resolve_filesystem(folder)
    stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", posixpath.basename(source_path))
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    temp_path = f"{folder_path}/_draft-{uuid.uuid4().hex}"
    n_records, error_message = 0, None
    with (
        source_fs.open_input_stream(source_path, None, _CHUNK_BYTES) as compressed,
        target_fs.open_output_stream(temp_path, None, _CHUNK_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, None, _CHUNK_BYTES
        ) as index,
    ):
        try:
            for headers, member in _compress_records(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "type": headers.get("warc-type"),
                    "id": headers.get("warc-record-id"),
                    "uri": headers.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = f"after {n_records} records: {error}"
            if not salvage:
                raise ValueError(f"{source} is damaged {error_message}") from error
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{folder_path}/{name}{suffix}")
    row = [[source], [name], [n_records], pa.array([error_message], pa.string())]
    return pa.record_batch(row, ["source", "archive", "n_records", "damage"])


def _compress_records(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Compress each record of a decompressed stream, yielding its headers and gzip member."""
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        raw_headers = bytearray(line)
        while not line.isspace():
            line = stream.readline(_CHUNK_BYTES)
            if not line or len(raw_headers) > _CHUNK_BYTES:
                raise ValueError("a record's headers do not end")
            raw_headers += line
        headers = _parse_headers(raw_headers)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(raw_headers)]
        remaining = int(headers["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise ValueError(f"a record lacks its last {remaining} bytes")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _fetch_batches(
    places: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder_path = _resolve_filesystem(folder)
    rows = (row for batch in places for row in zip(*batch.to_pydict().values()))
    for name, locations in groupby(rows, itemgetter(0)):
        with filesystem.open_input_file(f"{folder_path}/{name}") as archive:
            for ranges in _group_adjacent_ranges(locations):
                start = ranges[0][0]
                data = archive.read_at(sum(size for _, size in ranges), start)
                members = (
                    data[offset - start : offset - start + size]
                    for offset, size in ranges
                )
                headers, http_headers, payloads = zip(*map(_parse_member, members))
                yield pa.record_batch(
                    {
                        "archive": [name] * len(ranges),
                        "offset": [offset for offset, _ in ranges],
                        "headers": pa.array(headers, _HEADERS_TYPE),
                        "http_headers": pa.array(http_headers, _HEADERS_TYPE),
                        "payload": pa.array(payloads, pa.binary()),
                    }
                )


def _group_adjacent_ranges(places: Iterable[tuple]) -> Iterator[list[tuple[int, int]]]:
    """Group contiguous ``(offset, length)`` ranges so that each group is fetched in one read."""
    ranges = []
    for _, offset, length in places:
        if ranges and (
            offset != sum(ranges[-1]) or offset - ranges[0][0] > batches.SLAB_BYTES // 4
        ):
            yield ranges
            ranges = []
        ranges.append((offset, length))
    yield ranges


def _parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    raw_headers, body = _split_message(zlib.decompress(member, _GZIP_WBITS))
    headers = _parse_headers(raw_headers)
    block = body[: int(headers["content-length"])]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, {}, block
    raw_http_headers, payload = _split_message(block)
    return headers, _parse_headers(raw_http_headers), payload


def _split_message(message: bytes) -> tuple[bytes, bytes]:
    raw_headers, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    return raw_headers, b"".join(body)


def _parse_headers(raw: bytes) -> dict[str, str]:
    """Parse the headers after the start line, unfolding lines and keeping the last duplicate."""
    lines = re.sub(
        r"\n[ \t]+", " ", raw.decode(errors="replace").replace("\r", "")
    ).split("\n")
    fields = (line.partition(":") for line in lines[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for ``uri``.

    PyArrow requires an ASCII URI and uses ``s3`` in place of Hadoop's ``s3a`` and ``s3n`` schemes.
    """
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(uri, safe="/:@%")))
