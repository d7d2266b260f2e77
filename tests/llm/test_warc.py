import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from basketmill.llm import warc
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(warc_type: str, block: bytes, extra_headers: str = "") -> bytes:
    """Build a synthetic WARC record, formatted as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-TYPE: {warc_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    record("warcinfo", b"software: made up\r\n"),
    record("resource", bytes(range(256)) * 9000, "WARC-Target-URI: a\r\n  folded\r\n"),
    record("metadata", b""),
    record("resource", record("resource", b"an archive inside an archive")),
]


def round_trip(spark, pages, folder):
    warc.write_pages(pages, f"{folder}/whole")
    warc.normalize(spark, f"{folder}/whole", f"{folder}/indexed")
    return warc.records_to_pages(warc.read_records(spark, f"{folder}/indexed"))


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path, either_path):
    small, large = "x" * 99, "é" * 50
    htmls = [
        small,
        small,
        large,
        large,
        large,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(i - 3, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[2],
        rows[4],
        (None, None, large),
        (None, "a b\r\nWARC-Type: x", "alone"),
    ]
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != -1
        record_fields = (
            ("revisit", -1, None) if is_revisit else ("response", None, html or "")
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields
        ] += 1
    pages = round_trip(
        spark,
        with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)),
        tmp_path / "a b%é",
    )
    assert collect_row_counts(pages.drop("url")) == expected
    null_id_urls = pages.where("page_id IS NULL").select("url")
    assert collect_row_counts(null_id_urls).keys() == {
        ("about:blank",),
        ("a%20bWARC-Type:%20x",),
    }


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    [manifest_row] = warc.normalize(
        spark, str(tmp_path / "in.warc.gz"), str(tmp_path / "out")
    ).collect()
    assert (manifest_row.n_records, manifest_row.damage) == (4, None)
    data = (tmp_path / "out" / manifest_row.archive).read_bytes()
    index_lines = (
        (tmp_path / "out" / f"{manifest_row.archive}.idx").read_text().splitlines()
    )
    byte_ranges = [
        (entry["offset"], entry["length"]) for entry in map(json.loads, index_lines)
    ]
    assert [
        zlib.decompress(data[offset : offset + length], 31)
        for offset, length in byte_ranges
    ] == RECORDS
    assert gzip.decompress(data) == b"".join(RECORDS)

    filtered_index = warc.read_index(spark, str(tmp_path / "out")).where(
        "uri = 'a folded'"
    )
    [result] = warc.read_records(spark, str(tmp_path / "out"), filtered_index).collect()
    assert (result.headers["warc-type"], result.payload) == (
        "resource",
        bytes(range(256)) * 9000,
    )


def test_corrupt_archives_fail_the_job_unless_salvage_is_enabled(spark, tmp_path):
    # Each archive is deliberately corrupted after its first record.
    corrupt_archives = {
        "cut": gzip.compress(b"".join(RECORDS))[:3000],
        "short": gzip.compress(RECORDS[0] + RECORDS[1][:500]),
        "noise": gzip.compress(RECORDS[0] + b"noise\r\n"),
        "unsized": gzip.compress(
            RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
    }
    (tmp_path / "in").mkdir()
    for name, data in corrupt_archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="is damaged after 1 records"):
        warc.normalize(spark, f"{tmp_path}/in", f"{tmp_path}/failed")
    with pytest.raises(FileNotFoundError, match="no finished run"):
        warc.read_records(spark, f"{tmp_path}/failed")
    manifest = warc.normalize(spark, f"{tmp_path}/in", f"{tmp_path}/out", salvage=True)
    assert collect_row_counts(
        manifest.selectExpr("n_records", "damage IS NOT NULL")
    ) == {(1, True): 4}
    assert warc.read_records(spark, f"{tmp_path}/out").count() == 4
    with pytest.raises(FileExistsError):
        warc.normalize(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        round_trip(spark, create_local_df(spark, [], PAGE_SCHEMA), tmp_path).count()
        == 0
    )
