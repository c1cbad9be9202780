"""Tests for the content-addressed archive. All pages, records and data corruption are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perturbspark.errors import InvalidInputError, MissingInputError, OutputExistsError
from perturbspark.llm import archive, jobs, jobs_sql
from perturbspark.llm.archive import ContentArchive, build_page_index
from perturbspark.llm.warc import read_warc_files, split_records, write_warc_files
from tests.support import assert_same_table, to_sorted_rows, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"


def record(block, content_type=b"application/http; msgtype=response", note=b""):
    header = b"WARC/1.0\r\nX-Note:  %s\r\ncontent-type: %s\r\ncontent-length:%d" % (
        note,
        content_type,
        len(block),
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


RECORDS = [
    record(
        b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n" + BINARY_PAYLOAD, note="é".encode()
    ),
    *[record(b"HTTP/1.0 404 Gone\r\n\r\n" + BINARY_PAYLOAD, note=b"\xfe")] * 2,
    record(BINARY_PAYLOAD, b"image/png"),
    record(b"HTTP/1.1 204 Nothing\r\n\r\n"),
    record(b"HTTP header without an end"),
    record(b""),
]


def read_stored_payloads(archive_dir):
    return sorted(pq.read_table(f"{archive_dir}/payloads")["payload"].to_pylist())


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_page_round_trip_resolves_revisit_records(
    spark, table, cluttered, configure, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1" * 100_000
    rows = [
        (1, "a", large),
        (1, "a", large),
        (None, "b", large),
        (3, "c\r\nWARC-Type: forged", large),
    ]
    rows += [
        (4, None, small),
        (5, "ü", small),
        (6, "f", None),
        (7, "g", ""),
        (8, "h", huge),
    ]
    content_archive = ContentArchive(spark, f"{tmp_path}/archive")
    content_archive.store_pages(cluttered(table(rows, PAGES_SCHEMA)))

    def get_size_and_digest(html):
        return len(html.encode()), hashlib.sha1(html.encode()).hexdigest()

    assert to_sorted_rows(
        build_page_index(content_archive.records()).drop("record_id")
    ) == [
        (None, *get_size_and_digest(large), "revisit", 3, "b"),
        (1, *get_size_and_digest(large), "revisit", 3, "a"),
        (3, *get_size_and_digest(large), "response", None, "c%0D%0AWARC-Type: forged"),
        (4, *get_size_and_digest(small), "response", None, "about:blank"),
        (5, *get_size_and_digest(small), "response", None, "ü"),
        (6, *get_size_and_digest(""), "response", None, "f"),
        (7, *get_size_and_digest(""), "response", None, "g"),
        (8, *get_size_and_digest(huge), "response", None, "h"),
    ]
    assert read_stored_payloads(content_archive.folder) == sorted(
        html.encode() for html in (large, small, huge)
    )


def test_warc_round_trip_preserves_record_bytes(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS[:3]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS[3:])))
    content_archive = ContentArchive(spark, f"{tmp_path}/archive")
    content_archive.store_records(read_warc_files(spark, f"{tmp_path}/*.warc*"))
    assert read_stored_payloads(content_archive.folder) == [
        BINARY_PAYLOAD,
        b"HTTP header without an end",
    ]
    write_warc_files(
        content_archive.records(), f"{tmp_path}/export", records_per_file=2
    )
    exported = read_warc_files(spark, f"{tmp_path}/export").collect()
    assert sorted(bytes(row.record) for row in exported) == sorted(RECORDS)


def test_detects_corrupt_payloads_and_records(spark, table, tmp_path):
    content_archive = ContentArchive(spark, f"{tmp_path}/archive")
    content_archive.store_records(table([(RECORDS[0],), (None,)], "record binary"))
    for path in (tmp_path / "archive/payloads").glob("*.parquet"):
        payload_table = pq.read_table(path)
        pq.write_table(
            payload_table.set_column(
                1,
                "payload",
                pa.array([BINARY_PAYLOAD[::-1]] * len(payload_table), pa.binary()),
            ),
            path,
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        content_archive.records().collect()
    with pytest.raises(Exception, match="malformed WARC record"):
        split_records(table([(RECORDS[0] + b"\r\n\r\n",)], "record binary")).collect()
    (tmp_path / "cut.warc").write_bytes(RECORDS[0][:-9])
    with pytest.raises(Exception, match="cut.warc has a record that is not as long"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_rejects_content_address_collisions(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda payload: F.substring(payload, 1, 1))
    content_archive = ContentArchive(spark, f"{tmp_path}/archive")
    with pytest.raises(InvalidInputError, match="share an address"):
        content_archive.store_pages(
            table(
                [(1, "a", "same start"), (2, "b", "same start, other end")],
                PAGES_SCHEMA,
            )
        )
    with pytest.raises(MissingInputError):
        content_archive.records()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, table, tmp_path):
    content_archive = ContentArchive(spark, f"{tmp_path}/archive")
    content_archive.store_pages(table([], PAGES_SCHEMA))
    assert build_page_index(content_archive.records()).isEmpty()
    with pytest.raises(OutputExistsError):
        content_archive.store_pages(table([], PAGES_SCHEMA))


def test_archive_pages_matches_reference_sql(spark, sample_data):
    expected = run_sql(jobs_sql.PAGE_RECORDS_SQL, sample_data)
    assert_same_table(
        jobs.archive_pages(spark, sample_data).select(expected.column_names), expected
    )
