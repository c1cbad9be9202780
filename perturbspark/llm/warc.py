"""Read and write WARC (ISO 28500) files, representing records as binary columns.

A record consists of a head, a payload and two CRLFs. The head is the WARC header plus the HTTP header, if the
record has one.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perturbspark.files import require_path_absent
from perturbspark.runtime import register_module_by_value
from perturbspark.sources.parquet import required_input

register_module_by_value(__name__)

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

_BATCH_BYTES = 8 << 20


def header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a WARC or HTTP header, omitting null fields and percent-encoding line breaks in values."""

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    lines = [format_field(name, value) for name, value in fields.items()]
    return F.concat(F.concat_ws(LINE_END, F.lit(start_line), *lines), F.lit(BLANK_LINE))


def header_field(header: Column, name: str) -> Column:
    """Extract a header field by case-insensitive name, returning null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def join_record(head: Column, payload: Column) -> Column:
    """Concatenate the head, payload and terminator into a complete binary record."""
    return F.concat(head, payload, F.lit(BLANK_LINE.encode()))


def split_records(records: DataFrame) -> DataFrame:
    """Parse each non-null `record` into `warc_header` (string), `head` and `payload` (binary).

    `join_record` restores the original bytes. A record that does not match its Content-Length fails the job.
    """
    # ISO-8859-1 maps each byte to one character, so string offsets equal byte offsets.
    decoded = (
        records.select("record")
        .dropna()
        .withColumn("text", F.decode("record", "ISO-8859-1"))
    )
    parsed = decoded.select(
        "record",
        F.substring_index("text", BLANK_LINE, 1).alias("warc"),
        (F.length(F.substring_index("text", BLANK_LINE, 2)) + len(BLANK_LINE)).alias(
            "http_end"
        ),
    )
    record, warc = F.col("record"), F.col("warc")
    warc_end = F.length(warc) + len(BLANK_LINE)
    block_end = F.length(record) - len(BLANK_LINE)
    is_valid = (
        warc.startswith("WARC/")
        & (
            header_field(warc, "Content-Length").try_cast("long")
            == block_end - warc_end
        )
        & F.endswith(record, F.lit(BLANK_LINE.encode()))
    )
    has_http = header_field(warc, "Content-Type").startswith("application/http") & (
        F.col("http_end") <= block_end
    )
    error_message = F.concat(
        F.lit("malformed WARC record: "), F.substring(warc, 1, 200)
    )
    head_end = F.when(has_http, F.col("http_end")).otherwise(warc_end)
    return parsed.withColumn(
        "head_end", F.when(is_valid, head_end).otherwise(F.raise_error(error_message))
    ).select(
        F.make_valid_utf8(F.substring(record, 1, F.length(warc)).cast("string")).alias(
            "warc_header"
        ),
        F.substring(record, 1, "head_end").alias("head"),
        F.substring(record, F.col("head_end") + 1, block_end - F.col("head_end")).alias(
            "payload"
        ),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write each non-null `record` to gzipped WARC files in `output_dir`, which must not already exist."""
    require_path_absent(records.sparkSession, output_dir)
    # The text writer passes bytes through unchanged and restores the two trailing CRLFs via lineSep.
    body = F.substring("record", 1, F.length("record") - len(BLANK_LINE)).cast("string")
    writer = (
        records.filter(F.col("record").isNotNull())
        .select(body)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into a `record` column.

    A malformed file fails the job with an error that names it. Each task holds its raw file contents in memory and
    decompresses them a few records at a time.
    """
    with required_input(path):
        files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(_read_files, "record binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BytesIO(data := content.as_py())
            for record in _iter_records(
                gzip.open(stream) if data.startswith(b"\x1f\x8b") else stream,
                path.as_py(),
            ):
                records.append(record)
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, n_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(blank_line)
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not length_match:
            raise ValueError(f"{path} has no WARC header where a record should begin")
        body = stream.read(n_bytes := int(length_match[1]) + len(blank_line))
        if len(body) < n_bytes or not body.endswith(blank_line):
            raise ValueError(
                f"{path} has a record that is not as long as its header says"
            )
        yield header + body
