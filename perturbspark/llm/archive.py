"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. `payloads` stores deduplicated payloads keyed by SHA-256. `heads` stores
each record's raw header bytes and payload address. Joining them reconstructs the original records byte for byte.

Addresses are verified on both write and read: payloads are deduplicated only if their bytes also match, and each
payload is rehashed when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark.errors import InvalidInputError, MissingInputError
from perturbspark.files import exists, write_text_atomically, require_path_absent
from perturbspark.llm.warc import header_block, header_field, join_record, split_records
from perturbspark.operators.joins import can_broadcast, broadcast_if_small
from perturbspark.runtime import Workspace, materialize
from perturbspark.sources.parquet import read_table, write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ContentArchive:
    """A write-once archive in `folder` that can only be read after the write has completed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder.rstrip("/")

    def store_records(self, records: DataFrame) -> None:
        """Store existing WARC records from the `record` column. Nulls are skipped and duplicates are preserved."""
        require_path_absent(self._spark, self.folder)
        parts = split_records(records).withColumn("address", _address(F.col("payload")))
        headers = write_table(
            parts.select("head", "address"), f"{self.folder}/heads", "zstd"
        )
        self._store_payloads(parts, headers)

    def store_pages(
        self, pages: DataFrame, min_revisit_bytes: int = 1000, date: str = UNKNOWN_DATE
    ) -> None:
        """Store a record for each row of `pages` (`page_id`, `url`, `html`), with the full HTML as its UTF-8 payload.

        Among pages sharing a payload of at least `min_revisit_bytes`, the one with the largest id is the `response`
        and the others are `revisit` records that refer to it. A null `html` becomes an empty payload, a null `url`
        becomes `about:blank`, and a null id is omitted from the header and ranks lowest. Rows are deduplicated on all
        three columns. Empty input produces an empty archive.
        """
        require_path_absent(self._spark, self.folder)
        payload = F.coalesce("html", F.lit("")).cast("binary")
        parts = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            _address(payload).alias("address"),
        )
        with Workspace() as workspace:
            payload_metadata = {
                "sha1": F.sha1("payload"),
                "n_bytes": F.length("payload"),
            }
            captures = workspace.store(
                parts.withColumns(payload_metadata).drop("payload")
            )
            headers = _build_record_headers(
                captures.distinct(), min_revisit_bytes, date, workspace
            )
            write_table(headers, f"{self.folder}/heads", "zstd")
            self._store_payloads(parts, captures)

    def records(self) -> DataFrame:
        """Reconstruct every stored `record`. The job fails if a payload is missing or does not match its hash."""
        if not exists(self._spark, f"{self.folder}/_COMPLETE"):
            raise MissingInputError(f"there is no complete archive at {self.folder}")
        headers = self._table("heads", "head")
        payloads = self._table("payloads", "payload")
        address = F.col("address")
        payload = F.col("payload")
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex(address))
        )
        verified = F.when(_address(payload) == address, payload).otherwise(
            integrity_error
        )
        with_payload = headers.filter(address.isNotNull()).join(
            payloads.hint("merge"), "address", "left"
        )
        header_only = headers.filter(address.isNull()).select(
            join_record(F.col("head"), F.lit(b"")).alias("record")
        )
        return with_payload.select(
            join_record(F.col("head"), verified).alias("record")
        ).union(header_only)

    def _table(self, name: str, column: str) -> DataFrame:
        return read_table(
            self._spark,
            f"{self.folder}/{name}",
            StructType.fromDDL(f"address binary, {column} binary"),
        )

    def _store_payloads(self, parts: DataFrame, addresses: DataFrame) -> None:
        """Deduplicate and write the payloads in `parts`. `addresses` is a stored table with their `address` column.

        If the duplicate addresses fit in a broadcast, only their payloads are shuffled; otherwise all payloads are
        shuffled once.
        """
        payloads = parts.select("address", "payload").filter(F.length("payload") > 0)
        address_counts = (
            addresses.filter(F.col("address").isNotNull()).groupBy("address").count()
        )
        with Workspace() as workspace:
            duplicate_addresses = workspace.store(
                address_counts.filter(F.col("count") > 1).select("address")
            )
            if can_broadcast(duplicate_addresses):
                deduplicated = payloads.join(
                    F.broadcast(duplicate_addresses), "address", "left_semi"
                ).distinct()
                distinct = payloads.join(
                    F.broadcast(duplicate_addresses), "address", "left_anti"
                ).union(deduplicated)
            else:
                distinct = payloads.distinct()
            stored = write_table(distinct, f"{self.folder}/payloads", "zstd")
        if stored.count() != address_counts.count():
            raise InvalidInputError(
                "two payloads share an address, or the input changed while it was being archived"
            )
        write_text_atomically(self._spark, f"{self.folder}/_COMPLETE", "")


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the records written by `ContentArchive.store_pages`, resolving each revisit to its response.

    Columns: `page_id`, `payload_bytes` and `payload_digest` (size and hex SHA-1 computed from the full payload),
    `record_type`, `refers_to` (the response's page id, for revisits), `url` and `record_id`.
    """
    header = F.col("warc_header")
    parsed = materialize(
        split_records(records).select(
            header_field(header, "Page-ID").cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            header_field(header, "WARC-Type").alias("record_type"),
            header_field(header, "WARC-Refers-To").alias("original"),
            header_field(header, "WARC-Target-URI").alias("url"),
            header_field(header, "WARC-Record-ID").alias("record_id"),
        )
    )
    responses = parsed.filter(F.col("original").isNull())
    revisits = parsed.filter(F.col("original").isNotNull())
    response_lookup = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    resolved = revisits.drop("payload_bytes", "payload_digest").join(
        response_lookup, "original", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
    )


def _address(payload: Column) -> Column:
    """Return the SHA-256 content address of a payload, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for a capture, so that task retries are idempotent."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "address")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_record_headers(
    captures: DataFrame, min_revisit_bytes: int, date: str, workspace: Workspace
) -> DataFrame:
    """Build the `head` and `address` of each capture's record. Revisits have no payload, so their address is null."""
    with_ids = captures.withColumn("record_id", _record_id())
    is_revisit_eligible = (F.col("n_bytes") >= min_revisit_bytes) & F.col(
        "address"
    ).isNotNull()
    latest = F.max(F.struct("page_id", "record_id"))["record_id"]
    groups = (
        with_ids.filter(is_revisit_eligible)
        .groupBy("address")
        .agg(latest.alias("response"), F.count("*").alias("n"))
    )
    responses = broadcast_if_small(
        workspace.store(groups.filter(F.col("n") > 1).drop("n"))
    )
    refers_to = F.nullif(F.col("response"), F.col("record_id"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("n_bytes"),
    }
    http_header = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": F.when(refers_to.isNotNull(), REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(refers_to.isNull(), F.col("n_bytes")).otherwise(0),
    }
    header = F.concat(header_block("WARC/1.1", warc_fields), http_header).cast("binary")
    payload_address = F.when(refers_to.isNull(), F.col("address"))
    return with_ids.join(responses, "address", "left").select(
        header.alias("head"), payload_address.alias("address")
    )
