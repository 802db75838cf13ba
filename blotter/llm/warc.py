"""Read and write WARC archives with deduplicated payloads.

Only headers are shuffled by payload digest, to find each revisit's original response. Payloads are
shuffled by page, if at all, so even a payload shared by a third of the pages causes no skew.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.files import HadoopFileSystem
from blotter.llm.batches import (
    arrow_schema,
    to_record_batch,
    chunk_by_size,
    rows_of,
    split_batches,
)
from blotter.llm.corpus import null_to_empty, read_corpus
from blotter.llm.warc_format import (
    PAGE_ID_FIELD,
    compute_digest,
    build_warcinfo_record,
    build_page_record,
    iter_records,
)
from blotter.operators.joins import salted_join
from blotter.workspace import materialize, create_temp_folder

ARCHIVE_BYTES = 16 * 1024 * 1024

_RECORDS_SCHEMA = (
    "record_id string, record_type string, date string, url string, page_id bigint, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits. All headers are generated and dated
    ``captured_at`` (default: now). Record ids are derived from the content, so task retries produce
    identical output.

    Null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. A page with a
    null id is always a response. Duplicate rows produce identical records. Files roll over after
    the record that takes them past ``archive_bytes``, regardless of its size. Other columns are
    ignored, and empty input produces no records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    is_eligible = F.col("page_id").isNotNull() & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    headers = materialize(captures.where(is_eligible).drop("payload"))
    originals = headers.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original")
    )
    revisits = materialize(
        salted_join(headers.drop("url"), originals, ["digest"], "page_id")
        .where("page_id > original.page_id")
        .distinct()
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "payload") for row in rows_of(batch)
        )
        for records in chunk_by_size(
            (build_page_record(date, *row) for row in rows), len, archive_bytes
        ):
            content = b"".join([build_warcinfo_record(date, records[0]), *records])
            yield pa.record_batch({"archive": [_strip_final_null_byte(content)]})

    # Spark's text sink writes bytes unchanged and commits them safely on any file system. It always
    # appends a line separator, so use the gzip member's trailing null byte as that separator.
    files = (
        captures.join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "original")
        .mapInArrow(build_archives, "archive binary")
        .select(F.col("archive").cast("string"))
    )
    files.write.options(lineSep="\0", maxRecordsPerFile=1, compression="none").text(
        folder
    )
    HadoopFileSystem(pages.sparkSession, folder).change_suffix(
        folder, ".txt", ".warc.gz"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from WARC files under ``path``. Files are not split.

    Columns are ``record_id``, ``record_type``, ``date``, ``url``, ``page_id``, ``payload_digest``
    (Base32, no algorithm prefix), ``payload_bytes`` and ``payload``; the last two are null for
    revisits. A truncated file or a payload SHA-1 digest mismatch raises an error.
    """
    schema = arrow_schema(_RECORDS_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _to_record_row(fields, payload)
            for batch in batches
            for content in batch["content"]
            for fields, payload in iter_records(content.as_py())
            if fields["warc-type"] in ("response", "revisit")
        )
        for chunk in chunk_by_size(rows, lambda row: 512 + len(row[-1] or b"")):
            yield to_record_batch(chunk, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return files.select("content").mapInArrow(parse_archives, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of ``records``, joining each revisit to its response by payload digest.

    A revisit gets that response's ``payload_bytes``, its page id as ``refers_to`` and its record id
    as ``refers_to_record``. If several responses match, the one with the lowest page id is used.
    The reference columns are null for unmatched revisits and for responses.
    """
    headers = materialize(records.drop("payload", "original"))
    is_revisit = F.col("record_type") == "revisit"
    response = F.struct(F.isnull("page_id"), "page_id", "record_id", "payload_bytes")
    originals = (
        headers.where(~is_revisit)
        .groupBy("payload_digest")
        .agg(F.min(response).alias("original"))
    )
    revisits = salted_join(
        headers.where(is_revisit), originals, ["payload_digest"], "record_id"
    )
    resolved = headers.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.withColumns(
        {
            "payload_bytes": F.coalesce("payload_bytes", "original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
            "refers_to_record": F.col("original.record_id"),
        }
    ).drop("original")


def _strip_final_null_byte(archive: bytes) -> bytes:
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
    # After a larger member, append an empty one to get a trailing null byte.
    return (
        archive if archive.endswith(b"\0") else archive + gzip.compress(b"", mtime=0)
    )[:-1]


def _to_record_row(fields: dict[str, str], payload: bytes | None) -> tuple:
    record_id = fields.get("warc-record-id")
    record_type = fields["warc-type"]
    page_id = fields.get(PAGE_ID_FIELD.lower())
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if record_type == "revisit":
        payload = None
    elif not digest:
        digest = compute_digest(payload)
    elif algorithm == "SHA1" and digest != compute_digest(payload):
        raise ValueError(
            f"the payload of WARC record {record_id} does not match its digest"
        )
    return (
        record_id,
        record_type,
        fields.get("warc-date"),
        fields.get("warc-target-uri"),
        page_id and int(page_id),
        digest or None,
        None if payload is None else len(payload),
        payload,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read back the record metadata."""
    folder = f"{create_temp_folder(spark)}/archives"
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
