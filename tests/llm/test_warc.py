"""Round-trip tests for deduplicated WARC archives, using synthetic pages."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import datetime, timezone

import pytest

from blotter.llm.warc import (
    archived_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from blotter.llm.warc_format import build_page_record, iter_records
from tests.llm.made_up import make_corpus_df, read_sample_rows
from tests.support import assert_same_rows

NOON = datetime(2026, 1, 2, 12, tzinfo=timezone.utc)
EMBEDDED_WARC_HEADER = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def size_and_digest(page):
    payload = (page or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive(spark, output_dir, rows, **options):
    write_archives(
        make_corpus_df(spark, rows, "pages"), str(output_dir / "warc"), NOON, **options
    )
    return read_archives(spark, str(output_dir / "warc"))


def test_edge_case_rows_round_trip(spark, tmp_path):
    pages = [EMBEDDED_WARC_HEADER, None, "", EMBEDDED_WARC_HEADER, "x" * 2**24]
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    rows += [rows[3], (None, None, ""), (-1, "http://é\r\nWARC-Type: forged", "<p>")]
    records_df = archive(spark, tmp_path, rows, archive_bytes=1)

    original_ids = {2: 1, 3: 0}
    expected = [
        (
            n,
            *size_and_digest(page),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
        )
        for n, _, page in rows
    ]
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(resolve_revisits(records_df).select(*columns).collect(), expected)
    by_id = {
        row.page_id: row
        for row in records_df.where("page_id IS DISTINCT FROM 4").collect()
    }
    assert (by_id[0].payload, by_id[3].payload) == (EMBEDDED_WARC_HEADER.encode(), None)
    assert by_id[-1].url == "http://%C3%A9%0D%0AWARC-Type:%20forged"
    assert (by_id[None].url, by_id[None].date) == (
        "about:blank",
        "2026-01-02T12:00:00Z",
    )


def test_writes_one_gzip_member_per_record_and_links_revisits_to_response(
    spark, tmp_path
):
    rows = [
        (n, f"http://a.example/{n}", "long page" if n % 2 else "short")
        for n in range(40)
    ]
    archive(spark, tmp_path, rows, min_revisit_bytes=6, archive_bytes=2000)

    members = []
    files = list(tmp_path.glob("warc/*.warc.gz"))
    for data in (file.read_bytes() for file in files):
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data).decode())
            assert decompressor.eof and re.fullmatch(
                r"(?s)WARC/1\.1\r\n.*\r\n\r\n", members[-1]
            )
            data = decompressor.unused_data
    assert len(members) == len(rows) + len(files) and len(files) > 3
    (response,) = (member for member in members if "long page" in member)
    references = re.findall("WARC-Refers-To: (.*)", "".join(members))
    assert references == re.findall("WARC-Record-ID: (.*)", response) * 19


def test_rejects_corrupt_archives(spark, tmp_path):
    record = gzip.decompress(
        build_page_record("2026-01-02T12:00:00Z", 1, None, b"intact", None)
    )
    # Simulate two kinds of corruption: a truncated record and a modified payload.
    with pytest.raises(ValueError, match="cut short"):
        list(iter_records(record[:-6]))
    (tmp_path / "changed.warc").write_bytes(record.replace(b"intact", b"edited"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert resolve_revisits(archive(spark, tmp_path, [])).count() == 0


def test_archives_duplicate_sample_pages_as_revisits(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages")
    first_id_by_html = {}
    expected = []
    for page_id, page in sorted((row["page_id"], row["html"]) for row in pages):
        record_type = "revisit" if page in first_id_by_html else "response"
        expected.append(
            (page_id, *size_and_digest(page), record_type, first_id_by_html.get(page))
        )
        first_id_by_html.setdefault(page, page_id)
    assert_same_rows(archived_pages(spark, sample_dir).collect(), expected)
