"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_LEVEL = 4


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    """Build an archive's leading warcinfo record, with an id derived from ``first_record``."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, compute_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: blotter\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    A revisit omits the payload and refers to the ``page_id`` and ``url`` in ``original``.
    """
    digest = compute_digest(payload)
    block = _HTTP_HEADER % len(payload) + _DOUBLE_CRLF
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_record(fields, block + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_record(fields, block)


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (lowercase names) and payload. Input may be gzipped."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                fields[name] += " " + line.lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(_DOUBLE_CRLF)[2] if is_http else block


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    fields |= {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, _GZIP_LEVEL, mtime=0
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)
