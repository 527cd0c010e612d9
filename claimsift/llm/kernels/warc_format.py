"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

RECORD_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
PAGE_ID_FIELD = "page-id"

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip member ends with its uncompressed size as four little-endian bytes. Up to this size, the last byte is zero.
_MEMBER_BYTES = (1 << 24) - 1
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def build_capture_records(page: dict, captured_at: str) -> list[bytes]:
    """Build a page's response or revisit record, followed by its concurrent request and metadata records."""
    uri = _target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    capture_id = _record_id(page["capture_key"], "response")

    def build_record(
        record_type: str, record_id: str, content_type: str, block: bytes, headers: dict
    ) -> bytes:
        common = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": captured_at,
            "WARC-Target-URI": uri,
        }
        header_bytes = _serialize_fields(
            {
                **common,
                **headers,
                "Content-Type": content_type,
                "Content-Length": len(block),
            }
        )
        return b"WARC/1.1\r\n" + header_bytes + b"\r\n" + block + BLANK_LINE

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        link_header = {"WARC-Concurrent-To": capture_id}
        return build_record(
            record_type,
            _record_id(page["capture_key"], record_type),
            content_type,
            block,
            link_header,
        )

    headers = {"WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode()}
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original and original["capture_key"] != page["capture_key"]:
        record_type = "revisit"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["capture_key"], "response")
    else:
        record_type, response = "response", response + payload
    fields = {} if page["page_id"] is None else {PAGE_ID_FIELD: page["page_id"]}
    return [
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            response,
            headers,
        ),
        build_concurrent_record(
            "request", "application/http; msgtype=request", _http_request(uri)
        ),
        build_concurrent_record(
            "metadata", "application/warc-fields", _serialize_fields(fields)
        ),
    ]


def gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record separately so that readers can seek to it. The result ends with a zero byte."""
    chunks = (
        record[i : i + _MEMBER_BYTES]
        for record in records
        for i in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level, _GZIP_FORMAT) for chunk in chunks)


def parse_records(chunks: Iterator[bytes], file_name: str) -> Iterator[dict]:
    """Parse the records of one archive that was split on the ``RECORD_START`` delimiter.

    Content-Length determines where a record ends, so a block that contains the delimiter is reassembled.
    """
    if next(chunks, b""):
        raise ValueError(f"{file_name} doesn't start with a WARC record")
    for chunk in chunks:
        try:
            while BLANK_LINE not in chunk:
                chunk += RECORD_START + next(chunks)
            header_bytes, _, remainder = chunk.partition(BLANK_LINE)
            headers = _parse_fields(header_bytes)
            content_length = int(dict(headers)["content-length"])
            body_parts, bytes_read = [remainder], len(remainder)
            while bytes_read < content_length:
                body_parts.append(next(chunks))
                bytes_read += len(RECORD_START) + len(body_parts[-1])
        except (StopIteration, KeyError, ValueError):
            raise ValueError(
                f"{file_name} has a record that is cut off or has no length"
            ) from None
        body = RECORD_START.join(body_parts)
        if body[content_length:].strip():
            raise ValueError(f"{file_name} has a record that is longer than it says")
        yield _parse_record(headers, body[:content_length]) | {"file_name": file_name}


def _parse_record(header_lines: list[tuple[str, str]], block: bytes) -> dict:
    headers = dict(header_lines)
    content_type = headers.get("content-type", "")
    http_head, payload = None, block
    if content_type.startswith("application/http"):
        header_bytes, _, payload = block.partition(BLANK_LINE)
        http_head = header_bytes.decode(errors="replace")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_lines if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "fields": (
            dict(_parse_fields(block))
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


def _parse_fields(text: bytes) -> list[tuple[str, str]]:
    unfolded = (
        text.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    return [(name.lower(), value.strip()) for name, colon, value in lines if colon]


def _serialize_fields(fields: dict) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _record_id(capture_key: bytes, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key + record_type.encode()).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _http_request(uri: str) -> bytes:
    address, question_mark, query = (
        uri.partition("://")[2].partition("#")[0].partition("?")
    )
    host, _, path = address.partition("/")
    return (
        f"GET /{path}{question_mark}{query} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
