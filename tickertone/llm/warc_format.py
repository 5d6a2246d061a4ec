"""Serialize, parse and validate individual WARC 1.1 records. Lengths and digests are computed on write."""

import base64
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

RECORD_FIELDS = (
    "record_type string, record_id string, url string, date string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


@dataclass(frozen=True)
class CaptureMetadata:
    """Metadata shared by all records in an archive. The system clock is never used, so output is deterministic."""

    collection: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"

    def record_id(self, name: int | str) -> str:
        return f"<urn:x-capture:{self.collection}:{name}>"

    def file_record(self, file_name: str) -> bytes:
        """Build the ``warcinfo`` record written at the start of each file."""
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        fields = {"format": "WARC File Format 1.1", "isPartOf": self.collection}
        return self._record("warcinfo", file_name, headers, _serialize_headers(fields))

    def page_record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original: dict | None,
        copy_index: int = 0,
    ) -> bytes:
        """Build a response record, or a revisit record with no payload if ``original`` (``id``, ``url``) is given."""
        payload_digest = digest(payload)
        http_headers = _serialize_headers(
            {"Content-Type": self.content_type, "Content-Length": len(payload)}
        )
        http_head = b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n"
        headers = {
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Payload-Digest": payload_digest,
            "Content-Type": "application/http; msgtype=response",
        }
        name = _unique_record_name(page_id, url, payload_digest, copy_index)
        if original is None:
            return self._record("response", name, headers, http_head + payload)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self.record_id(
                _unique_record_name(original["id"], original["url"], payload_digest, 0)
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return self._record("revisit", name, headers, http_head)

    def _record(
        self, record_type: str, name: int | str, headers: dict, block: bytes
    ) -> bytes:
        base = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self.record_id(name),
            "WARC-Date": self.date,
        }
        integrity = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
        return b"".join(
            [
                VERSION,
                b"\r\n",
                _serialize_headers(base | headers | integrity),
                b"\r\n",
                block,
                BLANK_LINE,
            ]
        )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _unique_record_name(
    page_id: int | None, url: str | None, payload_digest: str, copy_index: int
) -> str:
    """Return a record name that ends with the page id and is unique even for duplicate ids or rows."""
    return f"{hashlib.sha1(f'{url!r} {payload_digest}'.encode()).hexdigest()[:24]}-{copy_index}:{page_id}"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield ``RECORD_FIELDS`` for each response and revisit. Raise ``ValueError`` on a truncated or corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("Expected the start of a WARC record.")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or headers.get(
            "warc-block-digest"
        ) != digest(block):
            raise ValueError(f"The record {headers.get('warc-record-id')} is damaged.")
        if (record_type := headers["warc-type"]) not in ("response", "revisit"):
            continue
        http_head, _, payload = block.partition(BLANK_LINE)
        if record_type == "response":
            payload_digest = digest(payload)
            size = len(payload)
        else:
            payload = None
            payload_digest = headers["warc-payload-digest"]
            size = int(_parse_headers(http_head.splitlines()[1:])["content-length"])
        yield {
            "record_type": record_type,
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "date": headers["warc-date"],
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": payload_digest,
            "payload_bytes": size,
            "payload": payload,
        }


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in a URL to prevent header injection."""
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def _serialize_headers(headers: dict) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}
