"""Deterministic serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"


class Capture(NamedTuple):
    """The key that identifies a page in an archive."""

    page_id: int | None
    url: bytes | None

    @property
    def target(self) -> str:
        """The URL as a header value: spaces, control and non-ASCII bytes are percent-encoded."""
        return quote(self.url, safe=punctuation) if self.url else _PLACEHOLDER_URL

    def record_id(self, payload_digest: str, occurrence: int = 0) -> str:
        """Derive a deterministic record id from the page, payload digest and occurrence number."""
        name = f"{self.page_id} {self.target} {payload_digest} {occurrence}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed record. A revisit has no ``payload``, but includes the payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None


def format_record(
    page: Capture,
    payload: bytes,
    date: str,
    original: Capture | None = None,
    occurrence: int = 0,
) -> bytes:
    """Serialize a response record, or a revisit of ``original`` if given, generating all headers."""
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _format_fields(http_headers)
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _serialize_record(fields, block)


def format_warcinfo(name: str, date: str) -> bytes:
    """Serialize a file's leading warcinfo record, deriving its id from the unique ``name``."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: callsweep\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse responses and revisits from an uncompressed stream of ``format_record`` output.

    Raises ``ValueError`` if a record is truncated or does not match its digests.
    """
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        header_lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            header_lines.append(line)
        fields = _parse_fields(header_lines)
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        if fields["WARC-Type"] != "warcinfo":
            yield _build_record(fields, block)


def _build_record(fields: Mapping[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        payload if is_response else None,
        int(_parse_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        refers_to,
        fields.get("WARC-Refers-To"),
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return _VERSION + _format_fields(all_fields) + block + _BLANK_LINE


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _format_fields(fields: Mapping[str, object]) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode() + b"\r\n"


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)
