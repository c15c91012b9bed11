"""Serialize and parse WARC 1.1 response and revisit records for HTML pages."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

# The profile that the WARC standard defines for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since every record requires a target URI.
NO_URL = "urn:launchlens:no-url"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


class Capture(NamedTuple):
    """Identifies the page captured by a record."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, but carries the size and digest of the original payload."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture: Capture, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{capture.page_id} {digest} {_target_uri(capture)}"
    ).urn


def _target_uri(capture: Capture) -> str:
    return (
        NO_URL
        if capture.url is None
        else _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), capture.url)
    )


def format_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> tuple[str, bytes]:
    """Return the id and bytes of a page's response record, or of its revisit record if ``original`` is given."""
    digest = payload_digest(payload)
    record_id = _record_id(capture, digest)
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return record_id, f"WARC/1.1\r\n{header}\r\n".encode() + block + _HEADER_TERMINATOR


def parse_record(data: bytes, offset: int) -> tuple[Record, int]:
    """Return the record at ``offset`` and the next record's offset. Raise ValueError on a payload digest mismatch."""
    header_end = data.index(_HEADER_TERMINATOR, offset)
    version, *lines = data[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"No WARC record begins at byte {offset}.")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_HEADER_TERMINATOR)
    block_end = block_start + int(fields["Content-Length"])
    http_header, _, payload = data[block_start:block_end].partition(_HEADER_TERMINATOR)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    record = Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=page_id,
        url=None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        payload_bytes=(
            len(payload)
            if is_response
            else int(http_header.rpartition(b"Content-Length: ")[2])
        ),
        payload_digest=digest,
        refers_to=refers_to,
        refers_to_record=None if is_response else fields["WARC-Refers-To"].strip("<>"),
        payload=payload if is_response else None,
    )
    return record, block_end + len(_HEADER_TERMINATOR)
