"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

from base64 import b32decode, b32encode
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


@dataclass
class Record:
    """A WARC capture. A revisit has no payload, and ``refers_to`` is its response's page ID."""

    page_id: int | None
    url: str | None
    digest: str
    payload: bytes | None
    refers_to: int | None

    @property
    def kind(self) -> str:
        """Return the WARC record type."""
        return REVISIT if self.payload is None else RESPONSE


def format_record(record: Record, date: str) -> bytes:
    """Serialize a record. The URL is escaped as needed for a header and defaults to about:blank."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    block += record.payload or b""
    headers = {
        "WARC-Type": record.kind,
        "WARC-Record-ID": _record_id(record.page_id, record.digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(record.digest)).decode(),
        "WARC-Page-ID": record.page_id,
    }
    if record.kind == REVISIT:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(record.refers_to, record.digest)
        headers["WARC-Refers-To-Date"] = date
        headers["WARC-Refers-To-Page-ID"] = record.refers_to
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse a response or revisit; raise ``ValueError`` unless it is one complete record."""
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("this is not one whole WARC record")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = (
        None
        if headers["WARC-Type"] == REVISIT
        else body[:length].partition(_BLANK_LINE)[2]
    )
    return Record(page_id, headers["WARC-Target-URI"], digest, payload, refers_to)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}:{digest}').urn}>"
