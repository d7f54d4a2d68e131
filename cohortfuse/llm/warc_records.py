"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

import base64
import string
import uuid
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialized record, which is a revisit if the page has an ``original``."""
    record_id = _record_id(page, page["digest"], date)
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, page['digest'], date)}>",
            "WARC-Refers-To-Target-URI": _uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    fields, block_offset = _parse_header(content, offset)
    http_headers, payload_offset = _parse_header(content, block_offset)
    end = block_offset + int(fields["Content-Length"])
    is_revisit = fields["WARC-Type"] == "revisit"
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload": None if is_revisit else content[payload_offset:end],
    }
    return record, end + len(_BLANK_LINE)


def _uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_uri(page)} {page['page_id']} {date} {digest}"
    ).urn


def _header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(content: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, offset)
    _, *lines = content[offset:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
