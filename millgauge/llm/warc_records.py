"""Serialisation and parsing of individual WARC 1.1 records (ISO 28500)."""

import gzip
import io
import string
from collections.abc import Iterator, Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"


def format_record(
    fields: Mapping[str, str | None], payload: bytes, include_payload: bool
) -> bytes:
    """Serialise an HTTP response as a WARC record, omitting null fields and percent-encoding unsafe header characters."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (payload if include_payload else b"")
    lines = ["WARC/1.1"]
    lines += (
        f"{name}: {quote(value, string.punctuation)}"
        for name, value in fields.items()
        if value is not None
    )
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lower-cased names) and payload of each record in a plain or gzipped archive.

    The payload is the content block without its HTTP header. A corrupt or truncated archive raises an error.
    """
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A WARC record must begin with its version.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                fields[name := raw_name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("A WARC record does not end where its length says.")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield fields, block.partition(_BLANK_LINE)[2] if is_http else block
