"""Serialize and parse individual WARC 1.1 (ISO 28500) records and the HTTP messages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 1

_GZIP_WBITS = 31


class MalformedWarcError(ValueError):
    pass


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, without the `sha1:` prefix used in headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can start at any record."""
    header = b"WARC/1.1\r\n" + format_fields({**fields, "Content-Length": len(block)})
    return zlib.compress(
        b"".join([header, b"\r\n", block, b"\r\n\r\n"]), COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and values:
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block from an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedWarcError(f"a record starts with {line[:20]!r}")
        fields = _read_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal():
            raise MalformedWarcError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise MalformedWarcError("the last record is cut short")
        yield fields, block


def split_http(message: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw, undecoded body."""
    separator = re.search(rb"\r?\n\r?\n", message)
    head, body = (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
    return head.decode("latin-1"), body
