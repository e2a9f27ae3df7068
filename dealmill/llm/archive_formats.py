"""Record formats for ARC (versions 1 and 2) and WARC 1.1 files.

Both use length-prefixed records, so a payload can contain arbitrary bytes, including text that looks like a header.
"""

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# ARC header line fields. Version 2 adds result code, checksum, location, offset and file name.
# Legacy crawlers left unescaped spaces in URLs, so the URL matches everything before the other fields.
_ARC_START = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}) (?P<type>\S+)"
_ARC_END = rb" (?P<length>\d{1,18})\r?\n"
ARC_HEADERS = {
    1: re.compile(_ARC_START + _ARC_END),
    2: re.compile(_ARC_START + rb"(?: \S+){5}" + _ARC_END),
}
ARC_VERSION = re.compile(rb"([12]) ")
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
MAX_HEADER_BYTES = 1 << 20
READ_CHUNK_BYTES = 1 << 24
GZIP_MAGIC = b"\x1f\x8b"
DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


class Capture(NamedTuple):
    """An ARC record, or a parse error (``problem``), at byte ``offset`` in the uncompressed file."""

    offset: int
    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    block: bytes = b""
    problem: str | None = None

    @property
    def record_type(self) -> str | None:
        """The equivalent WARC record type. Non-HTTP captures map to ``resource``."""
        if self.problem:
            return None
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the blank line) and payload. Non-HTTP blocks have empty headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        separator.end() if (separator := BLANK_LINE.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the web archive convention."""
    return b32encode(sha1(content, usedforsecurity=False).digest()).decode()


def _open(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else BytesIO(content)
    )


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating when ``length`` exceeds the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_capture(offset: int, header: re.Match, block: bytes) -> Capture:
    url, ip, raw_date, content_type = (
        header[name].decode(errors="replace") for name in ("url", "ip", "date", "type")
    )
    url = INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
    if len(block) < int(header["length"]):
        return Capture(offset, url, problem="shorter than its declared length")
    try:
        date = datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:]}")
    except ValueError:
        return Capture(offset, url, problem="impossible date")
    return Capture(offset, url, ip, f"{date.isoformat()}Z", content_type, block)


def read_arc(content: bytes) -> Iterator[Capture]:
    """Yield records from a plain or gzipped ARC file. Each ``filedesc`` record sets the version for later records.

    Consecutive malformed lines are reported as one error, and parsing resumes at the next valid header.
    """
    stream, versions, offset, is_resyncing = _open(content), (2, 1), 0, False
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            is_filedesc = line.startswith(b"filedesc:")
            matches = (
                ARC_HEADERS[version].fullmatch(line)
                for version in ((2, 1) if is_filedesc else versions)
            )
            if header := next(filter(None, matches), None):
                block, is_resyncing = _read(stream, int(header["length"])), False
                offset += len(block)
                if is_filedesc and (version_match := ARC_VERSION.match(block)):
                    versions = (int(version_match[1]),)
                yield _parse_capture(start, header, block)
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield Capture(start, problem="not a header line")
    except DECOMPRESSION_ERRORS:
        yield Capture(offset, problem="broken compression")


def warc_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record, with lowercase field names. Raise ValueError on corrupt input."""
    stream = _open(content)
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
            fields = {}
            while line := stream.readline(MAX_HEADER_BYTES).rstrip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            length = int(fields.get("content-length", ""))
            if len(block := _read(stream, length)) != length:
                raise ValueError(
                    f"record {fields.get('warc-record-id')} is shorter than its declared length"
                )
            yield fields, block
    except DECOMPRESSION_ERRORS as error:
        raise ValueError(f"broken compression: {error}") from error
