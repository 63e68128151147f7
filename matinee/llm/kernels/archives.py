"""Write and sequentially read WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

READ_BYTES = 2**14
MAX_HEADER_BYTES = 2**20
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails a digest check."""


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, possibly ``s3a:`` or ``s3n:``) to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@")))


def _format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}')}>"


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Encode a response record as a gzip member, or a revisit record with no payload if ``original_page_id`` is set."""
    payload_digest = _format_sha1_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE + (payload if original_page_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"urn:page:{page_id}", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_page_id, payload_digest),
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level=4, wbits=_GZIP
    )


class _GzipMemberReader:
    """Streaming reader for consecutive gzip members that never decompresses more bytes than requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""
        self._n_fetched = 0

    def _fetch(self) -> bool:
        if not self._unread:
            self._unread = self._stream.read(READ_BYTES)
            self._n_fetched += len(self._unread)
        return bool(self._unread)

    def __iter__(self) -> Iterator[int]:
        """Open each member in turn and yield its byte offset in the stream."""
        while self._fetch():
            self._inflater = zlib.decompressobj(_GZIP)
            yield self._n_fetched - len(self._unread)

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, returning fewer only at the end of the member."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            if not self._fetch():
                raise ArchiveError("the gzip member is cut short")
            chunks.append(self._inflater.decompress(self._unread, size))
            self._unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's record and return its header fields (keyed by lowercase name) and content block."""
    header, separator, block = reader.read(MAX_HEADER_BYTES).partition(_BLANK_LINE)
    if not (separator and header.startswith(b"WARC/1.")):
        raise ArchiveError("there is no WARC header")
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 19):
        raise ArchiveError("there is no Content-Length")
    size = int(content_length) + len(_BLANK_LINE)
    block += reader.read(size + 1 - len(block))
    if len(block) != size or not block.endswith(_BLANK_LINE):
        raise ArchiveError("the record does not end where its Content-Length says")
    return fields, block[: int(content_length)]


def _matches(label: str | None, content: bytes) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest in base32 or hex. A missing digest always passes."""
    if label is None:
        return True
    algorithm, _, expected = label.lower().replace("-", "").rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("page-id", "")
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
    }
    if record["record_type"] != "revisit":
        record["payload"] = block.partition(_BLANK_LINE)[2] if is_http else block
        if not _matches(fields.get("warc-payload-digest"), record["payload"]):
            record["fault"] = "the payload does not match its digest"
    if not _matches(fields.get("warc-block-digest"), block):
        record["fault"] = "the block does not match its digest"
    return record


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record with its ``offset``, plus a ``fault`` message if it is corrupt.

    Reading continues after a digest mismatch, but stops at the first decompression or framing error.
    """
    reader = _GzipMemberReader(stream)
    for offset in reader:
        try:
            yield {"offset": offset, **_parse_record(*_read_header_and_block(reader))}
        except (ArchiveError, zlib.error) as exc:
            yield {"offset": offset, "fault": str(exc)}
            return
