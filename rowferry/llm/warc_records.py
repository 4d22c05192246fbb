"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"

RECORD_DELIMITER = b"\nWARC/1."
"""Separates records. It can also occur inside a block, so only lengths identify boundaries."""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_CHUNKED_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:rowferry:warc")


class MalformedRecordError(ValueError):
    """Raised when WARC or HTTP framing is invalid."""


def record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    """Return a deterministic, content-based id so that task retries write the same one."""
    return f"<{uuid.uuid5(_ID_NAMESPACE, f'{page_id}/{digest}/{segment}').urn}>"


def build_capture_fields(page_id: int | None, url: str | None, date: str) -> dict:
    """Build the header fields shared by all records of a capture."""
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    return {"WARC-Date": date, "WARC-Target-URI": target_uri, PAGE_ID_HEADER: page_id}


def build_response_records(
    capture_fields: dict,
    digest: str,
    payload: bytes,
    chunk_bytes: int,
    segment_bytes: int,
) -> Iterator[bytes]:
    """Yield a chunked HTTP response record, plus continuations if it exceeds `segment_bytes`."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    encoded_chunks = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    block = b"".join([_HTTP_HEAD, *encoded_chunks, b"0\r\n\r\n"])
    starts = range(0, len(block), segment_bytes)
    origin_id = record_id(capture_fields[PAGE_ID_HEADER], digest)
    response_fields = {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Segment-Number": 1 if len(starts) > 1 else None,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    yield _serialize_record(
        "response", origin_id, capture_fields | response_fields, block[:segment_bytes]
    )
    for segment_number, start in enumerate(starts[1:], 2):
        segment_fields = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        segment_id = record_id(capture_fields[PAGE_ID_HEADER], digest, segment_number)
        segment = block[start : start + segment_bytes]
        yield _serialize_record(
            "continuation", segment_id, capture_fields | segment_fields, segment
        )


def build_revisit_record(
    capture_fields: dict, digest: str, original_page_id: int | None
) -> bytes:
    """Build a revisit record that references the response with the same payload."""
    fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original_page_id, digest),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    return _serialize_record(
        "revisit",
        record_id(capture_fields[PAGE_ID_HEADER], digest),
        capture_fields | fields,
        _HTTP_HEAD,
    )


def parse_archive(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Field names are lowercased. `pieces` holds the archive, either whole or split on
    `RECORD_DELIMITER`, and is consumed lazily. Raises MalformedRecordError on reaching corrupt or
    truncated data.
    """
    stream = io.BufferedReader(_ConcatenatedStream(pieces))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    expected_newlines = 0
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
                expected_newlines = 2
            else:
                expected_newlines -= line.count(b"\n")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError(f"damaged gzip data: {error}") from error
    if expected_newlines > 0:
        raise MalformedRecordError("archive breaks off after a record")


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP response body without chunked framing. Content-Encoding is not decoded."""
    blank_line = _BLANK_LINE_PATTERN.search(block)
    if not blank_line:
        raise MalformedRecordError("HTTP header without an end")
    offset = blank_line.end()
    if not _CHUNKED_PATTERN.search(block, 0, offset):
        return block[offset:]
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(block, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if block[end : end + 2] != b"\r\n":
            break
        chunks.append(block[size_line.end() : end])
        offset = end + 2
    raise MalformedRecordError("broken chunked framing")


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream that joins byte strings with `RECORD_DELIMITER`."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = iter(pieces)
        self._current = io.BytesIO(next(self._pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if bytes_read or (piece := next(self._pieces, None)) is None:
            return bytes_read
        self._current = io.BytesIO(RECORD_DELIMITER + piece)
        return self._current.readinto(buffer)


def _serialize_record(
    warc_type: str, warc_id: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": warc_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_record(
    version_line: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise MalformedRecordError("record without a version line")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not re.fullmatch(r"[0-9]{1,10}", fields.get("content-length", "")):
        raise MalformedRecordError("record without a length")
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        raise MalformedRecordError("archive ends inside a record")
    return fields, block
