"""Serialization and parsing of WARC 1.1 records (ISO 28500) and HTTP/1.1 chunked transfer encoding."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_HTTP_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return _format_digest(hashlib.sha1(data).digest())


def build_capture_fields(
    record_id: str, page_id: int | None, url: str | None, warc_date: str
) -> dict:
    """Build the header fields shared by all records of a capture. ``record_id`` is 32 hex digits."""
    return {
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "Page-ID": page_id,
    }


def build_revisit_record(fields: dict, hex_digest: str, response_id: str) -> bytes:
    """Build a revisit record that references a response with an identical payload."""
    record_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_urn(response_id),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(hex_digest)),
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    return _record(
        "revisit", fields | record_fields, _HTTP_RESPONSE_HEADER + _DOUBLE_CRLF
    )


def build_response_records(
    fields: dict, hex_digest: str, payload: bytes, chunk_bytes: int, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a response record with a chunked body, then continuations if it exceeds one segment."""
    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(payload, chunk_bytes), b""]
    )
    block = b"".join(
        [
            _HTTP_RESPONSE_HEADER,
            b"\r\nTransfer-Encoding: chunked",
            _DOUBLE_CRLF,
            *chunks,
        ]
    )
    first_segment, *continuations = _split_bytes(block, segment_bytes)
    record_fields = {
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(hex_digest)),
        "WARC-Segment-Number": 1 if continuations else None,
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    yield _record("response", fields | record_fields, first_segment)
    origin_id = fields["WARC-Record-ID"]
    for segment_number, segment in enumerate(continuations, 2):
        record_fields = {
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield _record("continuation", fields | record_fields, segment)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, block) for each record in a plain or gzipped WARC file.

    Field names are lowercased. Raises ``ValueError`` at the first corrupt record, after yielding
    the records that precede it.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = _read_fields(stream)
            content_length = int(fields.get("content-length", ""))
            yield fields, _read_block(stream, content_length)
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(str(error)) from error


def extract_http_body(block: bytes) -> bytes:
    """Return an HTTP message's body, decoding chunked transfer encoding if present.

    Raises ``ValueError`` if the chunked encoding is malformed.
    """
    headers, *body_parts = _HEADER_END_PATTERN.split(block, maxsplit=1)
    raw_body = b"".join(body_parts)
    if not raw_body or not _CHUNKED_ENCODING_PATTERN.search(headers):
        return raw_body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(raw_body, offset):
        data_end = chunk_header.end() + int(chunk_header[1], 16)
        if data_end == chunk_header.end():
            return b"".join(chunks)
        if not (chunk_terminator := _CHUNK_END_PATTERN.match(raw_body, data_end)):
            break
        chunks.append(raw_body[chunk_header.end() : data_end])
        offset = chunk_terminator.end()
    raise ValueError("the chunks do not end properly")


def _record(record_type: str, fields: dict, block: bytes) -> bytes:
    fields = {"WARC-Type": record_type, **fields, "Content-Length": len(block)}
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *header_lines]).encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        ]
    )


def _read_fields(stream) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_block(stream, length: int) -> bytes:
    """Read ``length`` bytes incrementally, so a corrupt length cannot trigger a huge allocation."""
    parts = []
    while length > 0 and (part := stream.read(min(length, 2**24))):
        parts.append(part)
        length -= len(part)
    if length:
        raise ValueError("a record is not as long as it says")
    return b"".join(parts)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"
