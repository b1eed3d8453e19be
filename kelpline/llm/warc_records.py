"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to allow byte-range reads."""

import zlib
from collections.abc import Mapping

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML page."""
    return _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )


def http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return response.partition(_HEADER_TERMINATOR)[2]


def pack_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, omitting fields whose value is None."""
    header = _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(
        header + block + _HEADER_TERMINATOR, compression_level, _GZIP_WBITS
    )


def unpack_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its header fields and content block. Raises on corrupt data."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _HEADER_TERMINATOR
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_HEADER_TERMINATOR):
        raise ValueError("these bytes are not one whole WARC record")
    return fields, body[: -len(_HEADER_TERMINATOR)]
