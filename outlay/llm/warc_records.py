"""Build and parse WARC 1.1 records. Each record is a separate gzip member, so it can be read independently."""

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# The standard WARC-Profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + b32encode(digest).decode()


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header, or return ``about:blank`` if it is None or empty."""
    return quote(url, safe=punctuation) if url else "about:blank"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for a page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def build_compressed_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzipped WARC record, adding its content length and block digest and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_digest(sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the version or status line."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in a file's byte chunks. Raise ``ValueError`` on a digest mismatch."""
    for member in _iter_gzip_members(chunks):
        headers, body = split_headers(member)
        block = body[: int(headers["Content-Length"])]
        if format_digest(sha1(block).digest()) != headers["WARC-Block-Digest"]:
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )
        yield headers, block
