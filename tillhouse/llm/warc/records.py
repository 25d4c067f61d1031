"""Read and write WARC 1.1 records, each gzipped separately to allow random access by offset."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# Custom header that links a record to its source row.
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 << 10


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header_bytes, _, body = content.partition(_BLANK_LINE)
        version, *lines = header_bytes.decode(errors="replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        content_length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or len(body) != content_length + len(
            _BLANK_LINE
        ):
            raise ValueError(
                "a gzip member of the archive is not exactly one WARC record"
            )
        return cls(headers, body[:content_length])

    def header(self, name: str) -> str | None:
        """Look up a header of a parsed record by case-insensitive name."""
        return self.headers.get(name.lower())

    @property
    def payload(self) -> bytes:
        """The body of the HTTP response."""
        return self.block.partition(_BLANK_LINE)[2]

    def compressed(self) -> bytes:
        headers = self.headers | {"Content-Length": len(self.block)}
        lines = (
            f"\r\n{name}: {value}"
            for name, value in headers.items()
            if value is not None
        )
        content = (
            f"WARC/1.1{''.join(lines)}".encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )
        return gzip.compress(content, compresslevel=3, mtime=0)


def build_capture_record(page: dict, payload: bytes, original: dict | None) -> Record:
    """Build a response record for `page`, or a revisit record if `original` is given.

    Both dicts must contain `page_id`, `url` and `date`.
    """
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}".encode() + _BLANK_LINE
    if not original:
        return Record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return Record(headers | revisit_headers, block)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def url_key(url: str | None) -> str:
    """Canonicalize a URL into a SURT-style index sort key, such as `com,example)/a?x=1&y=2`.

    Ignores the scheme, user info, `www.`, default port, case, query parameter order and fragment.
    """
    normalized_url = _escape_uri(url).lower()
    parts = re.match(
        r"[^/?#]*://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)", normalized_url
    )
    if not parts:
        return normalized_url
    host = re.sub(r"^www\.|:(80|443)$", "", parts[1])
    query = "&".join(sorted(filter(None, parts[3].split("&"))))
    return (
        f"{','.join(reversed(host.split('.')))}){parts[2] or '/'}{query and '?'}{query}"
    )


def _escape_uri(url: str | None) -> str:
    """Percent-encode URL characters that are not allowed in a header."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {_escape_uri(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
