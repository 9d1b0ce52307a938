"""The bytes of web archive (WARC 1.1) records and of the HTTP messages in them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

VERSION = b"WARC/1.1"
RECORD_END = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROL = re.compile(r"[\x00-\x20\x7f<>]")


def payload_digest(payload: bytes) -> str:
    """Bare base32 SHA-1, the form web archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def in_chunks(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP's chunked transfer framing."""
    framed = [b"%x\r\n%b\r\n" % (len(payload[at:at + size]), payload[at:at + size]) for at in range(0, len(payload), size)]
    return b"".join([*framed, b"0\r\n\r\n"])


def from_chunks(framed: bytes) -> bytes | None:
    """The payload of a chunked body, or null if it is cut off or malformed.
    Chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        digits = framed[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", digits):
            return None
        size, at = int(digits, 16), end + 2
        if not size:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(framed[at:at + size])
        at += size + 2


def http_message(payload: bytes, chunk_size: int, body: bool = True) -> bytes:
    """A response with ``payload`` in chunks, or only its head, which then tells
    the payload's length."""
    framing = b"Transfer-Encoding: chunked" if body else b"Content-Length: %d" % len(payload)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + framing + b"\r\n\r\n"
    return head + in_chunks(payload, chunk_size) if body else head


def read_http(block: bytes) -> tuple[dict[str, str], bytes | None]:
    """The header fields of an HTTP message, names in lower case, and its payload."""
    head, end, body = block.partition(b"\r\n\r\n")
    fields = read_fields(head)
    if not end:
        return fields, None
    return fields, from_chunks(body) if fields.get("transfer-encoding", "").lower().endswith("chunked") else body


def read_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name. The first line names no field."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")[1:]
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_record(kind: str, record_id: str, block: bytes, date: str, segment_size: int, **fields: str | None) -> Iterator[bytes]:
    """A record without its closing line ends. A ``block`` longer than
    ``segment_size`` is cut: the first record holds its beginning, and continuation
    records that name the first as their origin hold the rest."""
    cuts = range(0, len(block), segment_size) if len(block) > segment_size else [0]
    for number, at in enumerate(cuts, 1):
        first, last = number == 1, at + segment_size >= len(block)
        part = block[at:at + segment_size]
        named = {"WARC-Type": kind if first else "continuation", "WARC-Record-ID": f"<{record_id}>" if first else f"<{record_id}:{number}>",
                 "WARC-Date": date, "Content-Length": str(len(part))}
        if first:
            named |= {name.replace("_", "-"): value for name, value in fields.items() if value is not None}
            named["Content-Type"] = "application/http; msgtype=response"
        if len(cuts) > 1:
            named["WARC-Segment-Number"] = str(number)
            if not first:
                named["WARC-Segment-Origin-ID"] = f"<{record_id}>"
            if last:
                named["WARC-Segment-Total-Length"] = str(len(block))
        lines = [f"{name}: {value}".encode() for name, value in named.items()]
        yield b"\r\n".join([VERSION, *lines, b"", part])


def safe_uri(uri: str) -> str:
    """``uri`` with the characters that would end a header field percent-encoded."""
    return CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", uri)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields and block of each record of an archive file, which may be
    compressed by gzip as a whole or record by record. Raises ValueError where
    something else than a record begins, or a record is cut off."""
    data = memoryview(gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive)
    held, at = data.obj, 0
    while at < len(data):
        end = held.find(b"\r\n\r\n", at)
        if held[at:at + 5] != b"WARC/" or end < 0:
            raise ValueError(f"no record begins at byte {at}")
        fields = read_fields(held[at:end])
        at = end + 4 + int(fields["content-length"])
        if at > len(data):
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield fields, data[end + 4:at]
        while held[at:at + 2] == b"\r\n":
            at += 2
