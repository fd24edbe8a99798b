"""Derivatives of web-archive responses: metadata and plain-text conversion records.

A record is a row (headers map<string,string>, block binary), as it stands in a WARC
file. Every response yields one metadata record and, if it is text, one conversion
record. Both refer to the response by its record id, target and date and to each
other, carry digests of their own blocks, and the metadata keeps the response's own
digests and HTTP headers. `serialised` turns records into gzip members, which are a
WARC file when written one after another, and `parse_records` reads them back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

# Whatever the page ends in belongs to the last token, so that a page is read once however it is cut off.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?[a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
#: Bytes that a payload may unpack to. Beyond them it is taken for a trap and marked unreadable.
MOST_UNPACKED = 256 << 20
#: Elements that run on in the line. All others begin a new one.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u "
    "var wbr".split())
_TITLE = re.compile(r"<title\b[^>]*+>(.*)</title\s*>\Z", re.DOTALL | re.IGNORECASE)
_LINK = re.compile(r"(?:^|[\s\"'/])href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)


def plain_text(page: str, tokens: list[re.Match]) -> str:
    """The readable text of an HTML page between its tokens, one line per block element, without its title."""
    parts, at = [], 0
    for token in tokens:
        name = token[2]
        parts += page[at:token.start()], "\n" if name and name.lower().lstrip("/") not in INLINE else ""
        at = token.end()
    text = html.unescape("".join([*parts, page[at:]]))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and payload. A block without a head is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    if not lines[0].startswith("HTTP/"):
        return "", {}, block
    pairs = (line.partition(":") for line in lines[1:])
    return lines[0], {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}, payload


def _without_chunks(body: bytes) -> bytes:
    """The joined chunks; a body that was cut off keeps what is there."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        amount = int(size[1], 16)
        if not amount:
            break
        parts.append(body[size.end():size.end() + amount])
        at = size.end() + amount + 2
    return b"".join(parts)


def _inflated(body: bytes, window: int) -> bytes:
    """All gzip members or the one deflate stream; a body that was cut off keeps what is there."""
    parts, room = [], MOST_UNPACKED
    while body:
        stream = zlib.decompressobj(window)
        parts.append(stream.decompress(body, room + 1))
        room -= len(parts[-1])
        if room < 0:
            raise OSError("the payload unpacks to too much")
        body = stream.unused_data if stream.unused_data[:2] == b"\x1f\x8b" else b""
    return b"".join(parts)


def unpacked(payload: bytes, http: dict[str, str]) -> bytes | None:
    """The payload without the chunks and compression that the HTTP headers name; None if that fails.

    Some archives store plain bodies under the original headers. They are recognised where
    the form has a mark of its own, which chunks and gzip have.
    """
    names = f"{http.get('content-encoding', '')},{http.get('transfer-encoding', '')}".lower().split(",")
    for name in reversed([name.strip() for name in names]):
        if not payload or name in ("", "identity"):
            continue
        try:
            if name == "chunked":
                payload = _without_chunks(payload) if _CHUNK.match(payload) else payload
            elif name in ("gzip", "x-gzip"):
                payload = _inflated(payload, 31) if payload[:2] == b"\x1f\x8b" else payload
            elif name == "deflate":
                try:
                    payload = _inflated(payload, 15)
                except zlib.error:  # many servers leave out the zlib header
                    payload = _inflated(payload, -15)
            elif name in ("br", "zstd"):
                codec = "brotli" if name == "br" else name
                payload = pa.CompressedInputStream(pa.BufferReader(payload), codec).read(MOST_UNPACKED + 1)
                if len(payload) > MOST_UNPACKED:
                    return None
            else:
                return None
        except (zlib.error, OSError):
            return None
    return payload


def decoded(payload: bytes, content_type: str) -> str:
    """Text by the declared character set; what does not fit it is replaced."""
    found = _CHARSET.search(content_type) or _CHARSET.search(payload[:2048].decode("latin-1"))
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived_records(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of a response and, if it is text that can be unpacked, its conversion."""
    source = headers.get("WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(block))}>"
    target = headers.get("WARC-Target-URI", "")
    status, http, payload = split_http(block)
    content_type = http.get("content-type", "text/html")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    is_text = content_type.lower().startswith(("text/", "application/xhtml"))
    body = unpacked(payload, http) if is_text else None
    unreadable = is_text and body is None
    is_text = body is not None
    page = decoded(body, content_type) if is_text else ""

    def record(kind: str, mime: str, body: bytes) -> tuple[dict[str, str], bytes]:
        made = {
            "WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source,
            "WARC-Refers-To-Target-URI": target, "WARC-Refers-To-Date": headers.get("WARC-Date", ""),
            "WARC-Target-URI": target, "WARC-Date": headers.get("WARC-Date", ""),
            "WARC-Concurrent-To": ids["metadata" if kind == "conversion" else "conversion"] if is_text else "",
            "WARC-Block-Digest": digest(body), "Content-Type": mime, "Content-Length": str(len(body)),
        }
        return {name: value for name, value in made.items() if value}, body

    tokens = list(_TOKEN.finditer(page))
    title = next((_TITLE.match(token[0]) for token in tokens if (token[1] or "").lower() == "title"), None)
    found = (_LINK.search(token[3]) for token in tokens if (token[2] or "").lower() == "a")
    links = [next(filter(None, link.groups()), "") for link in found if link]
    fields = [("http-status", status), ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    fields.append(("payload-unreadable", "yes" if unreadable else ""))
    fields += [(f"source-{name.lower()}", headers.get(name, "")) for name in ("WARC-Payload-Digest", "WARC-Block-Digest")]
    fields += [(f"http-{name}", value) for name, value in sorted(http.items())]
    for link in dict.fromkeys(links):
        try:
            fields.append(("outlink", urljoin(target, html.unescape(link).strip())))
        except ValueError:  # not an address, such as an unclosed bracket
            fields.append(("outlink-invalid", link))
    lines = (f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value)
    out = [record("metadata", "application/warc-fields", "".join(lines).encode("utf-8", "replace"))]
    if is_text:
        text = page if content_type.lower().startswith("text/plain") else plain_text(page, tokens)
        out.append(record("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return out


def serialised(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of a WARC file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file, compressed or not."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    while data.strip():
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(headers["Content-Length"])
        yield headers, rest[:length]
        data = rest[length + 4:]


def derive(records: DataFrame) -> DataFrame:
    """Derivatives of the responses in a table (headers, block), with `record`, the serialised form.

    Other record types yield nothing. A null block is an empty page. A response without
    an id is given one from its content, and null headers mean it has none at all, not even a
    type, so it is skipped. Repeated responses yield repeated derivatives with equal ids.
    Extra columns are ignored. An empty table gives no rows.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                made = []
                part = batch.slice(first, 256)
                for headers, block in zip(part.column("headers"), part.column("block"), strict=True):
                    named = {name: value for name, value in headers.as_py() or [] if value is not None}
                    if named.get("WARC-Type", "").lower() == "response":
                        made += derived_records(named, block.as_py() or b"")
                yield pa.RecordBatch.from_arrays([
                    pa.array([list(headers.items()) for headers, _ in made], pa.map_(pa.string(), pa.string())),
                    pa.array([block for _, block in made], pa.binary()),
                    pa.array([serialised(*one) for one in made], pa.binary())], names=["headers", "block", "record"])

    return records.select("headers", "block").mapInArrow(
        build, "headers map<string,string>, block binary, record binary")
