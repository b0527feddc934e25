"""Metadata and plain-text records derived from archived web responses.

Each response record of a web archive gives a ``metadata`` record with what is
known of the page and a ``conversion`` record with its plain text.  Both refer
to the response by its id and carry its address and date.  Record ids derive
from the response's id, so a second run names the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tagreach.llm.page_blocks import read_page
from tagreach.llm.words import small_batches

DERIVED = ("source_id long, warc_type string, record_id string, refers_to string, "
           "target_uri string, warc_date string, content_type string, block_digest string, "
           "source_headers map<string,string>, record binary, problem string")
_FIELDS = [f.strip().split(" ")[0] for f in DERIVED.split(", ")]
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for addresses


def digest(block: bytes) -> str:
    """A labelled digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def header_lines(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and named fields of a header; folded lines are joined, names lower-cased."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first, fields


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as it stands in an archive file."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _charset(content_type: str) -> str:
    name = content_type.lower().partition("charset=")[2].split(";")[0].strip(" \"'") or "utf-8"
    try:
        b"text".decode(name, "replace").encode(name, "replace")
        return name
    except (LookupError, UnicodeError, ValueError):
        return "utf-8"


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body, as far as its chunk sizes can be read."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return b"".join(parts) if parts else body  # stored without its chunk sizes
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) or body


def content(body: bytes, http: dict[str, str]) -> bytes | None:
    """The body of a response without its transfer and content encodings; None if unreadable.

    Archives often store bodies decoded but keep the headers, so a body that does
    not begin as its encoding does is taken as it is.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for encoding in reversed(http.get("content-encoding", "").lower().split(",")):
        encoding = encoding.strip()
        if encoding in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b":
            reader = zlib.decompressobj(31)
        elif encoding == "deflate":
            reader = zlib.decompressobj(15 if body[:1] == b"\x78" else -15)
        elif encoding in ("", "identity", "gzip", "x-gzip"):
            continue
        else:
            return None
        try:
            body = reader.decompress(body)
        except zlib.error:
            return None
    return body


def derive(record: bytes | None) -> list[dict]:
    """The records derived from one archived record.

    Records of other types give none.  A record that cannot be read gives one
    row that says why.  Bodies in an encoding other than gzip or deflate, or
    damaged ones, give metadata alone.
    """
    head, gap, rest = (record or b"").partition(b"\r\n\r\n")
    version, source = header_lines(head)
    if not version.startswith("WARC/") or not gap:
        return [{"problem": "not an archive record"}]
    if source.get("warc-type", "").lower() != "response":
        return []
    if "warc-record-id" not in source:
        return [{"problem": "no record id"}]
    size = source.get("content-length", "")
    if not size.isdecimal() or int(size) > len(rest):
        return [{"problem": "shorter than its stated length", "refers_to": source["warc-record-id"]}]
    block = rest[:int(size)]
    http_head, _, body = block.partition(b"\r\n\r\n")
    status, http = header_lines(http_head)
    kind = http.get("content-type", "")
    is_text = kind.lower().startswith("text/") or "html" in kind.lower() or not kind
    read = content(body, http)
    is_text = is_text and read is not None
    decoded = read.decode(_charset(kind), "replace") if is_text else ""
    plain = "\n".join(read_page(decoded).blocks) if "plain" not in kind else decoded
    known = {"http-status": (status.split(" ") + [""])[1], "http-content-type": kind,
             "source-block-digest": source.get("warc-block-digest", digest(block)),
             "source-payload-digest": source.get("warc-payload-digest", digest(body)),
             "text-characters": str(len(plain)),
             **{f"http-{k}": v for k, v in http.items() if k in ("last-modified", "etag",
                                                                 "content-language")}}
    about = "".join(f"{k}: {v}\r\n" for k, v in known.items()).encode()
    out = []
    for warc_type, content_type, written in (
            ("metadata", "application/warc-fields", about),
            ("conversion", "text/plain; charset=utf-8", plain.encode("utf-8", "replace"))):
        if warc_type == "conversion" and not is_text:
            continue
        record_id = f"<urn:uuid:{uuid.uuid5(_SPACE, source['warc-record-id'] + warc_type)}>"
        headers = {"WARC-Type": warc_type, "WARC-Record-ID": record_id,
                   "WARC-Refers-To": source["warc-record-id"],
                   "WARC-Target-URI": source.get("warc-target-uri", ""),
                   "WARC-Date": source.get("warc-date", ""),
                   "WARC-Block-Digest": digest(written), "Content-Type": content_type}
        out.append({"warc_type": warc_type, "record_id": record_id,
                    "refers_to": source["warc-record-id"],
                    "target_uri": source.get("warc-target-uri"),
                    "warc_date": source.get("warc-date"), "content_type": content_type,
                    "block_digest": headers["WARC-Block-Digest"],
                    "source_headers": list((source | {f"http:{k}": v for k, v in http.items()}
                                            ).items()),
                    "record": write_record(headers, written)})
    return out


_ARROW = pa.schema([(f, pa.int64() if f == "source_id" else pa.binary() if f == "record" else
                     pa.map_(pa.string(), pa.string()) if f == "source_headers" else pa.string())
                    for f in _FIELDS])


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "record"):
        rows = [{"source_id": source, **row}
                for source, record in zip(batch.column("source_id").to_pylist(),
                                          batch.column("record"))
                for row in derive(record.as_py())]
        yield pa.RecordBatch.from_pydict({f: [r.get(f) for r in rows] for f in _FIELDS}, _ARROW)


def derived_records(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from archived responses.

    ``records`` has ``source_id`` (any number, carried along) and ``record``
    (a whole record as bytes); other columns are ignored.  Returns one row per
    derived record with its fields and, in ``record``, the bytes to write to an
    archive.  Unreadable and null records give a row with ``problem`` alone.
    """
    return records.select("source_id", "record").mapInArrow(_derive_all, DERIVED)
