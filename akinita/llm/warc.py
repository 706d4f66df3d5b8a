"""Derived WARC records: metadata and plain text of archived responses.

Every response gives a metadata record, which keeps the source's HTTP status and headers,
title and digests, and, if its body is text, a conversion record with the plain text. Both
name the response in ``WARC-Refers-To`` and carry the digest of their own block; the two name
each other's source by the same URI and date.

Input: one row a response with its WARC ``headers`` (map) and its ``block`` (binary: HTTP head
and body). Edge cases: other record types are ignored; a response without block or headers
gives a metadata record that says as much as is known; a response without record id gives
records without ``WARC-Refers-To``; chunked and compressed bodies are decoded, unless the archive
has done so already, and a body in a coding that is broken or not known here gives no plain text;
bytes that do not fit the stated character set are replaced; repeated headers are all kept;
repeated responses give repeated records with equal ids; extra columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from hashlib import sha1
from html import unescape
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|"
    r"<(title)\b[^>]*>.*?(?:</title\s*>|\Z)")
TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)(?:</title\s*>|\Z)")
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*+>"""
BREAK = re.compile(
    r"(?i)</?(?:p|br|div|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|article|section|header|footer|nav|"
    r"aside|main|pre|blockquote|form|hr|body|html|head)\b" + ATTRIBUTES)
TAG = re.compile(r"<[a-zA-Z/!?]" + ATTRIBUTES)
BLANKS = re.compile(r"[^\S\n]+")
GAPS = re.compile(r" ?\n\s*")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]*\r\n")
VERSION = "WARC/1.1"
SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, "
          "headers map<string, string>, block binary")


def plain_text(html: str) -> str:
    """The visible text, one line for each block of the page."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", BLANKS.sub(" ", html.replace("\n", " ")))))
    return GAPS.sub("\n", BLANKS.sub(" ", unescape(text))).strip()


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers with lower-case names, and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in pairs], body


def unchunked(body: bytes) -> bytes:
    """A chunked body in one piece; a body that does not start with a chunk as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else body


def payload(http: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The body without its transfer and content codings, or None if one cannot be undone."""
    def codings(name):
        return [c.strip().lower() for k, v in http if k == name for c in v.split(",") if c.strip()]

    if "chunked" in codings("transfer-encoding"):
        body = unchunked(body)
    for coding in reversed(codings("content-encoding")):
        if coding in ("gzip", "x-gzip"):
            if not body.startswith(b"\x1f\x8b"):
                continue
            kind = 31
        elif coding == "deflate":
            # Many servers leave out the frame that belongs around deflated data.
            kind = 15 if body[:1] == b"\x78" else -15
        elif coding == "identity":
            continue
        else:
            return None
        try:
            body = zlib.decompressobj(kind).decompress(body)
        except zlib.error:
            return None
    return body


def decoded(body: bytes, content_type: str) -> str:
    stated = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(stated[1] if stated else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def derived(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict:
    """One record whose id follows from its type, its source and its content."""
    origin = source.get("WARC-Record-ID")
    name = sha1(f"{kind} {origin} {source.get('WARC-Target-URI')} ".encode() + block).digest()
    record_id = f"<urn:uuid:{UUID(bytes=name[:16], version=5)}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": origin,
               "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
               "WARC-Block-Digest": digest(block), "Content-Type": content_type,
               "Content-Length": str(len(block))}
    return {"record_id": record_id, "warc_type": kind, "refers_to": origin,
            "target_uri": headers["WARC-Target-URI"], "block": block,
            "headers": [(k, v) for k, v in headers.items() if v is not None]}


def records_of(source: dict[str, str], block: bytes) -> list[dict]:
    """The metadata record of one response and, for text, its conversion record."""
    status, http, body = http_parts(block)
    kind = dict(http).get("content-type", "")
    fields = [("source-status", status), *((f"source-{k}", v) for k, v in http),
              ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
              ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(body))]
    texts, body = [], payload(http, body)
    if body and (not kind or re.match(r"(?i)text/|application/xhtml", kind)):
        page = decoded(body, kind)
        markup = not re.match(r"(?i)text/plain", kind)
        if markup and (title := TITLE.search(page)):
            fields.append(("title", " ".join(unescape(title[1]).split())))
        text = plain_text(page) if markup else page
        texts = [derived("conversion", source, "text/plain; charset=utf-8",
                         text.encode("utf-8", "replace"))]
        fields.append(("conversion-id", texts[0]["record_id"]))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return [derived("metadata", source, "application/warc-fields", lines.encode()), *texts]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses, in the columns of ``SCHEMA``."""
    kind = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()),
                      ("refers_to", pa.string()), ("target_uri", pa.string()),
                      ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def derive(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, made = batch.slice(start, 256), []
                for headers, block in zip(part.column("headers"), part.column("block")):
                    source = dict(headers.as_py() or ())
                    if source.get("WARC-Type", "response") == "response":
                        made += records_of(source, block.as_py() or b"")
                yield pa.RecordBatch.from_pylist(made, kind)

    return responses.select("headers", "block").mapInArrow(derive, SCHEMA)


def serialised(record: dict) -> bytes:
    """A record of ``SCHEMA`` as the bytes of a WARC file; files are records in a row."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in dict(record["headers"]).items())
    return f"{VERSION}\r\n{lines}\r\n".encode() + bytes(record["block"]) + b"\r\n\r\n"
