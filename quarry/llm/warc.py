"""Derived web-archive records: metadata and plain text for each archived response."""

from __future__ import annotations

import html
import re
import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame

# Elements whose content is never shown; a page's head also holds its title.
UNSEEN = ("script", "style", "template", "noscript", "head", "title")
CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in UNSEEN}
BLOCKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article nav header footer blockquote pre".split())
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)?")
HREF = re.compile(r"\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|[\"']?([^\s>]+))", re.I)
MARKUP = ("text/html", "application/xhtml+xml", "text/xml", "application/xml")
TEXT_TYPES = ("text/", "application/xhtml+xml", "application/xml", "application/json")
TAG_STARTS = frozenset(string.ascii_letters + "/!?")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
SPACE = re.compile(r"[^\S\n]+")


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def headers_of(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and header fields of a block; folded lines belong to the field before them."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, mark, value in (line.partition(":") for line in lines) if mark]


def head_and_body(block: bytes) -> tuple[bytes, bytes]:
    found = re.search(rb"\r?\n\r?\n", block)
    return (block[: found.start()], block[found.end() :]) if found else (block, b"")


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that was stored without its chunk sizes stays as it is."""
    content, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        content.append(body[size.end() : size.end() + length])
        at = size.end() + length
        if not length or at >= len(body):
            return b"".join(content)
        at += 2 if body[at : at + 2] == b"\r\n" else 1
    return b"".join(content) if content else body


def unpacked(body: bytes, coding: str) -> bytes | None:
    """A body without its content coding; null for codings other than gzip and deflate.

    Damaged data give what precedes the damage; a body that was stored unpacked stays as it is.
    """
    if coding in ("", "identity"):
        return body
    if coding not in ("gzip", "x-gzip", "deflate"):
        return None
    # Deflate comes with a zlib header or without one.
    for window in (47, -15) if coding == "deflate" else (47,):
        reader, content, rest = zlib.decompressobj(window), [], body
        try:
            while rest:
                content.append(reader.decompress(rest[:65536]))
                rest = reader.unused_data + rest[65536:] if reader.eof else rest[65536:]
                if reader.eof:
                    reader = zlib.decompressobj(window)
        except zlib.error:
            pass
        if any(content):
            return b"".join(content)
    return body


def read_page(page: str) -> tuple[str, list[str], str]:
    """Title, links and readable text (one block element a line) of an HTML page, in one pass.

    Comments and hidden elements that are never closed hide nothing but their tag.
    """
    shown, links, title = [], {}, None
    at = muted = 0
    unclosed = set()

    def closing(name: str, start: int) -> re.Match | None:
        # What is not closed behind one place is not closed behind any later one.
        found = None if name in unclosed else CLOSING[name].search(page, start)
        if not found:
            unclosed.add(name)
        return found

    def show(text: str) -> None:
        if at >= muted:
            shown.append(text)

    while (start := page.find("<", at)) >= 0:
        show(page[at:start])
        at = start
        if page.startswith("<!--", at) and "<!--" not in unclosed:
            if (end := page.find("-->", at + 4)) >= 0:
                show(" ")
                at = end + 3
                continue
            unclosed.add("<!--")
        if page[at + 1 : at + 2] not in TAG_STARTS or (end := page.find(">", at)) < 0:
            show("<")
            at += 1
            if at < len(page) and page[at] in TAG_STARTS:
                break
            continue
        slash, name = TAG_NAME.match(page, at).groups()
        name = (name or "").lower()
        if name == "a" and not slash and (link := HREF.search(page, at, end)):
            links[html.unescape(next(filter(None, link.groups()), ""))] = None
        close = closing(name, end + 1) if name in CLOSING and not slash else None
        if name == "title" and close and title is None:
            title = SPACE.sub(" ", html.unescape(page[end + 1 : close.start()])).strip().replace("\n", " ")
        show("\n" if name in BLOCKS else " " if close and name != "title" else "")
        if close and name == "head":
            muted = max(muted, close.end())
        at = close.end() if close and name not in ("head", "title") else end + 1
    show(page[at:])
    lines = (SPACE.sub(" ", line).strip() for line in html.unescape("".join(shown)).split("\n"))
    return title or "", [link for link in links if link], "\n".join(filter(None, lines))


def write_record(fields: list[tuple[str, str]], body: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("WARC-Block-Digest", digest(body)), ("Content-Length", str(len(body)))])
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple[str, str, str, bytes]]:
    """(type, record id, id of the source, record) of the derivatives; none for other record types."""
    head, rest = head_and_body(record or b"")
    version, fields = headers_of(head)
    source = {name.lower(): value for name, value in fields}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    http, body = head_and_body(rest[: int(length)] if length.isdecimal() else rest)
    status, http_fields = headers_of(http)
    sent = {name.lower(): value for name, value in http_fields}
    kind = sent.get("content-type", "")
    media = kind.partition(";")[0].strip().lower()
    if "chunked" in sent.get("transfer-encoding", "").lower():
        body = unchunked(body)
    for coding in reversed(sent.get("content-encoding", "").lower().split(",")):
        body = body if body is None else unpacked(body, coding.strip())
    # Without a type, a body counts as a page unless it holds null bytes.
    readable = body is not None and (media.startswith(TEXT_TYPES) if media else b"\0" not in body[:1024])
    title, links, text = "", [], None
    if readable:
        charset = CHARSET.search(kind.encode()) or CHARSET.search(body[:1024])
        try:
            text = body.decode(charset[1].decode() if charset else "utf-8", "replace")
        except LookupError:
            text = body.decode("utf-8", "replace")
        if not media or media in MARKUP:
            title, links, text = read_page(text)
    facts = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in http_fields),
             ("title", title), *(("outlink", re.sub(r"\s", "", link)) for link in links)]
    made = []
    for type_, content, written_as in (("metadata", "".join(f"{name}: {value}\r\n" for name, value in facts), "application/warc-fields"),
                                       ("conversion", text, "text/plain; charset=utf-8")):
        if content is None:
            continue
        data = content.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, source['warc-record-id'] + type_)}>"
        kept = [(name, source[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-Warcinfo-ID")
                if name.lower() in source]
        made.append((type_, record_id, source["warc-record-id"], write_record(
            [("WARC-Type", type_), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["warc-record-id"]), *kept,
             ("Content-Type", written_as)], data)))
    return made


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata record for every archived response, and a conversion record if it holds text.

    ``responses`` has ``page_id`` and ``record``, one whole WARC record with its HTTP response.
    Returns ``page_id``, ``type``, ``record_id``, ``refers_to`` and ``record``.  Both
    derivatives name the response they come from and keep its address, date and payload digest;
    the metadata record also lists the HTTP header fields, the title and the links.  Record ids
    follow from the source's id, so a repeated run gives the same records.  Bodies sent in chunks
    or packed with gzip or deflate are decoded first; images and other data that are not text, or
    packed otherwise, have the metadata record only.  Null, damaged and
    other records (requests, for example) have no derivatives.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(page_id, *made) for page_id, record in zip(batch.page_id, batch.record, strict=True)
                                for made in derive(record)], columns=["page_id", "type", "record_id", "refers_to", "record"])

    return responses.select("page_id", "record").mapInPandas(
        convert, "page_id long, type string, record_id string, refers_to string, record binary")
