"""Derived web-archive records: metadata and plain text for every captured response.

Each response record gives a ``metadata`` record, with the source's HTTP
headers, title and links, and a ``conversion`` record, with the page's plain
text.  Both name the response they come from and repeat its address, date and
payload digest, so they can be traced back without the response itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.session import ship_package

VERSION = b"WARC/1.1\r\n"
_IDS = uuid.uuid5(uuid.NAMESPACE_URL, "urn:geopanel:web-archive")

_TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
_TAG_STOP = re.compile(r"""[>"']""")
_HIDDEN = re.compile(r"<(script|style|noscript|template|head|nav)\b", re.I)
_HIDDEN_ENDS = {name: re.compile(rf"</{name}\s*>", re.I)
                for name in ("script", "style", "noscript", "template", "head", "nav")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|aside"
                    r"|blockquote|pre|title|body|main|figure|form|dl|dt|dd|hr)\b", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
_LINK = re.compile(r"<a(?=\s)", re.I)
_HREF = re.compile(r"""<a(?:[^>"']|"[^"]*"|'[^']*')*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class _Tags:
    """Finds where tags end, in time that grows with the page even if none is closed."""

    def __init__(self, page: str):
        self.page = page
        self.last = page.rfind(">")
        self._last_quotes = {quote: page.rfind(quote) for quote in "\"'"}
        # Places behind a quoted value from which a quote is left open.
        self._open: set[int] = set()

    def end(self, start: int) -> int | None:
        """The place behind the tag at ``start``; a ">" in a quoted value doesn't close it.

        Where a quote is never closed, the first ">" counts.  None without any.
        """
        if start > self.last:
            return None
        at, passed = start, []
        while at <= self.last and at not in self._open:
            stop = _TAG_STOP.search(self.page, at)
            if stop[0] == ">":
                return stop.end()
            if stop.start() == self._last_quotes[stop[0]]:
                break
            at = self.page.index(stop[0], stop.end()) + 1
            passed.append(at)
        self._open.update(passed)
        return self.page.index(">", start) + 1


def plain_text(page: str) -> str:
    """The text a reader sees: a line per block, without scripts, styles or navigation."""
    tags, out, at, unclosed = _Tags(page), [], 0, set()
    while tag := _TAG_START.search(page, at):
        start = tag.start()
        out.append(page[at:start].replace("\n", " "))
        hidden = _HIDDEN.match(page, start)
        name = hidden[1].lower() if hidden else "!--" if page.startswith("<!--", start) else None
        at = start
        if start > tags.last:
            break
        if name and name not in unclosed:
            if name == "!--":
                stop = page.find("-->", start + 4) + 3
            else:
                close = _HIDDEN_ENDS[name].search(page, page.index(">", start) + 1)
                stop = close.end() if close else 2
            if stop > 2:
                at = stop
                out.append(" ")
                continue
            # Without an end from here on, no later one has an end either.
            unclosed.add(name)
        if _BREAK.match(page, start):
            out.append("\n")
        at = tags.end(start)
    out.append(page[at:].replace("\n", " "))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape("".join(out)))).strip()


def page_title(page: str) -> str:
    """The text of the first title element, empty without one."""
    start = _TITLE.search(page)
    opened = page.find(">", start.end()) + 1 if start else 0
    end = _TITLE_END.search(page, opened) if opened else None
    return html.unescape(page[opened:end.start()]) if end else ""


def page_links(page: str) -> list[str]:
    """The addresses that the page links to, in order."""
    tags, found, at = _Tags(page), [], 0
    while link := _LINK.search(page, at):
        at = tags.end(link.start()) or len(page)
        if href := _HREF.match(page, link.start(), at):
            found.append(html.unescape(href[1] or href[2] or href[3] or ""))
    return found


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """An identifier that depends only on its parts, so a repeated task makes the same one."""
    return f"<urn:uuid:{uuid.uuid5(_IDS, chr(0).join(parts))}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def build_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A complete record; headers without a value are left out."""
    lines = [f"{name}: {_one_line(value)}\r\n".encode() for name, value in headers if value]
    return b"".join([VERSION, *lines, b"Content-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        headers[name.decode("utf-8", "replace").strip().lower()] = \
            value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    return headers, rest[:int(length)] if length.isdigit() else rest


def response_record(url: str | None, page: str | None, date: str) -> bytes:
    """A response record for a page that was stored without its HTTP exchange."""
    payload = (page or "").encode()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload)) + payload
    return build_record([
        ("WARC-Type", "response"), ("WARC-Record-ID", record_id("response", url or "", digest(block))),
        ("WARC-Date", date), ("WARC-Target-URI", url),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Block-Digest", digest(block)), ("WARC-Payload-Digest", digest(payload))], block)


def derivatives(response: bytes) -> list[dict]:
    """The metadata and conversion records of one response record."""
    source, block = parse_record(response)
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *http = head.decode("utf-8", "replace").split("\r\n")
    page = payload.decode("utf-8", "replace")
    origin = source.get("warc-record-id", "")
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    fields = [("http-status", status), *(("http-header", h) for h in http if h),
              ("title", page_title(page)), *(("outlink", link) for link in page_links(page))]
    about = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v).encode()
    made = []
    for kind, mime, data in (("metadata", "application/warc-fields", about),
                             ("conversion", "text/plain; charset=utf-8", plain_text(page).encode())):
        name = record_id(kind, origin)
        made.append({
            "type": kind, "record_id": name, "refers_to": origin,
            "target_uri": source.get("warc-target-uri"), "payload_digest": payload_digest,
            "block_digest": digest(data),
            "record": build_record([
                ("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", source.get("warc-date")),
                ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Refers-To", origin),
                ("WARC-Refers-To-Target-URI", source.get("warc-target-uri")),
                ("WARC-Refers-To-Date", source.get("warc-date")), ("Content-Type", mime),
                ("WARC-Payload-Digest", payload_digest), ("WARC-Block-Digest", digest(data))], data)})
    return made


_MADE = pa.schema([("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                   ("target_uri", pa.string()), ("payload_digest", pa.string()),
                   ("block_digest", pa.string()), ("record", pa.binary())])
_MADE_COLUMNS = ("type string, record_id string, refers_to string, target_uri string, "
                 "payload_digest string, block_digest string, record binary")
_ROWS_AT_ONCE = 500


def _responses(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                made = [response_record(u, p, date) for u, p in
                        zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made, pa.binary())],
                                                 ["page_id", "record"])
    return run


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            rows, at = [], []
            for k, record in enumerate(part.column(1).to_pylist()):
                if record is not None:
                    made = derivatives(record)
                    rows += made
                    at += [k] * len(made)
            made = pa.RecordBatch.from_pylist(rows, schema=_MADE)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(at, pa.int64())), *made.columns],
                ["page_id", *_MADE.names])


def page_responses(pages: DataFrame, date: str) -> DataFrame:
    """``page_id`` and a response ``record`` for each row of ``page_id, url, html``.

    ``date`` is the capture date to state, as ``YYYY-MM-DDThh:mm:ssZ``.  A null
    page has an empty payload; a null address is left out of the headers.
    """
    ship_package(pages.sparkSession)
    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(_responses(date), f"page_id {key}, record binary")


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``page_id`` and ``record``, a complete response record.
    Returns ``page_id``, ``type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``payload_digest`` (of the source), ``block_digest`` and the
    new ``record``.  Null records give none; equal responses give equal records.
    """
    ship_package(responses.sparkSession)
    key = responses.schema["page_id"].dataType.simpleString()
    return responses.select("page_id", "record") \
        .mapInArrow(_derived, f"page_id {key}, {_MADE_COLUMNS}")


def compressed(records: DataFrame) -> DataFrame:
    """The records with ``record`` as a gzip member; members joined in any order make a file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("record")
            data = [None if r is None else gzip.compress(r, mtime=0)
                    for r in batch.column(k).to_pylist()]
            yield batch.set_column(k, "record", pa.array(data, pa.binary()))
    ship_package(records.sparkSession)
    return records.mapInArrow(run, records.schema)
