"""Web-archive derivatives: links, digests and text."""

from __future__ import annotations

import base64
import email
import email.policy
import gzip
import hashlib
import io
import time

import pytest

from geopanel.llm import warc

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style></head><body>
<script>var t="</p>";</script><!-- gone > --><nav>menu</nav>
<h1>Head</h1><p>One <b>two</b>&nbsp;three<br>four</p><a title="a > b" href='/next?x=1&amp;y=2'>go</a>
</body></html>"""
DATE = "2001-02-03T04:05:06Z"


def test_plain_text():
    assert warc.plain_text(PAGE) == "Head\nOne two three\nfour\ngo"
    assert warc.plain_text("") == ""
    assert warc.plain_text("1 < 2 <b") == "1 < 2 <b"


@pytest.mark.parametrize(("page", "text"), [
    ("<p title='a > b'>x</p>y", "x\ny"), ("<!-- a <p> 'b --> c", "c"), ("<!-- a <b>b", "b"),
    ("<nav>a</NAV >b<nav>c", "bc"), ("a <b title=\"x>c</b>", "a c"), ("a<script>if (a<b) '</p>'</script>b", "a b"),
])
def test_tags_of_odd_pages(page, text):
    assert warc.plain_text(page) == text


def test_titles_and_links():
    page = ("<title>a &lt; b</title ><title>c</title><a  id='>' HREF = x&amp;y>1</a><a name=z>2</a>"
            "<area href=no><!-- <a href='in comment'> --><a href=\"'\">3<a href='last'")
    assert warc.page_title(page) == "a < b"
    assert warc.page_links(page) == ["x&y", "in comment", "'", "last"]
    assert warc.page_title("<title") == warc.page_title("<title>x") == "" and warc.page_links("<a href") == []


@pytest.mark.parametrize("unit", [
    "<a x ", "<!--", "<nav>", "<title>", "<title ", "<a \"", "<a x\">\" ", "<a '\">", "</nav ", "<script", "<", ">'", "<a href=",
    "<!-- ' -->", "&", " \n "])
@pytest.mark.parametrize("end", ["", ">", "\"", "'"])
def test_broken_markup_takes_time_in_proportion(unit, end):
    page = unit * (1_000_000 // len(unit)) + end
    started = time.process_time()
    warc.plain_text(page), warc.page_title(page), warc.page_links(page)
    assert time.process_time() - started < 5


def read_archive(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Records by the lengths they state, as an independent reader of the format sees them."""
    records = []
    stream = io.BytesIO(data)
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = email.message_from_bytes(b"".join(iter(stream.readline, b"\r\n")), policy=email.policy.HTTP)
        block = stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        records.append((dict(headers), block))
    return records


def test_an_archive_of_all_records_can_be_read(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", PAGE * k) for k in range(4)],
                                  "page_id long, url string, html string")
    made = warc.derive_records(warc.page_responses(pages, DATE)).collect()
    records = read_archive(b"".join(bytes(r["record"]) for r in made))
    assert [(h["WARC-Type"], h["WARC-Record-ID"], h["WARC-Refers-To"]) for h, _ in records] \
        == [(r["type"], r["record_id"], r["refers_to"]) for r in made]
    for headers, block in records:
        sha = base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert headers["WARC-Block-Digest"] == f"sha1:{sha}"


def test_records_name_their_source(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", PAGE, "x"), (2, None, "plain", "y"), (3, "http://b.example/", None, "z"),
         (3, "http://b.example/", None, "z")], "page_id long, url string, html string, record string")
    responses = warc.page_responses(pages, DATE)
    sources = {r["page_id"]: warc.parse_record(bytes(r["record"])) for r in responses.collect()}
    rows = warc.derive_records(responses).collect()
    assert len(rows) == 8
    for r in rows:
        source, block = sources[r["page_id"]]
        headers, data = warc.parse_record(bytes(r["record"]))
        assert headers["warc-type"] == r["type"]
        assert headers["warc-refers-to"] == r["refers_to"] == source["warc-record-id"]
        assert headers["warc-payload-digest"] == source["warc-payload-digest"] \
            == warc.digest(block.partition(b"\r\n\r\n")[2])
        assert headers["warc-block-digest"] == r["block_digest"] == warc.digest(data)
        assert headers["warc-date"] == headers["warc-refers-to-date"] == DATE
        assert headers.get("warc-target-uri") == source.get("warc-target-uri")
        assert int(headers["content-length"]) == len(data)
        if r["page_id"] == 1 and r["type"] == "metadata":
            text = data.decode()
            assert "title: A & B\r\n" in text and "outlink: /next?x=1&y=2\r\n" in text
            assert "http-header: Content-Type: text/html; charset=utf-8\r\n" in text
    assert len({r["record_id"] for r in rows}) == 6
    packed = warc.compressed(warc.derive_records(responses)).collect()
    assert sorted(gzip.decompress(bytes(r["record"])) for r in packed) \
        == sorted(bytes(r["record"]) for r in rows)


def test_missing_records(spark):
    empty = spark.createDataFrame([(1, None)], "page_id long, record binary")
    assert warc.derive_records(empty).collect() == []
