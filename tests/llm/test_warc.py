"""WARC derivatives: links between records, digests and visible text."""

from __future__ import annotations

import hashlib
import time

from storelens.llm.warc import derivatives, derive_records, parse_response, read_page

# A page and its record, made up for this test.
PAGE = (
    "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no <p> --><p>One <b>two</b>&eacute;"
    "<p>three<br>4 < 5<script>var a='</p>'</script><a href='/x'>link</a></body></html>"
)


def record(page=PAGE, kind="response", charset="utf-8"):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Folded: a\r\n b\r\n\r\n".encode() + page.encode(charset)
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
    return (head + f"WARC-Target-URI: http://a.example/\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_visible_text():
    assert read_page(PAGE).text == "A & B\nOne twoé\nthree\n4 < 5link"
    assert read_page("").text == "" and read_page("<p" * 3).text == "<p<p<p"


def test_broken_pages_take_time_in_proportion():
    began = time.process_time()
    for part in ("<a ", "<title>", "<a href='x'", "<!--", "<script", "</title", "<", "<p>", "<style>x</script>", "&amp", "\n "):
        read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30
    broken = read_page("<title>a<p>b <!-- <a href=1> --><a class=x href = '2'>c</a><A HREF=3>d</A><a name=e><nohref>f<script>g")
    assert (broken.text, broken.title, broken.links) == ("a\nb cdf", "", 2)


def test_repeated_headers_are_kept():
    twice = record().replace(b"X-Folded: a\r\n b\r\n", b"Via: a\r\nVia: b\r\n c\r\n")
    assert "http-via: a\r\nhttp-via: b c\r\n" in derivatives(parse_response(twice))[0]["block"]


def test_derivatives(spark):
    rows = [(record(), "x"), (record(charset="latin-1"), "x"), (None, "x"), (b"", "x"), (b"WARC/1.1\r\n", "x"), (record(kind="request"), "x")]
    found = derive_records(spark.createDataFrame(rows, "record binary, record_type string")).collect()
    assert [r.record_type for r in found] == ["metadata", "conversion"] * 2 + ["unreadable"] * 4
    metadata, text = found[:2]
    assert metadata.refers_to == text.refers_to == "<urn:uuid:1>" and metadata.record_id != text.record_id
    assert f"converted-to: {text.record_id}\r\n" in metadata.block
    assert "http-x-folded: a b\r\n" in metadata.block and "title: A & B\r\n" in metadata.block and "links: 1\r\n" in metadata.block
    assert text.block == found[3].block == read_page(PAGE).text
    assert text.source_digest == "sha256:" + hashlib.sha256(parse_response(record()).payload).hexdigest()
    for r in found[:2]:
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert block == r.block.encode() + b"\r\n\r\n"
        assert f"Content-Length: {len(r.block.encode())}".encode() in head
        assert f"WARC-Block-Digest: sha256:{hashlib.sha256(r.block.encode()).hexdigest()}".encode() in head
    assert derive_records(spark.createDataFrame([], "record binary")).collect() == []
