"""Derive metadata and plain-text records from WARC response records.

Each response gives two linked WARC/1.1 records: ``metadata`` (what the server
sent, the page's title and the number of its links, and the id of the text
record) and ``conversion`` (the page's visible text). Both refer to the
response by its record id, keep its date and target address, and state digests
of their own block and of the source's payload.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.session import ship_package

RECORDS_AT_ONCE = 200
# Elements whose content is not shown, and those that begin and end a line.
HIDDEN = ("script", "style", "template", "noscript")
BLOCKS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " li main nav ol p pre section table td th title tr ul".split()
)
CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in (*HIDDEN, "title")}
TAG_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9-]*)|<[/!?]")
LINK = re.compile(r"\shref\s*=", re.IGNORECASE)
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[\s]*")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("source_digest", pa.string()),
        ("block_digest", pa.string()),
        ("block", pa.string()),
        ("record", pa.binary()),
    ]
)


@dataclass
class Response:
    """A parsed WARC response record; header names are in lower case."""

    warc: dict[str, str]
    status: str
    http: list[tuple[str, str]]
    payload: bytes


def _fields(lines: list[str]) -> list[tuple[str, str]]:
    """Names and values in their order; a name can occur more than once."""
    out: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and out:  # a folded line continues the one before
            out[-1] = out[-1][0], f"{out[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            out.append((name.strip().lower(), value.strip()))
    return out


def parse_response(record: bytes) -> Response | None:
    """Split a response record; None for anything else."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode(errors="replace").split("\r\n")
    warc = dict(_fields(lines[1:]))
    if not found or not lines[0].startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return None
    length = warc.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    head, _, payload = block.partition(b"\r\n\r\n")
    http = head.decode("latin-1").split("\r\n")
    return Response(warc, http[0], _fields(http[1:]), payload)


@dataclass
class Page:
    """What a reader sees of HTML: its text with a line for each block, its title, and its number of links."""

    text: str
    title: str
    links: int


def read_page(page: str) -> Page:
    """Read HTML from start to end once, however broken it is.

    Comments and the content of scripts and the like are left out, to the end
    of the page if they are not closed. What looks like a tag but never ends is text.
    """
    shown, title, links, at = [], None, 0, 0
    while (tag := page.find("<", at)) >= 0:
        shown.append(page[at:tag])
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        found = TAG_NAME.match(page, tag)
        if not found:
            shown.append("<")
            at = tag + 1
            continue
        name, is_start = (found[1] or "").lower(), page[tag + 1] != "/"
        end = page.find(">", found.end())
        if is_start and name in HIDDEN:
            closed = CLOSING[name].search(page, found.end())
            at = closed.end() if closed else len(page)
            continue
        if end < 0:  # no later tag ends either
            at = tag
            break
        if name in BLOCKS:
            shown.append("\n")
        if is_start and name == "a" and LINK.search(page, found.end(), end):
            links += 1
        if is_start and name == "title" and title is None:
            closed = CLOSING[name].search(page, end)
            title = page[end + 1 : closed.start()] if closed else ""
        at = end + 1
    shown.append(page[at:])
    text = LINES.sub("\n", BLANKS.sub(" ", html.unescape("".join(shown)))).strip()
    return Page(text, " ".join(html.unescape(title or "").split()), links)


def _decoded(response: Response) -> str:
    declared = CHARSET.search(dict(response.http).get("content-type", ""))
    try:
        return response.payload.decode(declared[1] if declared else "utf-8", errors="replace")
    except LookupError:
        return response.payload.decode(errors="replace")


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def derivatives(response: Response) -> list[dict]:
    """The metadata and the conversion record of a response."""
    source = response.warc["warc-record-id"]
    digest = response.warc.get("warc-payload-digest") or _digest(response.payload)
    uri = response.warc.get("warc-target-uri", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    page = read_page(_decoded(response))
    about = [
        ("converted-to", ids["conversion"]),
        ("http-status", response.status),
        *((f"http-{name}", value) for name, value in response.http),
        ("title", page.title),
        ("links", str(page.links)),
        ("source-payload-digest", digest),
    ]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in about)),
        "conversion": ("text/plain; charset=utf-8", page.text),
    }
    out = []
    for kind, (content_type, block) in blocks.items():
        data = block.encode(errors="replace")
        head = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": source,
            "WARC-Date": response.warc.get("warc-date", ""),
            "WARC-Target-URI": uri,
            "WARC-Block-Digest": _digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        written = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head.items() if value) + "\r\n"
        out.append(
            {
                "record_id": ids[kind],
                "refers_to": source,
                "record_type": kind,
                "target_uri": uri,
                "source_digest": digest,
                "block_digest": head["WARC-Block-Digest"],
                "block": data.decode(),
                "record": written.encode(errors="replace") + data + b"\r\n\r\n",
            }
        )
    return out


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, RECORDS_AT_ONCE):
            out = []
            for record in batch.column("record").slice(first, RECORDS_AT_ONCE):
                response = parse_response(record.as_py() or b"")
                out += derivatives(response) if response else [{"record_type": "unreadable"}]
            yield pa.RecordBatch.from_pylist(out, SCHEMA)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each WARC response in the binary column ``record``.

    Returns record_id, refers_to, record_type, target_uri, source_digest,
    block_digest, block (the record's content as text) and record (the whole
    record, ready to be appended to a WARC file). Ids depend on the response's
    id alone, so a rerun gives the same records and repeated responses repeat
    them. NULL and anything but a response record gives one row of type
    ``unreadable``. Extra columns are ignored.
    """
    ship_package(responses.sparkSession)
    return responses.select("record").mapInArrow(
        _derive,
        "record_id string, refers_to string, record_type string, target_uri string, source_digest string, "
        "block_digest string, block string, record binary",
    )
