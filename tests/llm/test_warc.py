"""Archives are read back exactly, and repeated payloads are stored once."""

import hashlib
import uuid

from vitrine.llm import warc
from vitrine.session import scratch_path

LONG = "é" * 400 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 300
ROWS = [
    (1, "http://a.example/1", LONG), (7, "http://a.example/2", LONG), (3, None, LONG), (7, "http://a.example/2", LONG),
    (4, "http://a.example/4\r\nWARC-Type: made-up", "short"), (5, "u", "short"), (6, "u", None), (8, "u", ""),
    (None, "u", "y" * 2000), (None, "u", LONG), (9, "u", "\r\n\r\n" * 400), (10, "u", "z" * 999), (11, "u", "z" * 999), (12, "u", "long " * 300_000),
]


def test_round_trip_and_revisits(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    path = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(pages, path)
    got = warc.resolved(warc.read_archives(spark, path, payloads=True)).collect()
    want = []
    for page, _, html in ROWS:
        raw = (html or "").encode()
        top = max(p for p, _, h in ROWS if p is not None and (h or "") == (html or "")) if page or html == LONG else None
        revisit = len(raw) >= 1000 and top is not None and page != top
        want.append((page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", top if revisit else None))
    assert sorted(want, key=str) == sorted([(r["page_id"], r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"]) for r in got], key=str)
    assert all(r["intact"] for r in got)
    texts = {hashlib.sha1((h or "").encode()).hexdigest(): h or "" for _, _, h in ROWS}
    assert all(r["payload"] == (texts[r["digest"]] if r["record_type"] == "response" else None) for r in got)
    assert next(r["url"] for r in got if r["page_id"] == 4) == "http://a.example/4 WARC-Type: made-up"


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(pages, path)
    assert warc.resolved(warc.read_archives(spark, path)).count() == 0
