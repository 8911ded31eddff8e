"""WARC files written, chosen by their index and read back."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from transitflow.llm import joins, web_archive

# Invented pages, some of which imitate the format's own marks.
PAGES = [(1, "http://a/1", "same"), (5, "http://a/5?q=é b", "same"), (3, None, "same"), (4, "http://a/4\r\nX: y", "WARC/1.1\r\n\r\nHTTP"),
         (6, "u", None), (7, "u", ""), (None, "n", "same"), (8, "u", "é🙂\r\n\r\n" * 50_000), (9, "u", "twice"), (9, "u", "twice"), (2, "u", "ab"), (10, "u", "ab")]


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_round_trip(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).withColumn("payload", F.lit(1))
    web_archive.write_archives(pages, f"{tmp_path}/w", smallest=0)
    index = web_archive.read_index(spark, f"file:{tmp_path}/w")
    got = web_archive.read_records(index).collect()
    order = lambda row: tuple(map(str, row))
    best = {}
    for page, _, html in PAGES:
        best[html or ""] = max(best.get(html or "", -1), page or -1)
    want = []
    for page, url, html in PAGES:
        raw, first = (html or "").encode(), best[html or ""]
        revisit = page is not None and page < first
        want.append((None if page is None else str(page), url, "revisit" if revisit else "response", str(first) if revisit else None,
                     None if revisit else raw, len(raw), b32encode(sha1(raw).digest()).decode()))
    assert sorted(map(order, got)) == sorted(map(order, want))
    assert all(r.payload is None or r.payload == dict((str(p), (h or "").encode()) for p, _, h in PAGES)[str(r.page_id)] for r in got)

    # Each file is a row of gzip members, whole records in the order of their offsets.
    for name in {r.file for r in index.collect()}:
        rows = sorted((r for r in index.collect() if r.file == name), key=lambda r: r.offset)
        whole = open(name, "rb").read()
        assert sum(r.length for r in rows) == len(whole)
        assert gzip.decompress(whole) == b"".join(zlib.decompress(whole[r.offset:r.offset + r.length], wbits=31) for r in rows)
    assert [r.page_id for r in web_archive.read_records(index.filter("page_id = 8")).collect()] == ["8"]


def test_small_payloads_repeat_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{tmp_path}/w", smallest=4)
    types = {(r.page_id, r.record_type) for r in web_archive.read_index(spark, f"{tmp_path}/w").collect()}
    assert {("2", "response"), ("6", "response"), ("1", "revisit")} <= types
    web_archive.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert web_archive.read_records(web_archive.read_index(spark, f"{tmp_path}/none")).count() == 0


def test_ranges_join_across_small_gaps(monkeypatch):
    monkeypatch.setattr(web_archive, "GAP", 10)
    monkeypatch.setattr(web_archive, "READ", 100)
    ranges = [(0, 50), (55, 40), (105, 200), (400, 1), (400, 1)]
    assert list(web_archive.coalesced(ranges)) == [(0, 95, 2), (105, 305, 1), (400, 401, 2)]
    assert list(web_archive.coalesced([])) == []
