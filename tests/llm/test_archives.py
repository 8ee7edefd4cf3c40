"""Archives against the pages that went into them; pages and damaged records
are made up for the test."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from bibliospark.llm import archives

PAGES = "page_id bigint, url string, html string, digest string, first string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = ["é" * 40_000, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30, "0\r\n\r\n", "", None, "\r\n\r\n" * 5, "a",
             "b" * 300, "".join(chr(rng.randint(1, 900)) for _ in range(3_000))]
    pages = [(i * 3 + 1, f"http://x/{i}\r\nWARC-Type: y" if i % 4 else None, t, "own", "own")
             for i, t in enumerate(texts * 3)]
    return pages[::-1] + [pages[0], (None, None, "a", "", ""), (None, "u", "alone", "", ""), (None, "u", "alone", "", "")]


@pytest.mark.parametrize("revisit_bytes, segment_bytes", [(0, 1 << 15), (2, 100)])
def test_pages_come_back(spark, rows, tmp_path, revisit_bytes, segment_bytes):
    path = f"file://{tmp_path}/archives"
    archives.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path, revisit_bytes, segment_bytes)
    found = archives.read_archives(spark, path).withColumn(
        "page", F.regexp_extract("record_id", r"page:(\d*)#", 1)).collect()
    firsts = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            firsts[html or ""] = min(page_id, firsts.get(html or "", page_id))
    wanted = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        first = firsts.get(html or "")
        revisit = len(payload) >= revisit_bytes and first not in (None, page_id)
        wanted.append((str("" if page_id is None else page_id), "revisit" if revisit else "response", len(payload),
                       archives.base32_sha1(payload), f"<urn:page:{first}>" if revisit else None,
                       None if revisit else payload, True))
    assert sorted(map(str, wanted)) == sorted(str((
        r["page"], r["type"], r["payload_bytes"], r["payload_digest"], r["refers_to"],
        None if r["payload"] is None else bytes(r["payload"]), r["intact"])) for r in found)


def test_damaged_records_are_told(spark, tmp_path):
    records = list(archives.page_records(1, "u", b"x" * 500, None, "2020-01-01T00:00:00Z", 200))
    plain = list(archives.page_records(2, "u", b"y" * 50, None, "2020-01-01T00:00:00Z"))
    other = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:z>\r\nContent-Length: 3\r\n\r\nabc"
    files = {"missing": records[:1] + records[2:], "shuffled": records[::-1] + [other],
             "changed": [plain[0].replace(b"yyy", b"yzy", 1)], "short": [plain[0][:-9]], "empty": []}
    found = {}
    for name, content in files.items():
        (tmp_path / name).mkdir()
        # one gzip member for each record, as crawlers write them
        (tmp_path / name / "a.warc.gz").write_bytes(b"".join(gzip.compress(r + b"\r\n\r\n") for r in content))
        found[name] = [(r["type"], r["intact"], r["payload_bytes"]) for r in archives.read_archives(
            spark, f"file://{tmp_path}/{name}").orderBy("type").collect()]
    assert found == {"missing": [("response", False, None)], "shuffled": [("resource", True, 3), ("response", True, 500)],
                     "changed": [("response", False, 50)], "short": [("response", False, None)], "empty": []}


def test_no_pages(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], PAGES), f"file://{tmp_path}/none")
    assert archives.read_archives(spark, f"file://{tmp_path}/none").collect() == []
