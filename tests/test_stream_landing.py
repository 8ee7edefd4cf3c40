"""Streaming landing of citation responses: interrupted and resumed runs
give the per-DOI latest successful response, each DOI once. The response
bodies are made up for the test."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from bibliospark.streaming.payloads import land_citation_stream, read_latest


def _body(total):
    cc = [{"$": "1"}] * 7
    return json.dumps({"abstract-citations-response": {"citeInfoMatrix": {"citeInfoMatrixXML": {
        "citationMatrix": {"cc": cc, "rangeCount": str(total)}}}}})


ROWS = [
    # doi, status, body, fetched day, landed day
    ("10.1/a", 200, _body(3), 1, 1),
    ("10.1/a", 200, _body(9), 5, 12),   # later fetch that lands late
    ("10.1/b", 429, None, 2, 2),
    ("10.1/b", 200, _body(4), 3, 3),
    ("10.1/c", 200, "{\"abstract-citations-res", 2, 2),  # truncated body
    ("10.1/d", 500, None, 4, 4),
    ("10.1/a", 200, _body(7), 4, 6),
    ("10.1/b", 200, _body(4), 3, 7),    # the same response landed twice
]


def _land(spark, folder):
    df = spark.createDataFrame(
        [(d, s, {"Content-Type": "application/json"}, b, f"2021-03-{f:02d} 10:00:00",
          f"2021-03-{l:02d} 10:00:00") for d, s, b, f, l in ROWS],
        "doi string, http_status int, headers map<string,string>, body string, "
        "fetched_at string, landed_at string").selectExpr(
        "doi", "http_status", "headers", "body", "cast(fetched_at as timestamp_ntz) as fetched_at",
        "cast(landed_at as timestamp_ntz) as landed_at")
    for day in sorted({r[4] for r in ROWS}):
        df.where(F.dayofmonth("landed_at") == day).coalesce(1).write.mode("append").parquet(folder)


def test_resume_after_interruption_gives_latest_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, tables, ckpt = (os.path.join(run, x) for x in ("landing", "tables", "checkpoint"))
    _land(spark, landing)
    land_citation_stream(spark, landing, tables, ckpt, files_per_trigger=2, max_batches=1)
    partial = {r.doi for r in read_latest(spark, tables).collect()}
    assert partial and partial != {"10.1/a", "10.1/b", "10.1/c"}
    land_citation_stream(spark, landing, tables, ckpt, files_per_trigger=2)
    land_citation_stream(spark, landing, tables, ckpt, files_per_trigger=2)
    got = {r.doi: (str(r.fetched_at), r.total_citations) for r in read_latest(spark, tables).collect()}
    assert read_latest(spark, tables).count() == len(got)
    assert got == {
        "10.1/a": ("2021-03-05 10:00:00", 9),
        "10.1/b": ("2021-03-03 10:00:00", 4),
        "10.1/c": ("2021-03-02 10:00:00", None),
    }


def test_replayed_batch_changes_nothing(spark):
    from bibliospark.streaming.payloads import upsert_latest

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    _land(spark, landing)
    batch = spark.read.parquet(landing)
    upsert_latest(spark, batch, run, "latest", 0, buckets=4)
    once = sorted(read_latest(spark, run, "latest").collect())
    upsert_latest(spark, batch, run, "latest", 0, buckets=4)
    twice = sorted(read_latest(spark, run, "latest").collect())
    assert once == twice
    assert len(twice) == 3
