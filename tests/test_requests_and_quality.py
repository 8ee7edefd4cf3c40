"""Open requests, correlations and yearly journal values on small tables made
up for the tests."""

import datetime as dt
import json

import pandas as pd
import pytest

from bibliospark.plans import  yearly
from bibliospark.sources import SCHEMAS


def table(spark, name, rows):
    """Rows of a landed table; columns that are not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)


def at(day):
    return dt.datetime(2020, 1, day)


def test_yearly_values_of_journals(spark):
    def body(*metrics):
        return json.dumps({"results": [{"metrics": list(metrics)}, {"metrics": [{"metricType": yearly.VIEWS, "value": 5}]}]})

    impact = {"metricType": yearly.IMPACT, "valueByYear": {"2014": 0.5, "2015": None}}
    tops = {"metricType": yearly.PERCENTILES, "values": [
        {"threshold": 1, "valueByYear": {"2014": 3}}, {"threshold": 1, "valueByYear": {"2014": 4}},
        {"threshold": 5, "valueByYear": None}, {"threshold": 10, "valueByYear": {"2016": 7.5}}]}
    views = {"metricType": yearly.VIEWS, "value": 1.25}
    bodies = [("a", "citation", 200, 1, body(impact)), ("a", "citation", 200, 2, body(tops, impact, {**impact, "valueByYear": {"2019": 1}})),
              ("a", "citation", 404, 3, None), ("a", "views", 200, 1, body(views)), ("a", "views", 200, 1, body(views)),
              *[(f"b{i}", "citation", 200, 1, b) for i, b in enumerate(
                  [None, "", "{}", "[]", '{"results": []}', '{"results": [{"metrics": null}]}', body(impact)[:40], body({"metricType": "Other", "value": 3})])]]
    payloads = table(spark, "journal_yearly_payloads", [
        {"issn": i, "scopus_id": "s", "request": r, "http_status": s, "fetched_at": at(d), "body": b} for i, r, s, d, b in bodies])
    found = yearly.build_journal_yearly_metrics(payloads)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [
        ("a", "s", yearly.IMPACT, None, 2014, 0.5), ("a", "s", yearly.PERCENTILES, 1, 2014, 3.0),
        ("a", "s", yearly.PERCENTILES, 10, 2016, 7.5), ("a", "s", yearly.VIEWS, None, None, 1.25)]))
    assert sorted(tuple(r) for r in yearly.journals_with_values(found).collect()) == [
        (yearly.IMPACT, 1), (yearly.VIEWS, 1), (yearly.PERCENTILES, 1)]
