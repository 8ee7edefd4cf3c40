"""Parsing of landed service responses (bodies are invented for the test)."""

import json

from bibliospark.plans.citations import build_citation_metrics, build_output_metrics, \
    build_output_metrics_retry
from bibliospark.plans.journals import build_journal_metrics


def _payloads(spark, key, rows):
    return spark.createDataFrame(
        [(k, s, {"X-RateLimit-Remaining": "5"}, b, f"2021-01-0{d} 00:00:00", f"2021-01-0{d} 00:00:00")
         for k, s, b, d in rows],
        f"{key} string, http_status int, headers map<string,string>, body string, "
        "fetched_at string, landed_at string").selectExpr(
        key, "http_status", "headers", "body", "cast(fetched_at as timestamp_ntz) as fetched_at",
        "cast(landed_at as timestamp_ntz) as landed_at")


def _journal_body(snip=True, cite="present"):
    entry = {"source-id": "211", "SJRList": {"SJR": [{"@year": "2021", "$": "0.9"}]}}
    if snip:
        entry["SNIPList"] = {"SNIP": [{"$": "1.2"}]}
    if cite == "present":
        entry["citeScoreYearInfoList"] = {"citeScoreYearInfo": [
            {"citeScoreInformationList": [{"citeScoreInfo": [{"citeScore": "3.4"}]}]}]}
    elif cite == "null":
        entry["citeScoreYearInfoList"] = None
    return json.dumps({"serial-metadata-response": {"entry": [entry]}})


def test_journal_choice_and_fields(spark):
    rows = [("a", 200, _journal_body(), 1), ("a", 429, None, 2),
            ("b", 200, _journal_body(snip=False, cite="null"), 1),
            ("c", 200, "{}", 1), ("d", 200, '{"serial-metadata-response": {"en', 1),
            ("e", 500, '{"service-error": {}}', 1), ("f", 429, None, 1)]
    got = {r.issn: tuple(r)[1:] for r in build_journal_metrics(_payloads(spark, "issn", rows)).collect()}
    assert got["a"] == ("211", "1.2", "0.9", "3.4", False)
    assert got["b"] == ("211", None, "0.9", None, False)
    assert got["c"] == (None, None, None, None, False)
    assert got["d"] == (None, None, None, None, True)
    assert got["e"] == (None, None, None, None, False)
    assert got["f"] == (None, None, None, None, True)


def _citation_body(n=7, total="12", missing_dollar=False):
    cc = [{"$": str(i)} for i in range(n)]
    if missing_dollar:
        cc[2] = {"@_fa": "true"}
    m = {"cc": cc}
    if total is not None:
        m["rangeCount"] = total
    return json.dumps({"abstract-citations-response": {
        "identifier-legend": {"identifier": [{"scopus_id": "85"}]},
        "citeInfoMatrix": {"citeInfoMatrixXML": {"citationMatrix": m}}}})


def test_citation_parse_rules(spark):
    rows = [("ok", 200, _citation_body(missing_dollar=True, total=None), 1),
            ("short", 200, _citation_body(n=6), 1), ("empty", 200, "{}", 1),
            ("bad", 200, '{"abstract', 1), ("err", 404, '{"x": 1}', 1),
            ("late", 404, '{"x": 1}', 3), ("late", 200, _citation_body(), 2)]
    got = {r.doi: r for r in build_citation_metrics(_payloads(spark, "doi", rows)).collect()}
    ok = got["ok"]
    assert (ok.output_scopus_id, ok.citation_counts_2016, ok.citation_counts_2020,
            ok.total_citations, ok.parse_error) == ("85", 0, 6, 0, False)
    assert got["short"].total_citations is None and got["short"].parse_error is True
    assert got["empty"].total_citations is None and got["empty"].parse_error is False
    assert got["bad"].parse_error is True
    assert got["err"].parse_error is False and got["err"].total_citations is None
    assert got["late"].total_citations == 12


def _metric_body(fwci=1.5, thresholds=((1, 0), (2, 0), (5, 1), (10, 1), (25, 1)), repeat=False):
    metrics = [{"metricType": "FieldWeightedCitationImpact", "value": fwci},
               {"metricType": "OutputsInTopCitationPercentiles",
                "values": [{"threshold": t, "value": v, "percentage": 0.0} for t, v in thresholds]},
               {"metricType": "FieldWeightedViewsImpact", "value": 0.3}]
    if repeat:
        metrics.append({"metricType": "FieldWeightedCitationImpact", "value": 2.5})
    return json.dumps({"results": [{"metrics": metrics}]})


def test_output_metrics_first_pass_and_retry(spark):
    rows = [("s1", 200, _metric_body(repeat=True), 1),
            ("s2", 200, _metric_body(fwci=None, thresholds=((1, 0), (25, 0))), 1),
            ("s2", 200, _metric_body(fwci=0.8), 2), ("s2", 429, None, 3),
            ("s3", 200, '{"results": []}', 1), ("s4", 200, '{"resu', 1)]
    payloads = _payloads(spark, "scopus_id", rows)
    first = build_output_metrics(payloads)
    got = {r.scopus_id: tuple(r)[1:] for r in first.collect()}
    assert got["s1"] == (2.5, 5, 0.3, False)
    assert got["s2"] == (None, None, 0.3, False)
    assert got["s3"] == (None, None, None, False)
    assert got["s4"] == (None, None, None, True)
    merged = {r.scopus_id: tuple(r)[1:] for r in build_output_metrics_retry(first, payloads).collect()}
    # the latest later response of s2 is the 429: its parse replaces the failed row
    assert merged["s2"] == (None, None, None, False)
    assert merged["s1"] == got["s1"]
    assert len(merged) == 4
