"""Scans with a preamble, lenient selection and the feature switchboard,
on small made-up files and rows."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from bibliospark.operators.clean import select_existing
from bibliospark.plans.features import build_clustering_features, build_selected_features
from bibliospark.sources import read_after_preamble, read_delimited, write_delimited


def test_preamble_lines_are_skipped(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "results.csv")
    lines = ["Published results (made up for the test)", "", "Unit 11, sheet 1", "generated, today",
             "code,name,score"] + [f"{i},\"name, {i}\",{i / 4}" for i in range(1, 2001)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("code", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    df = read_after_preamble(spark, path, schema, 4)
    rows = sorted(df.collect())
    assert len(rows) == 2000
    assert rows[0] == (1, "name, 1", 0.25) and rows[-1] == (2000, "name, 2000", 500.0)


def test_delimited_round_trip_keeps_spaces_quotes_and_nulls(spark):
    """Spaces, quotes, separators and nulls survive a write and read; an
    empty string reads back as null, as in a plain CSV file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(" lead", 1.5), ('with "quote"; semi', None), (None, -2.0), ("", 0.0)]
    df = spark.createDataFrame(rows, "a string, b double")
    path = write_delimited(df, os.path.join(folder, "t"), sep=";")
    back = sorted((tuple(r) for r in read_delimited(spark, path, df.schema, sep=";").collect()), key=str)
    want = sorted([(" lead", 1.5), ('with "quote"; semi', None), (None, -2.0), (None, 0.0)], key=str)
    assert back == want


def test_select_existing_skips_missing_names(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, `b c` string, d double")
    out = select_existing(df, ["d", "missing", "b c"])
    assert out.columns == ["d", "b c"]
    assert out.first() == (2.0, "x")


def test_feature_switchboard_builds_only_requested(spark):
    enriched = spark.createDataFrame(
        [(1, 10, 2019, 4, None, 3), (2, 10, 2019, 0, 5, None), (3, 11, None, 2, 1, 1)],
        "output_id long, ukprn long, year int, total_citations int, "
        "top_citation_percentile int, additional_authors int")
    only = build_selected_features(enriched, ["log_authors"])
    assert only.columns == ["output_id", "ukprn", "year", "log_authors"]
    assert "Window" not in only._jdf.queryExecution().optimizedPlan().toString()
    full = {r.output_id: r for r in build_clustering_features(enriched).collect()}
    assert full[3].normalised_citations == 0.0 and full[1].top_citation_percentile == 100.0
    assert full[2].log_authors == 0.0
    with pytest.raises(ValueError):
        build_selected_features(enriched, ["unknown"])
