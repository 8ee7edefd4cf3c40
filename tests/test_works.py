"""Cleaned submissions and shared works on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from bibliospark.plans import works
from bibliospark.sources import SCHEMAS

ROWS = [
    {"output_id": 1, "ukprn": 1, "institution": "B ", "unit": 1, "output_type": " d", "issn": "0317-8471", "doi": "HTTPS://doi.org/10.1/A"},
    {"output_id": 1, "ukprn": 1, "institution": "B ", "unit": 1, "output_type": " d", "issn": "0317-8471", "doi": "HTTPS://doi.org/10.1/A"},
    {"output_id": 2, "ukprn": 1, "institution": "A", "unit": 1, "output_type": "E", "issn": "2434 561x", "doi": "10.1/a\n"},
    {"output_id": 3, "ukprn": 2, "institution": "C", "unit": 2, "output_type": "Z", "issn": "03178472", "doi": "11.1/a"},
    {"output_id": 4, "ukprn": 2, "institution": "c", "unit": 2, "issn": "", "doi": "10.1/b"},
]


@pytest.fixture(scope="module")
def cleaned(spark):
    schema = SCHEMAS["submissions"]
    return works.build_clean_submissions(
        spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in ROWS], schema))


def test_values_become_matchable_or_null(cleaned):
    got = {r["output_id"]: tuple(r)[1:] for r in cleaned.select(
        "output_id", "institution", "output_type", "issn", "doi", "problems").collect()}
    assert got == {
        1: ("A", "D", "0317-8471", "10.1/a", []), 2: ("A", "E", "2434-561X", "10.1/a", []),
        3: ("C", None, None, None, ["output_type", "issn", "doi"]), 4: ("C", None, None, "10.1/b", ["issn"])}
    again = works.build_clean_submissions(cleaned.drop("problems"))
    assert sorted(map(str, again.drop("problems").collect())) == sorted(map(str, cleaned.drop("problems").collect()))


def test_repeated_rows_are_no_shared_work(cleaned):
    assert [tuple(r) for r in works.build_shared_works(cleaned).collect()] == [
        ("10.1/a", 2, [1], [1], [1], ["output_type", "issn"])]
    assert works.build_shared_works(cleaned.where(F.col("output_id") != 2)).count() == 0
