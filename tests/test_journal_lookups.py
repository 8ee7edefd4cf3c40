"""Lookup normalisation, lookup fills and null-aware filters on small
invented frames."""

from pyspark.sql import functions as F

from bibliospark.operators.clean import delete_rows_by_values, label_null_split, pick_per_key
from bibliospark.operators.joins import fill_from_lookup, join_audit
from bibliospark.plans.journals import build_journal_metrics_filled, build_sjr_lookup, build_snip_lookup
from bibliospark.sources.tables import SJR_RAW, SNIP_RAW


def _sjr(spark, rows):
    full = [(i, r, t, "journal", issn, sjr, "Q1", "1", "1", "X", "P", "C")
            for i, (r, t, issn, sjr) in enumerate(rows)]
    return spark.createDataFrame(full, SJR_RAW)


def test_sjr_lookup_splits_hyphenates_and_drops_dash(spark):
    raw = _sjr(spark, [(1, "A", "15424863, 00079235", "1,5"), (2, "B", "-", "2,0"),
                       (3, "C", "1234567X", ""), (4, "D", None, "abc"), (5, "E", "123", "0,25")])
    got = sorted(tuple(r) for r in build_sjr_lookup(raw).collect())
    assert got == [(1, "A", "0007-9235", 1.5), (1, "A", "1542-4863", 1.5),
                   (3, "C", "1234-567X", None), (4, "D", None, None), (5, "E", "123", 0.25)]


def test_snip_lookup_year_and_null_keys(spark):
    raw = spark.createDataFrame([
        ("t", "1111-1111", "2222-2222", 2019, 0.1, 1, 1.0),
        ("t", "1111-1111", "2222-2222", 2021, 0.2, 1, 1.0),
        ("u", "3333-3333", None, 2021, None, 1, 1.0),
        ("v", None, None, 2021, 0.4, 1, 1.0),
        ("w", "3333-3333", "3333-3333", 2021, 0.5, 1, 1.0)], SNIP_RAW)
    got = sorted((r.issn, -1.0 if r.snip is None else r.snip) for r in build_snip_lookup(raw).collect())
    assert got == sorted([("1111-1111", 0.2), ("2222-2222", 0.2), ("3333-3333", -1.0),
                          ("3333-3333", 0.5), ("3333-3333", 0.5)])
    none = raw.where(F.col("year") != 2021)
    assert build_snip_lookup(none).count() == 0


def test_fill_only_where_null_fans_out_null_rows(spark):
    facts = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("b", None), ("c", None), (None, None)], "k string, v double")
    lookup = spark.createDataFrame([("a", 9.0), ("a", 8.0), ("b", 7.0), (None, 5.0)],
                                   "k string, v double")
    got = sorted((r.k or "", r.v if r.v is not None else -1) for r in
                 fill_from_lookup(facts, lookup, "k", "v").collect())
    # 'a' with a value is untouched and not duplicated; null 'a' fans out twice
    assert got == [("", -1), ("a", 1.0), ("a", 8.0), ("a", 9.0), ("b", 7.0), ("c", -1)]


def test_filled_journal_metrics_coerce_after_fill(spark):
    metrics = spark.createDataFrame(
        [("x", "1", None, " 0.5 ", "abc", False), ("y", "2", "1.5", None, "2", False)],
        "issn string, journal_scopus_id string, snip string, sjr string, cite_score string, "
        "parse_error boolean")
    sjr = spark.createDataFrame([(1, "t", "y", 3.0), (2, "u", "x", 4.0)],
                                "rank int, title string, issn string, sjr double")
    snip = spark.createDataFrame([("x", 0.7)], "issn string, snip double")
    got = {r.issn: tuple(r)[1:] for r in build_journal_metrics_filled(metrics, sjr, snip).collect()}
    assert got == {"x": ("1", 0.7, 0.5, None), "y": ("2", 1.5, 3.0, 2.0)}


def test_delete_by_values_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 18), ("b", 99), ("c", None), ("d", 29)], "n string, age int")
    assert sorted(r.n for r in delete_rows_by_values(df, "age", [99, 29]).collect()) == ["a", "c"]


def test_null_split_labels(spark):
    df = spark.createDataFrame([("N1", 16), ("N2", None), ("N3", 44), ("N4", None)], "n string, age int")
    got = {r.n: r.part for r in label_null_split(df, "age").collect()}
    assert got == {"N1": "not_null", "N2": "null", "N3": "not_null", "N4": "null"}


def test_pick_per_key_null_key_is_a_group(spark):
    df = spark.createDataFrame([("d1", 5, 1), ("d1", 3, 2), (None, 7, 3), (None, 4, 4)],
                               "doi string, output_id int, c int")
    got = sorted((r.doi or "", r.output_id) for r in
                 pick_per_key(df, ["doi"], [F.col("output_id")], largest=False).collect())
    assert got == [("", 4), ("d1", 3)]


def test_join_audit_counts(spark):
    left = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "issn string")
    right = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "issn string, sjr double")
    row = join_audit(left, right, "issn", "issn", "sjr", matched_null_name="m").first()
    assert (row.articles, row.unmatched, row.m) == (5, 2, 2)
