"""Field-normalised metrics of journals, year by year, from the responses of
the archived service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.operators.clean import pick_per_key
from bibliospark.session import tables_dir
from bibliospark.sources import read_table, write_version

YEARLY_BODY = """results array<struct<metrics: array<struct<
    metricType: string, value: string, valueByYear: map<string,string>,
    values: array<struct<threshold: string, valueByYear: map<string,string>>>>>>>"""
IMPACT, PERCENTILES, VIEWS = ("FieldWeightedCitationImpact", "OutputsInTopCitationPercentiles",
                              "FieldWeightedViewsImpact")


def _entries(metric: str, threshold: Column, by_year: Column) -> Column:
    """One (metric, threshold, year, value) for each year of a map."""
    found = F.transform(F.map_entries(by_year), lambda e: F.struct(
        F.lit(metric).alias("metric"), threshold.try_cast("double").cast("int").alias("threshold"),
        e["key"].try_cast("int").alias("year"), e["value"].try_cast("double").alias("value")))
    return F.coalesce(found, F.array())


def build_journal_yearly_metrics(payloads: DataFrame) -> DataFrame:
    """(issn, scopus_id, metric, threshold, year, value) with a row for every
    number that the latest successful response of each journal and request
    holds. Of repeated metrics or thresholds the first counts; what is missing
    or isn't valid gives no rows."""
    latest = pick_per_key(
        payloads.where("http_status = 200").select("issn", "request", "scopus_id", "fetched_at", "body"),
        ["issn", "request"], [F.col("fetched_at"), F.col("body")])
    # exploding a single element parses each body once, whatever reads it later
    parsed = latest.select("issn", "scopus_id", F.explode(F.array(F.from_json("body", YEARLY_BODY))).alias("body"))
    metrics = F.get(F.col("body")["results"], 0)["metrics"]

    def metric(name: str) -> Column:
        return F.get(F.filter(metrics, lambda m: m["metricType"] == name), 0)

    first = parsed.select("issn", "scopus_id", *[metric(m).alias(m) for m in (IMPACT, PERCENTILES, VIEWS)])
    none, values = F.lit(None).cast("string"), F.col(PERCENTILES)["values"]
    thresholds = F.transform(values, lambda v: F.coalesce(v["threshold"], F.lit("")))
    firsts = F.filter(values, lambda v, i: F.array_position(thresholds, F.coalesce(v["threshold"], F.lit(""))) == i + 1)
    views = F.struct(F.lit(VIEWS).alias("metric"), none.cast("int").alias("threshold"), none.cast("int").alias("year"),
                     F.col(VIEWS)["value"].try_cast("double").alias("value"))
    found = F.concat(
        _entries(IMPACT, none, F.col(IMPACT)["valueByYear"]),
        F.coalesce(F.flatten(F.transform(firsts, lambda v: _entries(PERCENTILES, v["threshold"], v["valueByYear"]))), F.array()),
        F.array(views))
    return first.select("issn", "scopus_id", F.explode(found).alias("found")).select(
        "issn", "scopus_id", "found.*").where("value is not null")


def journals_with_values(metrics: DataFrame) -> DataFrame:
    """(metric, journals): how many journals have any value of a metric."""
    return metrics.select("metric", "issn").distinct().groupBy("metric").agg(F.count(F.lit(1)).alias("journals"))


def journal_yearly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The yearly metrics, written as a table version next to a report of how
    many journals have each of them."""
    base = tables_dir(spark)
    metrics = spark.read.parquet(write_version(
        build_journal_yearly_metrics(read_table(spark, root, "journal_yearly_payloads")), base, "journal_yearly_metrics"))
    write_version(journals_with_values(metrics), base, "journal_yearly_metric_counts")
    return metrics


JOURNAL_YEARLY_METRICS_SQL = f"""
WITH latest AS (
  SELECT issn, scopus_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[0].metrics[*]') END AS ms
  FROM journal_yearly_payloads WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY issn, request ORDER BY fetched_at DESC, body DESC) = 1
), m AS (
  SELECT issn, scopus_id, list_filter(ms, lambda x: json_extract_string(x, '$.metricType') = t)[1] AS m, t AS metric
  FROM latest, (VALUES ('{IMPACT}'), ('{PERCENTILES}'), ('{VIEWS}')) AS types(t)
), v AS (
  SELECT issn, scopus_id, metric, unnest(json_extract(m, '$.values[*]')) AS v FROM m WHERE metric = '{PERCENTILES}'
), y AS (
  SELECT issn, scopus_id, metric, NULL AS threshold, json_extract(m, '$.valueByYear') AS years FROM m WHERE metric = '{IMPACT}'
  UNION ALL
  SELECT issn, scopus_id, metric, TRY_CAST(json_extract_string(v, '$.threshold') AS INTEGER), json_extract(v, '$.valueByYear') FROM v
), e AS (SELECT *, unnest(json_keys(years)) AS year FROM y WHERE json_type(years) = 'OBJECT')
SELECT issn, scopus_id, metric, threshold, CAST(year AS INTEGER) AS year,
       TRY_CAST(json_extract_string(years, '$."' || year || '"') AS DOUBLE) AS value
FROM e WHERE TRY_CAST(json_extract_string(years, '$."' || year || '"') AS DOUBLE) IS NOT NULL
UNION ALL
SELECT issn, scopus_id, metric, NULL, NULL, TRY_CAST(json_extract_string(m, '$.value') AS DOUBLE)
FROM m WHERE metric = '{VIEWS}' AND TRY_CAST(json_extract_string(m, '$.value') AS DOUBLE) IS NOT NULL
"""
