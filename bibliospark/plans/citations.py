"""Citation and field-normalised output metrics from landed responses, the
fill of missing citation totals from the submission file, and the retry
merge of failed output-metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.payloads import (
    CITATION_YEARS, citation_fields, is_empty_object, is_valid_object, output_metric_fields,
)
from bibliospark.operators.clean import pick_per_key
from bibliospark.plans.journals import JSON_OBJECT_SQL, choose_response
from bibliospark.session import tables_dir
from bibliospark.sources import read_table, write_version

COUNT_COLUMNS = [f"citation_counts_{y}" for y in CITATION_YEARS]
OUTPUT_METRIC_COLUMNS = ["field_weighted_citation_impact", "top_citation_percentile",
                         "field_weighted_views_impact"]

# ------------------------------------------------------- citation metrics


def build_citation_metrics(payloads: DataFrame) -> DataFrame:
    """Yearly counts 2014..2020 and the total per requested DOI.

    A chosen 200 response that is not valid JSON, or whose matrix has fewer
    than seven yearly entries, is a parse error (null metrics); '{}' and
    non-200 choices give null metrics without an error.
    """
    chosen = choose_response(payloads, "doi")
    body = F.col("body")
    fields = citation_fields(body)
    ok200 = F.col("http_status") == 200
    valid = is_valid_object(body)
    empty = is_empty_object(body)
    malformed = fields.pop("_malformed")
    error = ok200 & (~valid | (~empty & malformed))
    usable = ok200 & valid & ~empty & ~malformed
    return chosen.select(
        "doi", *[F.when(usable, col).alias(name) for name, col in fields.items()],
        error.alias("parse_error"))


def citation_metrics_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    metrics = build_citation_metrics(read_table(spark, root, "citation_payloads"))
    return spark.read.parquet(write_version(metrics, tables_dir(spark), "citation_metrics"))


def _citation_sql_parsed() -> str:
    counts = ",\n".join(
        f"CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(m, '$.cc[{i}].\"$\"') AS INTEGER), 0) END"
        f" AS citation_counts_{y}" for i, y in enumerate(CITATION_YEARS))
    return f"""
chosen AS (
  SELECT doi, http_status, body FROM citation_payloads
  QUALIFY row_number() OVER (PARTITION BY doi ORDER BY (http_status = 200) DESC, fetched_at DESC) = 1
), j AS (
  SELECT doi, http_status, body, {JSON_OBJECT_SQL.format(col="body")} AS valid,
         CASE WHEN {JSON_OBJECT_SQL.format(col="body")} THEN json_extract(body, '$."abstract-citations-response"') END AS r
  FROM chosen
), k AS (
  SELECT *, json_extract(r, '$.citeInfoMatrix.citeInfoMatrixXML.citationMatrix') AS m,
         CASE WHEN valid THEN json_array_length(json_keys(body)) = 0 ELSE false END AS empty
  FROM j
), f AS (
  SELECT *, coalesce(json_array_length(json_extract(m, '$.cc')), 0) < 7 AS short FROM k
), g AS (
  SELECT *, http_status = 200 AND valid AND NOT empty AND NOT short AS ok,
         http_status = 200 AND (NOT valid OR (NOT empty AND short)) AS parse_error FROM f
), parsed AS (
  SELECT doi,
         CASE WHEN ok THEN json_extract_string(r, '$."identifier-legend".identifier[0].scopus_id') END AS output_scopus_id,
         {counts},
         CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(m, '$.rangeCount') AS INTEGER), 0) END AS total_citations,
         parse_error
  FROM g
)"""


CITATION_METRICS_FROM_PAYLOADS_SQL = f"WITH {_citation_sql_parsed()}\nSELECT * FROM parsed"

# ------------------------------------------------ filled citation metrics


def build_stated_citations(submissions: DataFrame) -> DataFrame:
    """Per non-null DOI, the stated citation count of its smallest output_id."""
    rows = submissions.where(F.col("doi").isNotNull()).select("doi", "output_id", "citation_count")
    return pick_per_key(rows, ["doi"], [F.col("output_id")], largest=False) \
        .select("doi", F.col("citation_count").alias("_stated"))


def build_citation_metrics_filled(metrics: DataFrame, submissions: DataFrame) -> DataFrame:
    """Null totals take the stated count; one row per citation row (the
    stated side is unique per DOI, so the left join cannot fan out)."""
    joined = metrics.drop("parse_error").join(build_stated_citations(submissions), "doi", "left")
    return joined.select(
        "doi", "output_scopus_id",
        *[F.col(c).cast("double").alias(c) for c in COUNT_COLUMNS],
        F.coalesce(F.col("total_citations").cast("double"),
                   F.col("_stated").cast("double")).alias("total_citations"))


def build_citation_metrics_pipeline(spark: SparkSession, root: str) -> DataFrame:
    return build_citation_metrics_filled(
        build_citation_metrics(read_table(spark, root, "citation_payloads")),
        read_table(spark, root, "submissions"))


def citation_metrics_filled(spark: SparkSession, root: str) -> DataFrame:
    """Parse to a citation-metrics version, fill it and write the next
    version (never over the version being read)."""
    base = tables_dir(spark)
    parsed = write_version(build_citation_metrics(read_table(spark, root, "citation_payloads")),
                           base, "citation_metrics")
    filled = build_citation_metrics_filled(spark.read.parquet(parsed),
                                           read_table(spark, root, "submissions"))
    return spark.read.parquet(write_version(filled, base, "citation_metrics"))


def _citation_filled_sql() -> str:
    counts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in COUNT_COLUMNS)
    return f"""WITH {_citation_sql_parsed()},
stated AS (
  SELECT doi, citation_count FROM submissions WHERE doi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doi ORDER BY output_id) = 1
)
SELECT p.doi, output_scopus_id, {counts},
       coalesce(CAST(total_citations AS DOUBLE), CAST(s.citation_count AS DOUBLE)) AS total_citations
FROM parsed p LEFT JOIN stated s ON p.doi = s.doi"""


CITATION_METRICS_FILLED_SQL = _citation_filled_sql()

# --------------------------------------------------------- output metrics


def parse_output_metrics(chosen: DataFrame) -> DataFrame:
    """Metrics of one chosen response per Scopus id."""
    body = F.col("body")
    usable = (F.col("http_status") == 200) & is_valid_object(body)
    fields = output_metric_fields(body)
    return chosen.select(
        "scopus_id", *[F.when(usable, fields[c]).alias(c) for c in OUTPUT_METRIC_COLUMNS],
        (body.isNotNull() & ~is_valid_object(body)).alias("parse_error"))


def build_output_metrics(payloads: DataFrame) -> DataFrame:
    """First pass: the earliest response of every Scopus id."""
    first = pick_per_key(payloads.select("scopus_id", "http_status", "body", "fetched_at"),
                         ["scopus_id"], [F.col("fetched_at")], largest=False)
    return parse_output_metrics(first)


def output_metrics_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    metrics = build_output_metrics(read_table(spark, root, "metric_payloads"))
    return spark.read.parquet(write_version(metrics, tables_dir(spark), "output_metrics"))


def build_output_metrics_retry(first_pass: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace failed first-pass rows (null impact) by the parse of the
    latest response fetched after the first one; keep them when there is
    none. One row per key of the first pass: a left join against at most
    one retry row per key, no union."""
    p = payloads.select("scopus_id", "http_status", "body", "fetched_at")
    first_at = p.groupBy("scopus_id").agg(F.min("fetched_at").alias("_first_at"))
    later = p.join(first_at, "scopus_id").where(F.col("fetched_at") > F.col("_first_at")) \
        .drop("_first_at")
    retry = parse_output_metrics(
        pick_per_key(later, ["scopus_id"], [F.col("fetched_at")], largest=True))
    retry = retry.select("scopus_id", F.lit(True).alias("_retried"),
                         *[F.col(c).alias(f"_r_{c}") for c in OUTPUT_METRIC_COLUMNS + ["parse_error"]])
    failed = F.col("field_weighted_citation_impact").isNull()
    replace = failed & F.col("_retried").isNotNull()
    merged = first_pass.join(retry, "scopus_id", "left")
    return merged.select(
        "scopus_id",
        *[F.when(replace, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c)
          for c in OUTPUT_METRIC_COLUMNS + ["parse_error"]])


def build_output_metrics_pipeline(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "metric_payloads")
    return build_output_metrics_retry(build_output_metrics(payloads), payloads)


def output_metrics_retry_merge(spark: SparkSession, root: str) -> DataFrame:
    base = tables_dir(spark)
    payloads = read_table(spark, root, "metric_payloads")
    first_path = write_version(build_output_metrics(payloads), base, "output_metrics")
    merged = build_output_metrics_retry(spark.read.parquet(first_path), payloads)
    return spark.read.parquet(write_version(merged, base, "output_metrics"))


def _metric_parse_sql(source: str) -> str:
    """DuckDB statement parsing the responses of CTE ``source``."""
    valid = JSON_OBJECT_SQL.format(col="body")
    return f"""
SELECT scopus_id,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(
      list_filter(ms, lambda x: json_extract_string(x, '$.metricType') = 'FieldWeightedCitationImpact')[-1], '$.value') AS DOUBLE) END
    AS field_weighted_citation_impact,
  CASE WHEN ok THEN TRY_CAST(TRY_CAST(list_filter(list_transform(
      list_filter(ms, lambda x: json_extract_string(x, '$.metricType') = 'OutputsInTopCitationPercentiles'),
      lambda x: json_extract_string(list_filter(coalesce(json_extract(x, '$.values[*]'), []),
                                           lambda v: TRY_CAST(json_extract_string(v, '$.value') AS DOUBLE) = 1)[1], '$.threshold')),
      lambda t: t IS NOT NULL)[-1] AS DOUBLE) AS INTEGER) END AS top_citation_percentile,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(
      list_filter(ms, lambda x: json_extract_string(x, '$.metricType') = 'FieldWeightedViewsImpact')[-1], '$.value') AS DOUBLE) END
    AS field_weighted_views_impact,
  parse_error
FROM (
  SELECT scopus_id, http_status = 200 AND {valid} AS ok,
         body IS NOT NULL AND NOT {valid} AS parse_error,
         CASE WHEN http_status = 200 AND {valid}
              THEN coalesce(json_extract(body, '$.results[0].metrics[*]'), []) ELSE [] END AS ms
  FROM {source}
)"""


OUTPUT_METRICS_FROM_PAYLOADS_SQL = f"""
WITH first_resp AS (
  SELECT scopus_id, http_status, body FROM metric_payloads
  QUALIFY row_number() OVER (PARTITION BY scopus_id ORDER BY fetched_at) = 1
)
{_metric_parse_sql("first_resp")}
"""

OUTPUT_METRICS_RETRY_MERGE_SQL = f"""
WITH first_resp AS (
  SELECT scopus_id, http_status, body FROM metric_payloads
  QUALIFY row_number() OVER (PARTITION BY scopus_id ORDER BY fetched_at) = 1
), firsts AS (SELECT scopus_id, min(fetched_at) AS first_at FROM metric_payloads GROUP BY scopus_id),
later AS (
  SELECT p.scopus_id, http_status, body FROM metric_payloads p JOIN firsts f USING (scopus_id)
  WHERE p.fetched_at > f.first_at
  QUALIFY row_number() OVER (PARTITION BY p.scopus_id ORDER BY p.fetched_at DESC) = 1
), a AS ({_metric_parse_sql("first_resp")}), b AS ({_metric_parse_sql("later")})
SELECT a.scopus_id,
  CASE WHEN a.field_weighted_citation_impact IS NULL AND b.scopus_id IS NOT NULL
       THEN b.field_weighted_citation_impact ELSE a.field_weighted_citation_impact END AS field_weighted_citation_impact,
  CASE WHEN a.field_weighted_citation_impact IS NULL AND b.scopus_id IS NOT NULL
       THEN b.top_citation_percentile ELSE a.top_citation_percentile END AS top_citation_percentile,
  CASE WHEN a.field_weighted_citation_impact IS NULL AND b.scopus_id IS NOT NULL
       THEN b.field_weighted_views_impact ELSE a.field_weighted_views_impact END AS field_weighted_views_impact,
  CASE WHEN a.field_weighted_citation_impact IS NULL AND b.scopus_id IS NOT NULL
       THEN b.parse_error ELSE a.parse_error END AS parse_error
FROM a LEFT JOIN b ON a.scopus_id = b.scopus_id
"""
