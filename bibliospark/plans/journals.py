"""Journal metrics: service key list, parsed service responses, the SJR and
SNIP lookup files, and the lookup fill of metrics the service left empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliospark.functions.columns import (
    decimal_comma_to_double, hyphenate_issn, try_double,
)
from bibliospark.functions.payloads import is_valid_object, journal_fields
from bibliospark.operators.clean import (
    delete_rows_by_values, explode_delimited, pick_per_key, unpivot_keys,
)
from bibliospark.operators.joins import fill_from_lookup
from bibliospark.session import tables_dir
from bibliospark.sources import (
    SCHEMAS, new_version_path, read_delimited, read_table, write_delimited, write_version,
)

ISSN_KEYS_SCHEMA = T.StructType([T.StructField("issn", T.StringType(), True)])

# ---------------------------------------------------------------- key list


def build_journal_issn_keys(submissions: DataFrame, unit: int = 11) -> DataFrame:
    """Distinct ISSNs of the unit's journal articles, compared as stored."""
    return (submissions
            .where((F.col("unit") == unit) & (F.col("output_type") == "D")
                   & F.col("issn").isNotNull())
            .select("issn").distinct())


def journal_issn_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write the key list for the journal-metrics service as a header CSV
    and return what was written."""
    keys = build_journal_issn_keys(read_table(spark, root, "submissions"))
    path = write_delimited(keys, new_version_path(tables_dir(spark), "journal_issn_keys"))
    return read_delimited(spark, path, ISSN_KEYS_SCHEMA)


JOURNAL_ISSN_KEYS_SQL = """
SELECT DISTINCT issn FROM submissions
WHERE unit = 11 AND output_type = 'D' AND issn IS NOT NULL
"""

# ------------------------------------------------------- service responses


def choose_response(payloads: DataFrame, key: str) -> DataFrame:
    """Per key, the latest successful response, else the latest response."""
    return pick_per_key(payloads.select(key, "http_status", "body", "fetched_at"), [key],
                        [F.col("http_status") == 200, F.col("fetched_at")])


def build_journal_metrics(payloads: DataFrame) -> DataFrame:
    """One metrics row per requested ISSN from the chosen response; values
    stay strings as in the body."""
    chosen = choose_response(payloads, "issn")
    body = F.col("body")
    usable = (F.col("http_status") == 200) & is_valid_object(body)
    fields = journal_fields(body)
    return chosen.select(
        "issn",
        *[F.when(usable, col).alias(name) for name, col in fields.items()],
        (body.isNull() | ~is_valid_object(body)).alias("parse_error"),
    )


def journal_metrics_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    metrics = build_journal_metrics(read_table(spark, root, "journal_payloads"))
    path = write_version(metrics, tables_dir(spark), "journal_metrics")
    return spark.read.parquet(path)


# DuckDB test that a text is a valid JSON object (false for null).
JSON_OBJECT_SQL = ("(CASE WHEN {col} IS NOT NULL AND json_valid({col}) "
                   "THEN json_type({col}) = 'OBJECT' ELSE false END)")

_CHOSEN_JOURNAL = f"""
chosen AS (
  SELECT issn, http_status, body FROM journal_payloads
  QUALIFY row_number() OVER (PARTITION BY issn
                             ORDER BY (http_status = 200) DESC, fetched_at DESC) = 1
), parsed AS (
  SELECT issn, body,
         CASE WHEN http_status = 200 AND {JSON_OBJECT_SQL.format(col="body")}
              THEN json_extract(body, '$."serial-metadata-response".entry[0]') END AS e,
         NOT {JSON_OBJECT_SQL.format(col="body")} AS parse_error
  FROM chosen
)"""

JOURNAL_METRICS_FROM_PAYLOADS_SQL = f"""
WITH {_CHOSEN_JOURNAL}
SELECT issn,
       json_extract_string(e, '$."source-id"') AS journal_scopus_id,
       json_extract_string(e, '$.SNIPList.SNIP[0]."$"') AS snip,
       json_extract_string(e, '$.SJRList.SJR[0]."$"') AS sjr,
       json_extract_string(e, '$.citeScoreYearInfoList.citeScoreYearInfo[0]'
                              '.citeScoreInformationList[0].citeScoreInfo[0].citeScore') AS cite_score,
       parse_error
FROM parsed
"""

# ------------------------------------------------------------- SJR lookup


def build_sjr_lookup(sjr_raw: DataFrame) -> DataFrame:
    """One row per hyphenated ISSN of the ranking file with numeric SJR.

    Input ``sjr`` is text with a decimal comma; '-' keys are dropped; a cell
    holding two ISSNs joined by ', ' gives two rows.
    """
    kept = delete_rows_by_values(sjr_raw.select("rank", "title", "issn", "sjr"), "issn", ["-"])
    return (explode_delimited(kept, "issn", ", ")
            .select("rank", "title", hyphenate_issn(F.col("issn")).alias("issn"),
                    decimal_comma_to_double(F.col("sjr")).alias("sjr")))


def read_ranking_file(spark: SparkSession, path: str) -> DataFrame:
    """The ranking file as delivered: ';'-separated with a header, SJR with
    a decimal comma (kept as text here, converted by the lookup build)."""
    return read_delimited(spark, path, SCHEMAS["sjr_raw"], sep=";")


def sjr_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lookup from the landed ranking table; written as parquet."""
    lookup = build_sjr_lookup(read_table(spark, root, "sjr_raw"))
    return spark.read.parquet(write_version(lookup, tables_dir(spark), "sjr_lookup"))


def sjr_lookup_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Lookup from the delivered ';' ranking file; written as parquet."""
    lookup = build_sjr_lookup(read_ranking_file(spark, path))
    return spark.read.parquet(write_version(lookup, tables_dir(spark), "sjr_lookup"))


SJR_LOOKUP_SQL = """
WITH kept AS (
  SELECT rank, title, issn, sjr FROM sjr_raw WHERE issn IS NULL OR issn <> '-'
), parts AS (
  SELECT rank, title, unnest(CASE WHEN issn IS NULL THEN [NULL] ELSE string_split(issn, ', ') END) AS issn, sjr
  FROM kept
)
SELECT rank, title,
       CASE WHEN length(issn) = 8 THEN substr(issn, 1, 4) || '-' || substr(issn, 5, 4) ELSE issn END AS issn,
       TRY_CAST(replace(trim(sjr), ',', '.') AS DOUBLE) AS sjr
FROM parts
"""

# ------------------------------------------------------------ SNIP lookup


def build_snip_lookup(snip_raw: DataFrame, year: int = 2021) -> DataFrame:
    """(issn, snip) for every print and electronic ISSN of the year's rows;
    null ISSNs give no row, duplicates are kept."""
    rows = snip_raw.where(F.col("year") == year)
    return unpivot_keys(rows, ["print_issn", "e_issn"], ["snip"], "issn")


def snip_lookup(spark: SparkSession, root: str) -> DataFrame:
    lookup = build_snip_lookup(read_table(spark, root, "snip_raw"))
    return spark.read.parquet(write_version(lookup, tables_dir(spark), "snip_lookup"))


SNIP_LOOKUP_SQL = """
SELECT print_issn AS issn, snip FROM snip_raw WHERE year = 2021 AND print_issn IS NOT NULL
UNION ALL
SELECT e_issn AS issn, snip FROM snip_raw WHERE year = 2021 AND e_issn IS NOT NULL
"""

# ------------------------------------------------------- filled metrics


def build_journal_metrics_filled(metrics: DataFrame, sjr: DataFrame, snip: DataFrame) -> DataFrame:
    """Fill null SJR, then null SNIP, from the lookups; then coerce the
    metric text to double (non-numbers become null)."""
    filled = fill_from_lookup(metrics.drop("parse_error"), sjr, "issn", "sjr")
    filled = fill_from_lookup(filled, snip, "issn", "snip")
    return filled.select(
        "issn", F.col("journal_scopus_id").cast("string").alias("journal_scopus_id"),
        try_double(F.col("snip")).alias("snip"), try_double(F.col("sjr")).alias("sjr"),
        try_double(F.col("cite_score")).alias("cite_score"))


def build_journal_metrics_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """Pure plan of the filled journal metrics (no intermediate writes)."""
    return build_journal_metrics_filled(
        build_journal_metrics(read_table(spark, root, "journal_payloads")),
        build_sjr_lookup(read_table(spark, root, "sjr_raw")),
        build_snip_lookup(read_table(spark, root, "snip_raw")))


def journal_metrics_filled(spark: SparkSession, root: str) -> DataFrame:
    """Parse responses to a journal-metrics version, fill it from the
    lookups and write the result as the next version (the version being read
    is never overwritten)."""
    base = tables_dir(spark)
    parsed_path = write_version(build_journal_metrics(read_table(spark, root, "journal_payloads")),
                                base, "journal_metrics")
    filled = build_journal_metrics_filled(
        spark.read.parquet(parsed_path),
        build_sjr_lookup(read_table(spark, root, "sjr_raw")),
        build_snip_lookup(read_table(spark, root, "snip_raw")))
    return spark.read.parquet(write_version(filled, base, "journal_metrics"))


JOURNAL_METRICS_FILLED_SQL = f"""
WITH {_CHOSEN_JOURNAL}, m AS (
  SELECT issn,
         json_extract_string(e, '$."source-id"') AS journal_scopus_id,
         json_extract_string(e, '$.SNIPList.SNIP[0]."$"') AS snip,
         json_extract_string(e, '$.SJRList.SJR[0]."$"') AS sjr,
         json_extract_string(e, '$.citeScoreYearInfoList.citeScoreYearInfo[0]'
                                '.citeScoreInformationList[0].citeScoreInfo[0].citeScore') AS cite_score
  FROM parsed
), sjr_l AS ({SJR_LOOKUP_SQL}), snip_l AS ({SNIP_LOOKUP_SQL}),
f1 AS (
  SELECT m.issn, m.journal_scopus_id, m.snip, coalesce(m.sjr, CAST(l.sjr AS VARCHAR)) AS sjr,
         m.cite_score, l.sjr AS lsjr, m.sjr IS NULL AS was_null
  FROM m LEFT JOIN sjr_l l ON m.issn = l.issn AND m.sjr IS NULL
), f2 AS (
  SELECT f1.issn, f1.journal_scopus_id,
         CASE WHEN f1.snip IS NULL THEN l.snip ELSE TRY_CAST(trim(f1.snip) AS DOUBLE) END AS snip,
         CASE WHEN f1.was_null THEN f1.lsjr ELSE TRY_CAST(trim(f1.sjr) AS DOUBLE) END AS sjr,
         TRY_CAST(trim(f1.cite_score) AS DOUBLE) AS cite_score
  FROM f1 LEFT JOIN snip_l l ON f1.issn = l.issn AND f1.snip IS NULL
)
SELECT issn, journal_scopus_id, snip, sjr, cite_score FROM f2
"""
