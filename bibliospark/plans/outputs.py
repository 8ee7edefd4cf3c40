"""Submission extracts and the enriched output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.operators.clean import one_per_key
from bibliospark.plans.citations import (
    CITATION_METRICS_FILLED_SQL, OUTPUT_METRICS_RETRY_MERGE_SQL,
    build_citation_metrics_pipeline, build_output_metrics_pipeline,
)
from bibliospark.plans.journals import JOURNAL_METRICS_FILLED_SQL, build_journal_metrics_pipeline
from bibliospark.session import tables_dir
from bibliospark.sources import (
    SCHEMAS, new_version_path, read_delimited, read_table, write_delimited, write_version,
)

SUBMISSION_FIELDS = [
    "output_id", "ukprn", "institution", "output_type", "title", "volume_title", "place",
    "publisher", "issn", "doi", "year", "additional_authors", "interdisciplinary",
    "forensic_science", "criminology", "research_group", "open_access_status",
    "cross_referral", "delayed_by_covid",
]
ENRICHED_COLUMNS = SUBMISSION_FIELDS + [
    "journal_scopus_id", "snip", "sjr", "cite_score", "output_scopus_id", "total_citations",
    "citation_counts_2014", "citation_counts_2020", "field_weighted_citation_impact",
    "top_citation_percentile", "field_weighted_views_impact",
]


def unit_submissions(submissions: DataFrame, unit: int = 11) -> DataFrame:
    """The unit's submissions, one row per output_id (re-delivered copies
    collapse)."""
    return one_per_key(submissions.where(F.col("unit") == unit), ["output_id"])


# --------------------------------------------------------------- extract


def build_unit_outputs_extract(submissions: DataFrame, unit: int = 11) -> DataFrame:
    """The unit's rows as delivered (copies stay), without the unit column."""
    return submissions.where(F.col("unit") == unit).drop("unit")


def unit_outputs_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the processed outputs file (header CSV, no index) and return it.
    A missing input path raises instead of producing an empty file."""
    extract = build_unit_outputs_extract(read_table(spark, root, "submissions"))
    path = write_delimited(extract, new_version_path(tables_dir(spark), "unit_outputs"))
    schema = SCHEMAS["submissions"]
    return read_delimited(spark, path, type(schema)([f for f in schema.fields if f.name != "unit"]))


UNIT_OUTPUTS_EXTRACT_SQL = "SELECT * EXCLUDE (unit) FROM submissions WHERE unit = 11"

# -------------------------------------------------------------- enriched


def build_enriched_outputs(facts: DataFrame, journal: DataFrame, citation: DataFrame,
                           output: DataFrame) -> DataFrame:
    """facts LEFT JOIN journal (issn) LEFT JOIN citation (doi) LEFT JOIN
    output (scopus id from the citation row).

    The two per-output lookups are joined to each other first and the
    result joined to the facts once: ``(F ⟕ C on doi) ⟕ O on C.sid`` equals
    ``F ⟕ (C ⟕ O on C.sid) on doi`` because the second condition rejects
    null C rows, so the wide fact rows are shuffled once (by doi) instead of
    twice. The journal lookup is one row per journal and is broadcast by the
    planner when its measured size allows. The two Scopus ids carry
    distinct names (Spark resolves names case-insensitively).
    """
    j = journal.select("issn", "journal_scopus_id", "snip", "sjr", "cite_score")
    o = output.select(F.col("scopus_id").alias("_o_sid"), "field_weighted_citation_impact",
                      "top_citation_percentile", "field_weighted_views_impact")
    c = citation.select("doi", "output_scopus_id", "total_citations",
                        "citation_counts_2014", "citation_counts_2020")
    co = c.join(o, F.col("output_scopus_id") == F.col("_o_sid"), "left").drop("_o_sid")
    fj = facts.select(*SUBMISSION_FIELDS).join(j, "issn", "left")
    return fj.join(co, "doi", "left").select(*ENRICHED_COLUMNS)


def build_enriched_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """Pure plan of the enriched unit-11 outputs from the landed tables."""
    return build_enriched_outputs(
        unit_submissions(read_table(spark, root, "submissions")),
        build_journal_metrics_pipeline(spark, root),
        build_citation_metrics_pipeline(spark, root),
        build_output_metrics_pipeline(spark, root))


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched outputs written as a new version of the refined table in
    the shared folder and read back. Jobs downstream start from this scan:
    the three payload parses and joins run once per job, and the plans (and
    any recomputation after a lost executor) start at the written files."""
    enriched = build_enriched_pipeline(spark, root)
    return spark.read.parquet(write_version(enriched, tables_dir(spark), "enriched_outputs"))


def enriched_outputs(spark: SparkSession, root: str) -> DataFrame:
    return enriched_table(spark, root)


_FIELDS_SQL = ", ".join(f"f.{c}" for c in SUBMISSION_FIELDS)

ENRICHED_OUTPUTS_SQL = f"""
WITH facts AS (
  SELECT * FROM submissions WHERE unit = 11
  QUALIFY row_number() OVER (PARTITION BY output_id) = 1
), jm AS ({JOURNAL_METRICS_FILLED_SQL}),
cm AS ({CITATION_METRICS_FILLED_SQL}),
om AS ({OUTPUT_METRICS_RETRY_MERGE_SQL})
SELECT {_FIELDS_SQL}, jm.journal_scopus_id, jm.snip, jm.sjr, jm.cite_score,
       cm.output_scopus_id, cm.total_citations, cm.citation_counts_2014, cm.citation_counts_2020,
       om.field_weighted_citation_impact, om.top_citation_percentile, om.field_weighted_views_impact
FROM facts f
LEFT JOIN jm ON f.issn = jm.issn
LEFT JOIN cm ON f.doi = cm.doi
LEFT JOIN om ON cm.output_scopus_id = om.scopus_id
"""
