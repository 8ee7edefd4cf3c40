"""Explicit schemas of the landed tables.

Every scan declares its schema, so a changed or partial file fails loudly
instead of being re-inferred, and Spark prunes columns at the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()
_HEADERS = T.MapType(T.StringType(), T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUBMISSIONS = _schema(
    ("output_id", _L), ("ukprn", _L), ("institution", _S), ("unit", _I),
    ("output_type", _S), ("title", _S), ("volume_title", _S), ("place", _S),
    ("publisher", _S), ("issn", _S), ("doi", _S), ("year", _I),
    ("additional_authors", _I), ("interdisciplinary", _S),
    ("forensic_science", _S), ("criminology", _S), ("research_group", _S),
    ("open_access_status", _S), ("cross_referral", _S),
    ("delayed_by_covid", _S), ("sig_material_before_2014", _S),
    ("research_process", _S), ("factual_significance", _S),
    ("double_weighted", _S), ("citations_applicable", _S),
    ("citation_count", _I), ("submitted_at", _TS),
)

UNIT_RESULTS = _schema(
    ("ukprn", _L), ("institution", _S), ("unit", _I), ("unit_name", _S),
    ("profile", _S), ("fte", _D), ("s4", _D), ("s3", _D), ("s2", _D),
    ("s1", _D), ("unclassified", _D), ("published_at", _TS),
)


def _payload_schema(key: str) -> T.StructType:
    return _schema((key, _S), ("http_status", _I), ("headers", _HEADERS),
                   ("body", _S), ("fetched_at", _TS), ("landed_at", _TS))


JOURNAL_PAYLOADS = _payload_schema("issn")
CITATION_PAYLOADS = _payload_schema("doi")
METRIC_PAYLOADS = _payload_schema("scopus_id")

JOURNAL_YEARLY_PAYLOADS = _schema(
    ("issn", _S), ("scopus_id", _S), ("request", _S), ("http_status", _I),
    ("headers", _HEADERS), ("body", _S), ("fetched_at", _TS), ("landed_at", _TS))

SJR_RAW = _schema(
    ("sourceid", _L), ("rank", _I), ("title", _S), ("type", _S), ("issn", _S),
    ("sjr", _S), ("sjr_best_quartile", _S), ("h_index", _S),
    ("total_docs", _S), ("country", _S), ("publisher", _S),
    ("categories", _S),
)

SNIP_RAW = _schema(
    ("source_title", _S), ("print_issn", _S), ("e_issn", _S), ("year", _I),
    ("snip", _D), ("papers", _I), ("pct_self_cites", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "submissions": SUBMISSIONS,
    "unit_results": UNIT_RESULTS,
    "journal_payloads": JOURNAL_PAYLOADS,
    "journal_yearly_payloads": JOURNAL_YEARLY_PAYLOADS,
    "citation_payloads": CITATION_PAYLOADS,
    "metric_payloads": METRIC_PAYLOADS,
    "sjr_raw": SJR_RAW,
    "snip_raw": SNIP_RAW,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    A missing path raises (``PATH_NOT_FOUND``); it is never turned into an
    empty result.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
