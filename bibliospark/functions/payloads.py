"""Parsing of landed JSON responses of the three metric services.

Each response kind has one explicit ``from_json`` schema covering only the
paths that are read; leaves are strings (numbers are cast afterwards with
``try_cast``) so that an unexpected literal never nulls a whole record.
Array access uses ``get``/``try_element_at``, which give null out of range
instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


_S = T.StringType()
_DOLLAR = _struct(("$", _S))

_CITE_SCORE_YEAR = _struct(("citeScoreInformationList", _arr(
    _struct(("citeScoreInfo", _arr(_struct(("citeScore", _S))))))))
_JOURNAL_ENTRY = _struct(
    ("source-id", _S),
    ("SNIPList", _struct(("SNIP", _arr(_DOLLAR)))),
    ("SJRList", _struct(("SJR", _arr(_DOLLAR)))),
    ("citeScoreYearInfoList", _struct(("citeScoreYearInfo", _arr(_CITE_SCORE_YEAR)))),
)
JOURNAL_BODY = _struct(("serial-metadata-response", _struct(("entry", _arr(_JOURNAL_ENTRY)))))

_CITATION_MATRIX = _struct(("cc", _arr(_DOLLAR)), ("rangeCount", _S))
CITATION_BODY = _struct(("abstract-citations-response", _struct(
    ("identifier-legend", _struct(("identifier", _arr(_struct(("scopus_id", _S)))))),
    ("citeInfoMatrix", _struct(("citeInfoMatrixXML", _struct(("citationMatrix", _CITATION_MATRIX))))),
)))

_METRIC = _struct(
    ("metricType", _S),
    ("value", _S),
    ("values", _arr(_struct(("threshold", _S), ("value", _S)))),
)
METRIC_BODY = _struct(("results", _arr(_struct(("metrics", _arr(_METRIC))))))

CITATION_YEARS = tuple(range(2014, 2021))


def json_keys(body: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not a valid
    JSON object (or is null). ``size(...) = 0`` marks an empty object."""
    return F.json_object_keys(body)


def is_valid_object(body: Column) -> Column:
    return body.isNotNull() & json_keys(body).isNotNull()


def is_empty_object(body: Column) -> Column:
    return F.coalesce(F.size(json_keys(body)) == 0, F.lit(False))


def journal_fields(body: Column) -> dict[str, Column]:
    """Journal metrics of a serial-metadata response, as strings."""
    entry = F.get(F.from_json(body, JOURNAL_BODY)["serial-metadata-response"]["entry"], 0)
    info = F.get(F.get(F.get(entry["citeScoreYearInfoList"]["citeScoreYearInfo"], 0)
                       ["citeScoreInformationList"], 0)["citeScoreInfo"], 0)
    return {
        "journal_scopus_id": entry["source-id"],
        "snip": F.get(entry["SNIPList"]["SNIP"], 0)["$"],
        "sjr": F.get(entry["SJRList"]["SJR"], 0)["$"],
        "cite_score": info["citeScore"],
    }


def citation_fields(body: Column) -> dict[str, Column]:
    """Scopus id, the seven yearly counts 2014..2020, the total, and a flag
    for a citation matrix with fewer than seven yearly entries (or a yearly
    value that is not an integer)."""
    root = F.from_json(body, CITATION_BODY)["abstract-citations-response"]
    matrix = root["citeInfoMatrix"]["citeInfoMatrixXML"]["citationMatrix"]
    cc = matrix["cc"]
    counts = {}
    bad_value = F.lit(False)
    for i, year in enumerate(CITATION_YEARS):
        raw = F.get(cc, i)["$"]
        counts[f"citation_counts_{year}"] = F.when(raw.isNull(), F.lit(0)).otherwise(
            F.trim(raw).try_cast("int"))
        bad_value = bad_value | (raw.isNotNull() & F.trim(raw).try_cast("int").isNull())
    total_raw = matrix["rangeCount"]
    total = F.when(total_raw.isNull(), F.lit(0)).otherwise(F.trim(total_raw).try_cast("int"))
    bad_value = bad_value | (total_raw.isNotNull() & F.trim(total_raw).try_cast("int").isNull())
    short = F.coalesce(F.size(cc), F.lit(0)) < len(CITATION_YEARS)
    return {
        "output_scopus_id": F.get(root["identifier-legend"]["identifier"], 0)["scopus_id"],
        **counts,
        "total_citations": total,
        "_malformed": short | bad_value,
    }


def output_metric_fields(body: Column) -> dict[str, Column]:
    """Field-normalised metrics of the first result.

    Impact values are those of the *last* metric of each type; the top
    citation percentile is the first threshold whose value is 1, taken from
    the last percentile metric that has one (null: outside the top 25 %).
    """
    metrics = F.get(F.from_json(body, METRIC_BODY)["results"], 0)["metrics"]

    def last_value(metric_type: str) -> Column:
        hit = F.try_element_at(F.filter(metrics, lambda m: m["metricType"] == metric_type),
                               F.lit(-1))
        return hit["value"].try_cast("double")

    thresholds = F.transform(
        F.filter(metrics, lambda m: m["metricType"] == "OutputsInTopCitationPercentiles"),
        lambda m: F.get(F.filter(m["values"], lambda v: v["value"].try_cast("double") == 1), 0)
        ["threshold"])
    top = F.try_element_at(F.filter(thresholds, lambda t: t.isNotNull()), F.lit(-1))
    return {
        "field_weighted_citation_impact": last_value("FieldWeightedCitationImpact"),
        "top_citation_percentile": F.trim(top).try_cast("double").cast("int"),
        "field_weighted_views_impact": last_value("FieldWeightedViewsImpact"),
    }
