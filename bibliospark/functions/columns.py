"""Scalar Column expressions used across the jobs (all JVM-side)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output type codes of the submission file and their labels.
OUTPUT_TYPE_LABELS = {
    "A": "Authored book",
    "B": "Edited book",
    "C": "Chapter in book",
    "D": "Journal article",
    "E": "Conference contribution",
    "F": "Patent",
    "G": "Software",
    "J": "Composition",
    "L": "Artefact",
    "M": "Exhibition",
    "N": "Research report for external body",
    "Q": "Digital or visual media",
    "U": "Working paper",
}


def literal_map(mapping: dict[str, str]) -> Column:
    """A ``map<string,string>`` literal (looked up with ``element_at``/[])."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def output_type_label(code: Column) -> Column:
    """Label of a one-letter output type; unknown or null codes give null."""
    return literal_map(OUTPUT_TYPE_LABELS)[code]


def output_class(code: Column) -> Column:
    """Three-way class of an output type: journal article, conference
    contribution or other. Codes compare exactly ('d' is Other); null stays
    null so that callers can leave it uncounted."""
    return (F.when(code.isNull(), F.lit(None).cast("string"))
            .when(code == "D", "Journal article")
            .when(code == "E", "Conference contribution")
            .otherwise("Other"))


def hyphenate_issn(issn: Column) -> Column:
    """'15424863' -> '1542-4863'; values of any other length are kept."""
    return F.when(F.length(issn) == 8,
                  F.concat(F.substring(issn, 1, 4), F.lit("-"), F.substring(issn, 5, 4))
                  ).otherwise(issn)


def decimal_comma_to_double(text: Column) -> Column:
    """'0,512' -> 0.512. Empty or non-numeric text gives null (never raises)."""
    return F.regexp_replace(F.trim(text), ",", ".").try_cast("double")


def try_double(value: Column) -> Column:
    """Tolerant numeric coercion: surrounding spaces allowed, anything that
    is not a number becomes null instead of failing the job under ANSI."""
    return F.trim(value.cast("string")).try_cast("double")


def not_in_keep_null(value: Column, values: Iterable) -> Column:
    """Predicate 'value is not one of values', true for a null value.

    SQL ``NOT IN`` is unknown for null and would drop those rows.
    """
    return ~F.coalesce(value.isin(list(values)), F.lit(False))


def round_half_even(value: Column) -> Column:
    """Round to an integer with ties to even (0.5 -> 0, 2.5 -> 2)."""
    return F.bround(value, 0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)
