"""Cleaned submissions of all units, and what can be matched with them: works
that were submitted more than once, and impact against comparable outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.columns import OUTPUT_TYPE_LABELS, safe_ratio
from bibliospark.operators.clean import one_per_key
from bibliospark.operators.ranking import cumulative_positions, value_histogram
from bibliospark.plans.citations import CITATION_METRICS_FILLED_SQL, build_citation_metrics_pipeline
from bibliospark.session import tables_dir
from bibliospark.sources import SCHEMAS, read_table, write_version

DOI_RESOLVER = "https://doi.org/"
CHECKED = ["output_type", "issn", "doi"]
PERCENTILES = (1, 5, 10, 25)

# -------------------------------------------------------------- cleaning


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def clean_output_type(code: Column) -> Column:
    """The one-letter code in upper case; null if it isn't a known one."""
    upper = F.upper(_stripped(code))
    return F.when(upper.isin(list(OUTPUT_TYPE_LABELS)), upper)


def clean_issn(issn: Column) -> Column:
    """'1234-5679' from any spelling with a right check digit, else null."""
    digits = F.translate(_stripped(issn), "x- ", "X")
    weighted = sum((F.substring(digits, i + 1, 1).try_cast("int") * (8 - i) for i in range(7)), F.lit(0))
    check = F.pmod(F.lit(11) - F.pmod(weighted, F.lit(11)), F.lit(11))
    right = F.when(check == 10, "X").otherwise(check.cast("string")) == F.substring(digits, 8, 1)
    return F.when(digits.rlike(r"\A[0-9]{7}[0-9X]\z") & right,
                  F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 4)))


def clean_doi(doi: Column) -> Column:
    """A DOI in lower case without the resolver's address, else null."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    low = F.translate(_stripped(doi), letters, letters.lower())
    bare = F.when(low.startswith(DOI_RESOLVER), F.substring(low, F.lit(len(DOI_RESOLVER) + 1), F.length(low))).otherwise(low)
    return F.when(bare.startswith("10.") & bare.contains("/"), bare)


def _cleaned_values() -> dict[str, Column]:
    return {"output_type": clean_output_type(F.col("output_type")), "issn": clean_issn(F.col("issn")),
            "doi": clean_doi(F.col("doi"))}


def with_problems(submissions: DataFrame) -> DataFrame:
    """One row per output as stored, with the names of unusable values."""
    clean = _cleaned_values()
    found = F.array(*[F.when(F.col(c).isNotNull() & clean[c].isNull(), c) for c in CHECKED])
    return one_per_key(submissions, ["output_id"]).withColumn("problems", F.array_compact(found))


def build_clean_submissions(submissions: DataFrame) -> DataFrame:
    """One row per output with matchable values. An institution has the
    spelling that most of its outputs use (ties: the first in code point order)."""
    rows = with_problems(submissions).withColumn("institution", _stripped(F.col("institution")))
    rows = rows.withColumns(_cleaned_values())
    spellings = rows.groupBy("ukprn", "institution").agg(F.count(F.lit(1)).alias("n"))
    usual = spellings.groupBy("ukprn").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "institution"))["institution"].alias("institution"))
    columns = [f.name for f in SCHEMAS["submissions"].fields]
    return rows.drop("institution").join(usual, "ukprn").select(*columns, "problems")


def clean_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table; rows with unusable values are also written, as
    stored, to a quarantine table for those who have to correct them."""
    submissions, base = read_table(spark, root, "submissions"), tables_dir(spark)
    write_version(with_problems(submissions).where(F.size("problems") > 0), base, "submissions_quarantine")
    return spark.read.parquet(write_version(build_clean_submissions(submissions), base, "clean_submissions"))


_OTHERS = ", ".join(f.name for f in SCHEMAS["submissions"].fields[13:])
CLEAN_SUBMISSIONS_SQL = f"""
WITH s AS (
  SELECT * REPLACE (trim(institution, ' \t\r\n') AS institution),
         upper(trim(output_type, ' \t\r\n')) AS t,
         replace(replace(replace(trim(issn, ' \t\r\n'), '-', ''), ' ', ''), 'x', 'X') AS i,
         regexp_replace(lower(trim(doi, ' \t\r\n')), '^{DOI_RESOLVER}', '') AS d
  FROM submissions QUALIFY row_number() OVER (PARTITION BY output_id) = 1
), c AS (
  SELECT *, CASE WHEN t IN ({", ".join(f"'{c}'" for c in OUTPUT_TYPE_LABELS)}) THEN t END AS ct,
         CASE WHEN regexp_full_match(i, '[0-9]{{7}}[0-9X]') AND
           (list_sum(list_transform(range(1, 8), lambda k: CAST(i[k] AS INTEGER) * (9 - k)))
            + CASE WHEN i[8] = 'X' THEN 10 ELSE CAST(i[8] AS INTEGER) END) % 11 = 0 THEN i[1:4] || '-' || i[5:8] END AS ci,
         CASE WHEN d LIKE '10.%' AND contains(d, '/') THEN d END AS cd
  FROM s
), u AS (
  SELECT ukprn, institution AS usual FROM s GROUP BY ukprn, institution
  QUALIFY row_number() OVER (PARTITION BY ukprn ORDER BY count(*) DESC, institution) = 1
)
SELECT output_id, c.ukprn, usual AS institution, unit, ct AS output_type, title, volume_title, place, publisher,
       ci AS issn, cd AS doi, year, additional_authors, {_OTHERS},
       list_filter([CASE WHEN output_type IS NOT NULL AND ct IS NULL THEN 'output_type' END,
                    CASE WHEN issn IS NOT NULL AND ci IS NULL THEN 'issn' END,
                    CASE WHEN doi IS NOT NULL AND cd IS NULL THEN 'doi' END], lambda x: x IS NOT NULL) AS problems
FROM c JOIN u ON c.ukprn = u.ukprn
"""

# ---------------------------------------------------------- shared works


def build_shared_works(cleaned: DataFrame) -> DataFrame:
    """Works (DOIs) of at least two outputs: who submitted them where, who did
    so twice in one unit, and the details in which the outputs disagree."""
    details = ["output_type", "issn", "year"]
    # one row for each institution and unit before a work comes together
    parts = cleaned.where("doi is not null").groupBy("doi", "ukprn", "unit").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{n}") for c in details for n, f in (("a", F.min), ("z", F.max))])
    differs = [F.when(F.min(f"{c}_a") < F.max(f"{c}_z"), c) for c in details]
    return parts.groupBy("doi").agg(
        F.sum("n").alias("outputs"), F.array_sort(F.collect_set("ukprn")).alias("institutions"),
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.array_sort(F.collect_set(F.when(F.col("n") > 1, F.col("ukprn")))).alias("repeated_by"),
        F.array_compact(F.array(*differs)).alias("conflicts")).where("outputs > 1")


def shared_works(spark: SparkSession, root: str) -> DataFrame:
    return build_shared_works(build_clean_submissions(read_table(spark, root, "submissions")))


SHARED_WORKS_SQL = f"""
WITH c AS ({CLEAN_SUBMISSIONS_SQL}),
r AS (SELECT doi, ukprn FROM c GROUP BY doi, ukprn, unit HAVING count(*) > 1),
d AS (SELECT doi, list_sort(list(DISTINCT ukprn)) AS repeated_by FROM r GROUP BY doi)
SELECT c.doi, count(*) AS outputs, list_sort(list(DISTINCT ukprn)) AS institutions,
       list_sort(list(DISTINCT unit)) AS units, coalesce(any_value(repeated_by), []) AS repeated_by,
       list_filter([CASE WHEN count(DISTINCT output_type) > 1 THEN 'output_type' END,
                    CASE WHEN count(DISTINCT issn) > 1 THEN 'issn' END,
                    CASE WHEN count(DISTINCT year) > 1 THEN 'year' END], lambda x: x IS NOT NULL) AS conflicts
FROM c LEFT JOIN d ON c.doi = d.doi WHERE c.doi IS NOT NULL GROUP BY c.doi HAVING count(*) > 1
"""

# ------------------------------------------------ field-normalised impact


def build_field_impact(submissions: DataFrame, citations: DataFrame) -> DataFrame:
    """Citations of every output against all outputs of its unit, year and
    type: their ratio to the mean, and the smallest top percentile it is in.
    Groups are counted by value, so a large one is a short table."""
    field = ["unit", "year", "output_type"]
    rows = one_per_key(submissions, ["output_id"]).select("output_id", *field, "doi", "citation_count")
    rows = rows.join(citations.select("doi", "total_citations"), "doi", "left").select(
        "output_id", *field, F.coalesce("total_citations", F.col("citation_count").cast("double")).alias("citations"))
    grouped = rows.dropna(subset=field)
    places = cumulative_positions(value_histogram(grouped, "citations", field), "citations", field)
    # of the comparable outputs, so many have at least as many citations
    reach = (F.col("total") - F.col("start") + 1) * 100
    top = F.coalesce(*[F.when(reach <= F.col("total") * t, t) for t in PERCENTILES])
    tops = places.select(*field, "citations", top.cast("int").alias("top_citation_percentile"))
    means = grouped.groupBy(*field).agg(F.count("citations").alias("comparable_outputs"),
                                        F.avg("citations").alias("expected_citations"))
    return (rows.join(means, field, "left").join(tops, [*field, "citations"], "left").select(
        "output_id", *field, "citations", "comparable_outputs", "expected_citations",
        safe_ratio(F.col("citations"), F.col("expected_citations")).alias("field_weighted_citation_impact"),
        "top_citation_percentile"))


def field_normalised_impact(spark: SparkSession, root: str) -> DataFrame:
    return build_field_impact(read_table(spark, root, "submissions"), build_citation_metrics_pipeline(spark, root))


FIELD_NORMALISED_IMPACT_SQL = f"""
WITH m AS ({CITATION_METRICS_FILLED_SQL}),
r AS (
  SELECT output_id, unit, year, output_type, coalesce(total_citations, citation_count) AS citations,
         year IS NOT NULL AND output_type IS NOT NULL AND unit IS NOT NULL AS ok
  FROM (SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY output_id) = 1) s LEFT JOIN m ON s.doi = m.doi
), g AS (
  SELECT *, CASE WHEN ok THEN count(citations) OVER w END AS n, CASE WHEN ok THEN avg(citations) OVER w END AS mean,
         count(citations) OVER (w ORDER BY citations DESC NULLS LAST) AS reach
  FROM r WINDOW w AS (PARTITION BY unit, year, output_type)
)
SELECT output_id, unit, year, output_type, citations, n AS comparable_outputs, mean AS expected_citations,
       citations / nullif(mean, 0) AS field_weighted_citation_impact,
       CASE WHEN citations IS NULL THEN NULL WHEN reach * 100 <= n THEN 1 WHEN reach * 100 <= 5 * n THEN 5
            WHEN reach * 100 <= 10 * n THEN 10 WHEN reach * 100 <= 25 * n THEN 25 END AS top_citation_percentile
FROM g
"""
