"""Published quality profiles: the unit's Outputs results, counts of
outputs at each star level per institution, the all-high / all-low
institutions, overall totals and the per-fold target shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.columns import round_half_even, safe_ratio
from bibliospark.operators.clean import pick_per_key
from bibliospark.operators.evaluate import divergences as divergences_op
from bibliospark.operators.evaluate import regression_errors as regression_op
from bibliospark.operators.joins import with_totals
from bibliospark.plans.outputs import unit_submissions
from bibliospark.session import tables_dir
from bibliospark.sources import (
    SCHEMAS, new_version_path, read_delimited, read_table, write_delimited, write_version,
)

LEVELS = ["s4", "s3", "s2", "s1", "unclassified"]
RESULT_COLUMNS = ["ukprn", "institution", "fte", *LEVELS, "published_at"]

# --------------------------------------------------------------- extract


def build_unit_results(results: DataFrame, unit: int = 11, profile: str = "Outputs") -> DataFrame:
    """The unit's profile rows, latest publication per institution
    (a correction replaces the earlier row)."""
    rows = results.where((F.col("unit") == unit) & (F.col("profile") == profile)) \
        .select(*RESULT_COLUMNS)
    return pick_per_key(rows, ["ukprn"], [F.col("published_at")], largest=True)


def unit_results_extract(spark: SparkSession, root: str) -> DataFrame:
    extract = build_unit_results(read_table(spark, root, "unit_results"))
    path = write_delimited(extract, new_version_path(tables_dir(spark), "unit_results_extract"))
    schema = SCHEMAS["unit_results"]
    fields = {f.name: f for f in schema.fields}
    return read_delimited(spark, path, type(schema)([fields[c] for c in RESULT_COLUMNS]))


UNIT_RESULTS_SQL = f"""
SELECT {", ".join(RESULT_COLUMNS)} FROM unit_results
WHERE unit = 11 AND profile = 'Outputs'
QUALIFY row_number() OVER (PARTITION BY ukprn ORDER BY published_at DESC) = 1
"""
UNIT_RESULTS_EXTRACT_SQL = UNIT_RESULTS_SQL


def key_unique_check(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "unit_results") \
        .where((F.col("unit") == 11) & (F.col("profile") == "Outputs"))
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("ukprn").alias("distinct_keys")) \
        .withColumn("is_unique", F.col("rows") == F.col("distinct_keys"))


KEY_UNIQUE_CHECK_SQL = """
SELECT count(*) AS rows, count(DISTINCT ukprn) AS distinct_keys,
       count(*) = count(DISTINCT ukprn) AS is_unique
FROM unit_results WHERE unit = 11 AND profile = 'Outputs'
"""

# ------------------------------------------------------- enhanced results


def build_enhanced_results(results: DataFrame, facts: DataFrame) -> DataFrame:
    """Per institution: outputs submitted and outputs at each star level,
    share x total rounded half to even; high = 4*+3*, low = 2*+1*+U."""
    counts = facts.where(F.col("ukprn").isNotNull()).groupBy("ukprn") \
        .agg(F.count(F.lit(1)).alias("total_university_outputs"))
    joined = results.select("ukprn", "institution", *LEVELS).join(counts, "ukprn", "left")
    total = F.col("total_university_outputs")
    out = joined.select(
        "ukprn", "institution", *LEVELS, total.alias("total_university_outputs"),
        *[round_half_even((F.col(s) / 100) * total).alias(f"{s}_outputs") for s in LEVELS])
    return out.withColumn("high_scoring_outputs", F.col("s4_outputs") + F.col("s3_outputs")) \
        .withColumn("low_scoring_outputs",
                    F.col("s2_outputs") + F.col("s1_outputs") + F.col("unclassified_outputs"))


def build_enhanced_pipeline(spark: SparkSession, root: str) -> DataFrame:
    return build_enhanced_results(build_unit_results(read_table(spark, root, "unit_results")),
                                  unit_submissions(read_table(spark, root, "submissions")))


def assert_unique(df: DataFrame, key: str) -> None:
    """Raise when ``key`` repeats in ``df`` (one aggregate job)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                 F.count_if(F.col(key).isNull()).alias("z")).first()
    if row["n"] != row["d"] + min(row["z"], 1) or row["z"] > 1:
        raise ValueError(f"{key} is not unique: {row['n']} rows, {row['d']} distinct")


def enhanced_unit_results(spark: SparkSession, root: str) -> DataFrame:
    path = write_version(build_enhanced_pipeline(spark, root), tables_dir(spark),
                         "enhanced_unit_results")
    written = spark.read.parquet(path)
    assert_unique(written, "ukprn")
    return written


_LEVEL_OUTPUTS_SQL = ", ".join(f"round_even(({s} / 100) * total_university_outputs, 0) AS {s}_outputs"
                               for s in LEVELS)
ENHANCED_UNIT_RESULTS_SQL = f"""
WITH r AS ({UNIT_RESULTS_SQL}),
facts AS (SELECT DISTINCT output_id, ukprn FROM submissions WHERE unit = 11),
c AS (SELECT ukprn, count(*) AS total_university_outputs FROM facts WHERE ukprn IS NOT NULL GROUP BY ukprn),
e AS (
  SELECT r.ukprn, r.institution, {", ".join(LEVELS)}, c.total_university_outputs, {_LEVEL_OUTPUTS_SQL}
  FROM r LEFT JOIN c ON r.ukprn = c.ukprn
)
SELECT *, s4_outputs + s3_outputs AS high_scoring_outputs,
       s2_outputs + s1_outputs + unclassified_outputs AS low_scoring_outputs
FROM e
"""

# ---------------------------------------------------- derived from enhanced


def build_all_high_institutions(enhanced: DataFrame) -> DataFrame:
    high, low = F.col("high_scoring_outputs"), F.col("low_scoring_outputs")
    kind = (F.when((high > 0) & (low == 0), "all_high")
            .when((low > 0) & (high == 0), "all_low"))
    return enhanced.select("ukprn", kind.alias("kind")).where(F.col("kind").isNotNull())


def all_high_institutions(spark: SparkSession, root: str) -> DataFrame:
    return build_all_high_institutions(build_enhanced_pipeline(spark, root))


def institutions_by_four_star(spark: SparkSession, root: str) -> DataFrame:
    """Institutions by their number of four-star outputs, most first, with
    the outputs at every level. Positions are unique; ties go by code."""
    return rank_by_four_star(build_enhanced_pipeline(spark, root))


def rank_by_four_star(enhanced: DataFrame) -> DataFrame:
    counts = [f"{s}_outputs" for s in LEVELS]
    # one row per institution: the table that is ordered does not grow with the outputs
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("s4_outputs"), "ukprn"))
    return (enhanced.select(place.cast("long").alias("position"), "ukprn", "institution", *counts)
            .orderBy("position"))


INSTITUTIONS_BY_FOUR_STAR_SQL = f"""
SELECT row_number() OVER (ORDER BY s4_outputs DESC NULLS LAST, ukprn) AS position, ukprn, institution,
       {", ".join(f"{s}_outputs" for s in LEVELS)}
FROM ({ENHANCED_UNIT_RESULTS_SQL})
"""

ALL_HIGH_INSTITUTIONS_SQL = f"""
WITH e AS ({ENHANCED_UNIT_RESULTS_SQL})
SELECT ukprn, CASE WHEN high_scoring_outputs > 0 AND low_scoring_outputs = 0 THEN 'all_high'
                   ELSE 'all_low' END AS kind
FROM e
WHERE (high_scoring_outputs > 0 AND low_scoring_outputs = 0)
   OR (low_scoring_outputs > 0 AND high_scoring_outputs = 0)
"""


def build_score_totals(enhanced: DataFrame) -> DataFrame:
    """Totals of the five level counts over all institutions, with shares."""
    sums = enhanced.agg(*[F.sum(f"{s}_outputs").alias(s) for s in LEVELS])
    pairs = ", ".join(f"'{s}', `{s}`" for s in LEVELS)
    long = sums.selectExpr(f"stack({len(LEVELS)}, {pairs}) as (level, total)")
    grand = sums.select(sum((F.coalesce(F.col(s), F.lit(0.0)) for s in LEVELS), F.lit(0.0))
                        .alias("_grand"))
    return with_totals(long, grand).select(
        "level", "total", (F.lit(100.0) * F.col("total") / F.col("_grand")).alias("pct"))


def score_totals_overall(spark: SparkSession, root: str) -> DataFrame:
    return build_score_totals(build_enhanced_pipeline(spark, root))


SCORE_TOTALS_OVERALL_SQL = f"""
WITH e AS ({ENHANCED_UNIT_RESULTS_SQL}),
t AS (
  {" UNION ALL ".join(f"SELECT '{s}' AS level, sum({s}_outputs) AS total FROM e" for s in LEVELS)}
)
SELECT level, total, 100.0 * total / (SELECT sum(coalesce(total, 0)) FROM t) AS pct FROM t
"""


def build_fold_targets(enhanced: DataFrame) -> DataFrame:
    """Per left-out institution: high and low counts of all the others, the
    target high share, and its own actual high / low percentages.

    The grand totals are one aggregate row joined to every institution
    (a one-row broadcast), not an unpartitioned window.
    """
    hs, ls = F.col("high_scoring_outputs"), F.col("low_scoring_outputs")
    totals = enhanced.agg(F.coalesce(F.sum(hs), F.lit(0.0)).alias("_th"),
                          F.coalesce(F.sum(ls), F.lit(0.0)).alias("_tl"))
    high = F.col("_th") - F.coalesce(hs, F.lit(0.0))
    low = F.col("_tl") - F.coalesce(ls, F.lit(0.0))
    own = hs + ls
    return with_totals(enhanced, totals).select(
        F.col("ukprn").alias("fold"), high.alias("high"), low.alias("low"),
        safe_ratio(high, high + low).alias("high_share"),
        (F.lit(100.0) * safe_ratio(hs, own)).alias("actual_high_pct"),
        (F.lit(100.0) * safe_ratio(ls, own)).alias("actual_low_pct"))


def fold_targets(spark: SparkSession, root: str) -> DataFrame:
    return build_fold_targets(build_enhanced_pipeline(spark, root))


FOLD_TARGETS_SQL = f"""
WITH e AS ({ENHANCED_UNIT_RESULTS_SQL}),
t AS (SELECT coalesce(sum(high_scoring_outputs), 0) AS th, coalesce(sum(low_scoring_outputs), 0) AS tl FROM e),
f AS (
  SELECT ukprn AS fold, th - coalesce(high_scoring_outputs, 0) AS high,
         tl - coalesce(low_scoring_outputs, 0) AS low, high_scoring_outputs AS h, low_scoring_outputs AS l
  FROM e, t
)
SELECT fold, high, low, CASE WHEN high + low = 0 THEN NULL ELSE high / (high + low) END AS high_share,
       CASE WHEN h + l = 0 THEN NULL ELSE 100.0 * h / (h + l) END AS actual_high_pct,
       CASE WHEN h + l = 0 THEN NULL ELSE 100.0 * l / (h + l) END AS actual_low_pct
FROM f
"""


# -------------------------------------------- target-share prediction errors


def target_share_predictions(targets: DataFrame) -> DataFrame:
    """Per left-out institution with an actual profile and a target: the
    actual high / low percentages and the prediction that the institution
    follows the high share of all other institutions (the share that the
    size-constrained clustering is asked to reproduce)."""
    pred_high = F.lit(100.0) * F.col("high_share")
    return targets.where(F.col("actual_high_pct").isNotNull() & F.col("high_share").isNotNull()).select(
        "fold", "actual_high_pct", "actual_low_pct", pred_high.alias("predicted_high_pct"),
        (F.lit(100.0) - pred_high).alias("predicted_low_pct"))


def regression_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, MAPE (low share where actual high is 0) and R2 of the
    target-share prediction against each institution's actual high share."""
    p = target_share_predictions(fold_targets(spark, root))
    return regression_op(p, "actual_high_pct", "predicted_high_pct", "actual_low_pct", "predicted_low_pct")


def divergences(spark: SparkSession, root: str) -> DataFrame:
    """Per fold KL (predicted || actual) and JS divergence in bits and total
    variation between predicted and actual (high, low) fractions, plus a
    row with fold null holding the means over folds."""
    p = target_share_predictions(fold_targets(spark, root)).select(
        "fold", *[(F.col(c) / 100).alias(a) for c, a in [
            ("predicted_high_pct", "_p0"), ("predicted_low_pct", "_p1"),
            ("actual_high_pct", "_a0"), ("actual_low_pct", "_a1")]])
    per = divergences_op(p, ["_p0", "_p1"], ["_a0", "_a1"]).select(
        F.col("fold").cast("bigint").alias("fold"), "kl", "js", "tvd")
    mean = per.agg(F.lit(None).cast("bigint").alias("fold"), F.avg("kl").alias("kl"),
                   F.avg("js").alias("js"), F.avg("tvd").alias("tvd"))
    return per.unionByName(mean)


_PREDICTIONS_SQL = f"""
t AS ({FOLD_TARGETS_SQL}),
d AS (
  SELECT fold, actual_high_pct AS a, 100.0 * high_share AS p,
         actual_low_pct AS al, 100.0 - 100.0 * high_share AS pl
  FROM t WHERE actual_high_pct IS NOT NULL AND high_share IS NOT NULL
)"""

REGRESSION_ERRORS_SQL = f"""
WITH {_PREDICTIONS_SQL},
m AS (SELECT avg(a) AS ma FROM d)
SELECT avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       avg(100.0 * CASE WHEN a = 0 THEN (CASE WHEN al = 0 THEN NULL ELSE abs((al - pl) / al) END)
                        ELSE abs((a - p) / a) END) AS mape,
       CASE WHEN sum((a - ma) * (a - ma)) = 0
            THEN (CASE WHEN sum((a - p) * (a - p)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sum((a - p) * (a - p)) / sum((a - ma) * (a - ma)) END AS r2
FROM d, m
"""

DIVERGENCES_SQL = f"""
WITH {_PREDICTIONS_SQL},
f AS (SELECT fold, p / 100 AS p0, pl / 100 AS p1, a / 100 AS a0, al / 100 AS a1 FROM d),
g AS (SELECT *, (p0 + a0) / 2 AS m0, (p1 + a1) / 2 AS m1 FROM f),
r AS (
  SELECT CAST(fold AS BIGINT) AS fold,
         p0 * log2(p0 / (a0 + 1e-8) + 1e-8) + p1 * log2(p1 / (a1 + 1e-8) + 1e-8) AS kl,
         ((p0 * log2(p0 / (m0 + 1e-8) + 1e-8) + p1 * log2(p1 / (m1 + 1e-8) + 1e-8))
          + (a0 * log2(a0 / (m0 + 1e-8) + 1e-8) + a1 * log2(a1 / (m1 + 1e-8) + 1e-8))) / 2 AS js,
         (abs(p0 - a0) + abs(p1 - a1)) / 2 AS tvd
  FROM g
)
SELECT fold, kl, js, tvd FROM r
UNION ALL
SELECT CAST(NULL AS BIGINT), avg(kl), avg(js), avg(tvd) FROM r
"""

# ---------------------------------------------------------- league table


def build_league_table(unit_results: DataFrame) -> DataFrame:
    """Institutions by grade point average and by research power (staff times
    grade) over the latest overall profile of every unit they entered."""
    rows = unit_results.where("profile = 'Overall'").select(
        "ukprn", "unit", "institution", "fte", "s4", "s3", "s2", "s1", "published_at")
    rows = pick_per_key(rows, ["ukprn", "unit"], [F.col("published_at")], largest=True).where("fte > 0")
    grade = F.expr("(4 * s4 + 3 * s3 + 2 * s2 + s1) / 100")
    totals = rows.groupBy("ukprn").agg(
        F.min("institution").alias("institution"), F.count(F.lit(1)).alias("units"),
        F.sum("fte").alias("fte"), F.sum(F.col("fte") * grade).alias("exact"))
    totals = totals.withColumns({"gpa": F.round(F.col("exact") / F.col("fte"), 6), "power": F.round("exact", 6)})
    # one row per institution: the table that is ranked does not grow with the outputs
    ranks = {f"{c}_rank": F.rank().over(Window.orderBy(F.desc(c))).cast("long") for c in ("gpa", "power")}
    return totals.withColumns(ranks).select(
        "gpa_rank", "ukprn", "institution", "units", "fte", "gpa", "power", "power_rank")


def institution_league_table(spark: SparkSession, root: str) -> DataFrame:
    return build_league_table(read_table(spark, root, "unit_results"))


INSTITUTION_LEAGUE_TABLE_SQL = """
WITH l AS (
  SELECT *, (4 * s4 + 3 * s3 + 2 * s2 + s1) / 100 AS grade FROM unit_results WHERE profile = 'Overall'
  QUALIFY row_number() OVER (PARTITION BY ukprn, unit ORDER BY published_at DESC) = 1
), t AS (
  SELECT ukprn, min(institution) AS institution, count(*) AS units, sum(fte) AS fte,
         round(sum(fte * grade) / sum(fte), 6) AS gpa, round(sum(fte * grade), 6) AS power
  FROM l WHERE fte > 0 GROUP BY ukprn
)
SELECT rank() OVER (ORDER BY gpa DESC) AS gpa_rank, ukprn, institution, units, fte, gpa, power,
       rank() OVER (ORDER BY power DESC) AS power_rank
FROM t
"""
