"""High / low cohort profile of the clustered outputs, and the count of
archived field-normalised journal responses that carry yearly values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.functions.payloads import is_valid_object
from bibliospark.operators.evaluate import name_clusters as name_op
from bibliospark.operators.ranking import cumulative_positions, value_histogram, values_at_ranks
from bibliospark.plans.clustering import labelled_outputs, type_split
from bibliospark.plans.outputs import enriched_table, unit_submissions
from bibliospark.plans.results import build_all_high_institutions, build_enhanced_pipeline
from bibliospark.session import checkpointed
from bibliospark.sources import read_table

# Features of the cohort profile: categorical ones are counted per value,
# "Yes"/blank flags read blank as "No"; continuous ones are summarised.
CATEGORICAL = ["top_citation_percentile", "output_type", "interdisciplinary", "forensic_science",
               "criminology", "open_access_status", "cross_referral", "factual_significance"]
YES_NO = {"interdisciplinary", "forensic_science", "criminology", "cross_referral"}
CONTINUOUS = ["total_citations", "additional_authors", "snip", "sjr", "cite_score",
              "field_weighted_citation_impact", "field_weighted_views_impact"]
SUMMARY = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def quartiles(rows: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """(groups..., 25%, 50%, 75%): order statistics around each quartile,
    interpolated, from distributed positions."""
    places = cumulative_positions(value_histogram(rows, value, groups), value, groups)
    wanted = places.groupBy(*groups).agg(F.max("total").alias("n")).select(*groups, F.explode(
        F.array(*[F.struct(F.lit(name).alias("name"), (1 + (F.col("n") - 1) * part).alias("h"))
                  for name, part in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75))])).alias("q"))
    ends = wanted.select(*groups, "q.name", "q.h", F.explode(F.array_distinct(F.array(
        F.floor("q.h"), F.ceil("q.h")))).alias("r"))
    share = F.greatest(F.lit(0.0), 1 - F.abs(F.col("h") - F.col("r")))
    found = values_at_ranks(places, ends, value, "r", groups)
    return found.groupBy(*groups).pivot("name", ["25%", "50%", "75%"]).agg(
        F.sum(share * F.col(f"{value}_at_r")))


def cohort_profile(rows: DataFrame, cohort: str = "cohort") -> DataFrame:
    """Long profile: per (feature, cohort) value counts with percent of
    non-null rows (categorical), or the eight-number summary (continuous,
    with exact, interpolated quartiles)."""
    cat_cols = []
    for c in CATEGORICAL:
        v = F.col(c).cast("string")
        cat_cols.append(F.coalesce(v, F.lit("No")) if c in YES_NO else v)
    pairs = ", ".join(f"'{c}', `_v{i}`" for i, c in enumerate(CATEGORICAL))
    cats = rows.select(cohort, *[col.alias(f"_v{i}") for i, col in enumerate(cat_cols)]) \
        .selectExpr(cohort, f"stack({len(CATEGORICAL)}, {pairs}) as (feature, value)") \
        .where(F.col("value").isNotNull())
    counts = cats.groupBy("feature", cohort, "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn(
        "pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("feature", cohort)))
    cat_out = counts.select("feature", cohort, F.lit("category").alias("kind"), "value", "n", "pct",
                            F.lit(None).cast("double").alias("stat"))
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in CONTINUOUS)
    nums = rows.selectExpr(cohort, f"stack({len(CONTINUOUS)}, {pairs}) as (feature, x)")
    summ = nums.groupBy("feature", cohort).agg(
        F.count("x").cast("double").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    summ = summ.join(quartiles(nums, "x", ["feature", cohort]), ["feature", cohort], "left") \
        .select("feature", cohort, *SUMMARY)
    st = ", ".join(f"'{s}', `{s}`" for s in SUMMARY)
    cont_out = summ.selectExpr("feature", cohort, f"stack({len(SUMMARY)}, {st}) as (value, stat)") \
        .select("feature", cohort, F.lit("summary").alias("kind"), "value",
                F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("pct"), "stat")
    return cat_out.unionByName(cont_out)


def cohort_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Outputs labelled by the all-outputs annealing model, the clusters
    named high / low from the all-high institutions, then profiled; also the
    high / low split of every output type."""
    enriched = enriched_table(spark, root)
    labels = checkpointed(labelled_outputs(spark, root, enriched))
    high = build_all_high_institutions(build_enhanced_pipeline(spark, root)) \
        .where(F.col("kind") == "all_high")
    naming = name_op(labels, high).withColumnRenamed("label", "cohort")
    extra = unit_submissions(read_table(spark, root, "submissions")).select(
        "output_id", "factual_significance")
    rows = enriched.join(labels.select("output_id", "cluster"), "output_id") \
        .join(F.broadcast(naming), "cluster").join(extra, "output_id", "left")
    types = type_split(rows.dropDuplicates(["output_id"]), "cohort")
    split = types.selectExpr("output_type", "stack(2, 'high', high_outputs, high_pct, 'low', low_outputs, "
                             "low_pct) as (cohort, n, pct)").select(
        F.lit("output_type").alias("feature"), "cohort", F.lit("type_split").alias("kind"),
        F.col("output_type").alias("value"), "n", "pct", F.lit(None).cast("double").alias("stat"))
    return cohort_profile(rows).unionByName(split)


# ------------------------------------------- archived yearly-value probe

_YEARLY = "map<string,double>"


def archived_metric_counts(payloads: DataFrame, key: str) -> DataFrame:
    """Per metric, the number of keys whose response of the archived
    field-normalised service holds a non-null yearly value: the first
    metric's ``valueByYear`` (impact), the first threshold of the second
    metric (top percentiles), and the views value of the first metric."""
    schema = ("struct<results: array<struct<metrics: array<struct<value: string, "
              f"valueByYear: {_YEARLY}, values: array<struct<valueByYear: {_YEARLY}>>>>>>>")
    body = F.col("body")
    metrics = F.get(F.from_json(body, schema)["results"], 0)["metrics"]
    ok = (F.col("http_status") == 200) & is_valid_object(body)

    def any_year(m):
        return F.coalesce(F.exists(F.map_values(m), lambda v: v.isNotNull()), F.lit(False))

    flags = payloads.select(
        key,
        (ok & any_year(F.get(metrics, 0)["valueByYear"])).alias("impact"),
        (ok & any_year(F.get(F.get(metrics, 1)["values"], 0)["valueByYear"])).alias("percentiles"),
        (ok & F.get(metrics, 0)["value"].isNotNull()).alias("views"))
    per_key = flags.groupBy(key).agg(*[F.max(c).alias(c) for c in ["impact", "percentiles", "views"]])
    out = [per_key.agg(F.lit(name).alias("metric"), F.count_if(F.col(c)).alias("with_values"),
                       F.count(F.lit(1)).alias("keys"))
           for name, c in [("FieldWeightedCitationImpact", "impact"),
                           ("OutputsInTopCitationPercentiles", "percentiles"),
                           ("FieldWeightedViewsImpact", "views")]]
    return reduce(DataFrame.unionAll, out)


def archived_journal_metric_counts(spark: SparkSession, root: str) -> DataFrame:
    return archived_metric_counts(read_table(spark, root, "journal_payloads"), "issn")
