"""Data-quality profiling jobs over the cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import profiling as pf
from cellspark.plans.cycle_jobs import cycle_table, samples
from cellspark.session import fresh_path
from cellspark.sources import sinks


def table_profile(spark, data_dir):
    return pf.table_profile(spark, cycle_table(spark, data_dir))


def missing_profile(spark, data_dir):
    return pf.missing_profile(spark, cycle_table(spark, data_dir))


def describe_groups(spark, data_dir):
    return pf.describe_groups(spark, cycle_table(spark, data_dir))


def target_correlations(spark, data_dir):
    return pf.target_correlations(cycle_table(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return pf.correlation_matrix(cycle_table(spark, data_dir))


def invalid_values(spark, data_dir):
    return pf.invalid_values(spark, cycle_table(spark, data_dir))


def cycle_coverage(spark, data_dir):
    return pf.cycle_coverage(cycle_table(spark, data_dir))


def feature_audit(spark, data_dir):
    return pf.feature_audit(spark, cycle_table(spark, data_dir))


def collinear_pairs(spark, data_dir):
    return pf.collinear_pairs(cycle_table(spark, data_dir))


def outlier_audit(spark, data_dir):
    return pf.outlier_audit(spark, cycle_table(spark, data_dir))


def target_audit(spark, data_dir):
    return pf.target_audit(spark, cycle_table(spark, data_dir))


def approx_feature_quantiles(spark, data_dir):
    return pf.approx_feature_quantiles(cycle_table(spark, data_dir))


def feature_histogram(spark, data_dir, column: str = "SOH", bins: int = 50):
    return pf.feature_histogram(cycle_table(spark, data_dir), column, bins)


def density_curve(spark, data_dir, column: str = "SOH", grid_size: int = 200):
    return pf.density_curve(cycle_table(spark, data_dir), column, grid_size)


def box_summary(spark, data_dir, column: str = "terminal_current"):
    return pf.box_summary(samples(spark, data_dir), column)


def temperature_by_soh_band(spark, data_dir):
    # The quantile sketches of all tasks meet in one, so the two columns are read by few tasks.
    s = samples(spark, data_dir).select("SOH", "temperature").checkpoint(eager=True)
    return pf.temperature_by_soh_band(s.coalesce(spark.sparkContext.defaultParallelism))


def quality_report(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """The long-form data-quality report of a cycle table.

    Sections: shape, missing, describe, correlation, invalid and coverage,
    as (section, feature, metric, value). Writes the report and one
    correlation file per target below ``out_dir``.
    """
    long = sinks.long_form
    rows = table.count()
    shape = spark.createDataFrame([("shape", "", "rows", float(rows)),
                                   ("shape", "", "columns", float(len(table.columns)))],
                                  "section string, feature string, metric string, value double")
    missing = long(pf.missing_profile(spark, table), "missing", "column_name", ["null_count", "null_pct"])
    desc = pf.describe_groups(spark, table).withColumn(
        "feature", F.concat_ws("/", "group_name", "column_name"))
    describe = long(desc, "describe", "feature", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    corr = pf.target_correlations(table).persist()
    correlation = corr.select(F.lit("correlation").alias("section"), F.col("feature"),
                              F.concat(F.lit("r_"), F.col("target")).alias("metric"), F.col("r").alias("value"))
    invalid = pf.invalid_values(spark, table).select(F.lit("invalid").alias("section"),
                                                     F.col("column_name").alias("feature"),
                                                     F.col("check").alias("metric"),
                                                     F.col("count").cast("double").alias("value"))
    coverage = long(pf.cycle_coverage(table), "coverage", "battery_id",
                    ["distinct_cycles", "min_cycle", "max_cycle"])
    report = shape
    for part in (missing, describe, correlation, invalid, coverage):
        report = report.unionByName(part)
    report = sinks.write_and_reload(spark, report, f"{out_dir}/report")
    sinks.write_table(corr, f"{out_dir}/correlations", fmt="csv", partition_by=["target"])
    corr.unpersist()
    return report


def data_quality_report(spark, data_dir):
    return quality_report(spark, cycle_table(spark, data_dir), fresh_path(spark, "quality"))
