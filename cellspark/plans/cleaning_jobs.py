"""Cleaning jobs: the cycle table to a gap-free, fenced, scaled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import cleaning
from cellspark.plans.cycle_jobs import cycle_table
from cellspark.session import fresh_path
from cellspark.sources import sinks


def filled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_cycle_gaps(cycle_table(spark, data_dir)).checkpoint(eager=True)


def fill_cycle_gaps(spark, data_dir):
    return cleaning.fill_cycle_gaps(cycle_table(spark, data_dir))


def _survivors(spark, data_dir, out_dir=None):
    out_dir = out_dir or fresh_path(spark, "cleaning")
    survivors, report = cleaning.outlier_rounds(filled_table(spark, data_dir))
    sinks.write_table(spark.createDataFrame(report, "group string, removed long, remaining long"),
                      f"{out_dir}/outlier_rounds")
    return survivors.checkpoint(eager=True), report


def remove_outlier_cycles(spark, data_dir):
    """Survivors of the five fence rounds; the per-round removed counts are
    written beside the cleaning outputs."""
    return _survivors(spark, data_dir)[0]


def scale_cycle_features(spark, data_dir, out_dir=None):
    """Scaled survivors; the fitted parameter table is written for reuse."""
    out_dir = out_dir or fresh_path(spark, "cleaning")
    survivors, _ = _survivors(spark, data_dir, out_dir)
    scaled, params = cleaning.scale_cycle_features(spark, survivors)
    sinks.write_table(params, f"{out_dir}/scaler")
    return scaled


def validate_cycle_table(spark, data_dir):
    return cleaning.validate_cycle_table(spark, scale_cycle_features(spark, data_dir))


def preprocess(spark: SparkSession, table: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fill gaps, fence outliers, scale and validate a cycle table.

    Writes the cleaned table, the scaler parameters and an audit with shapes,
    missing counts before and after, rows removed per round and the scaled
    columns. Returns ``(cleaned, audit)``.
    """
    audit = []
    n_in = table.count()
    audit.append(("input", "shape", "rows", float(n_in)))
    audit.append(("input", "shape", "columns", float(len(table.columns))))
    missing_in = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first().asDict()
    audit += [("input", "missing", c, float(v)) for c, v in missing_in.items() if v]
    filled = cleaning.fill_cycle_gaps(table).checkpoint(eager=True)
    missing_mid = filled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in filled.columns]).first().asDict()
    audit += [("filled", "missing", c, float(v)) for c, v in missing_mid.items() if v]
    survivors, report = cleaning.outlier_rounds(filled)
    survivors = survivors.checkpoint(eager=True)
    audit += [("outliers", r["group"], "removed", float(r["removed"])) for r in report]
    scaled, params = cleaning.scale_cycle_features(spark, survivors)
    audit += [("scaled", r["method"], r["column_name"], 1.0) for r in params.collect()]
    cleaned = sinks.write_and_reload(spark, scaled, f"{out_dir}/cleaned")
    sinks.write_table(params, f"{out_dir}/scaler")
    violations = cleaning.validate_cycle_table(spark, cleaned)
    audit += [("validation", r["check"], r["column_name"], float(r["violations"])) for r in violations.collect()]
    audit.append(("output", "shape", "rows", float(cleaned.count())))
    audit.append(("output", "shape", "columns", float(len(cleaned.columns))))
    audit_df = spark.createDataFrame(audit, "stage string, section string, item string, value double")
    sinks.write_table(audit_df, f"{out_dir}/audit")
    return cleaned, audit_df


def cleaned_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_path(spark, "preprocess")
    return preprocess(spark, cycle_table(spark, data_dir), out_dir)[0]


def preprocess_stored(spark: SparkSession, path: str, types, out_dir: str | None = None) -> DataFrame:
    """Clean a cycle table that is stored as CSV files."""
    return preprocess(spark, sinks.read_cycle_table(spark, path, types), out_dir or fresh_path(spark, "preprocess"))[0]


def preprocess_cycles(spark, data_dir):
    return cleaned_table(spark, data_dir)
