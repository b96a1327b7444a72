"""Feature-engineering jobs over the cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellspark.operators import datasets, features
from cellspark.plans.cycle_jobs import cycle_table
from cellspark.session import fresh_path
from cellspark.sources import sinks


def savgol_smooth(spark, data_dir):
    return features.savgol_smooth(cycle_table(spark, data_dir))


def trend_features(spark, data_dir):
    return features.trend_features(cycle_table(spark, data_dir))


def rolling_window_features(spark, data_dir):
    return features.rolling_window_features(cycle_table(spark, data_dir))


def interaction_features(spark, data_dir):
    return features.interaction_features(cycle_table(spark, data_dir))


def ratio_features(spark, data_dir):
    return features.ratio_features(cycle_table(spark, data_dir))


def complexity_features(spark, data_dir):
    return features.complexity_features(cycle_table(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle table with the 90 engineered columns added."""
    return features.engineer_features(cycle_table(spark, data_dir))[0]


def prediction_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long-form model-ready rows; the training-row scaler is written beside it."""
    out_dir = out_dir or fresh_path(spark, "prediction_dataset")
    data, params = datasets.prediction_dataset(spark, cycle_table(spark, data_dir))
    sinks.write_table(params, f"{out_dir}/scaler")
    return data
