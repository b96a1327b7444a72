"""Evaluation of predictions and anomaly labels, with the rows and reports written for later use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellspark.operators import evaluation
from cellspark.session import fresh_path
from cellspark.sources import sinks


def residual_stats(spark: SparkSession, predictions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Error statistics per split; every row's residual is written with its keys to ``residuals``.

    ``predictions`` has battery_id, cycle, split, the truth ``y`` and the prediction ``p``.
    """
    rows = evaluation.residuals(predictions.select("battery_id", "cycle", "split", "y", "p"))
    written = sinks.write_and_reload(spark, rows, f"{out_dir or fresh_path(spark, 'residuals')}/residuals")
    return evaluation.residual_stats(written.select("battery_id", "cycle", "split", "y", "p"))


def regression_report(spark: SparkSession, predictions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The regression evaluation in long form, written to ``report``."""
    return sinks.write_and_reload(spark, evaluation.regression_report(predictions),
                                  f"{out_dir or fresh_path(spark, 'regression_report')}/report")


def anomaly_report(spark: SparkSession, labelled: DataFrame, verdicts: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The anomaly evaluation in long form, written to ``report``."""
    return sinks.write_and_reload(spark, evaluation.anomaly_report(labelled, verdicts),
                                  f"{out_dir or fresh_path(spark, 'anomaly_report')}/report")
