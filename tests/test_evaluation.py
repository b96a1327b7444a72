import pytest

from cellspark.operators.evaluation import regression_metrics, residual_stats


def test_percentage_errors_keep_the_sign_of_the_truth(spark):
    pred = spark.createDataFrame([("test", 2.0, 1.0), ("test", -4.0, -3.0), ("test", 0.0, 1.0)],
                                 "split string, y double, p double")
    stats = residual_stats(pred).first()
    assert (stats.mean_pct_error, stats.max_pct_error) == (12.5, 50.0)
    metrics = regression_metrics(pred).first()
    assert metrics.mape == 37.5
    assert metrics.r2 == pytest.approx(1 - 3 / (56 / 3))
