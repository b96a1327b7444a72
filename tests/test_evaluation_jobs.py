from cellspark.plans import evaluation_jobs


def test_residuals_are_written_with_their_keys(spark, tmp_path):
    # made-up truths and predictions; a row without a truth has no residual
    rows = [(1, 1, "train", 1.0, 0.9), (1, 2, "train", 0.8, 0.9), (1, 3, "test", 0.5, 0.25), (2, 1, "test", None, 0.7)]
    predictions = spark.createDataFrame(rows, "battery_id long, cycle int, split string, y double, p double")
    stats = {r.split: r for r in evaluation_jobs.residual_stats(spark, predictions, str(tmp_path)).collect()}
    assert abs(stats["train"].mean_error) < 1e-12 and stats["test"].median_abs_error == 0.25
    written = {(r.battery_id, r.cycle): round(r.e, 9) for r in spark.read.parquet(str(tmp_path / "residuals")).collect()}
    assert written == {(1, 1): 0.1, (1, 2): -0.1, (1, 3): 0.25}
