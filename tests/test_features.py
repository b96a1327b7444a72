import numpy as np
import pytest
from cellspark.plans import cycle_jobs as cj
from cellspark.plans import feature_jobs as fj
from cellspark.plans import feature_sql as q
from oracle import assert_matches

KEYS = ["battery_id", "cycle"]
CASES = [
    (fj.savgol_smooth, q.SAVGOL_SMOOTH_SQL, KEYS),
    (fj.trend_features, q.TREND_FEATURES_SQL, KEYS),
    (fj.rolling_window_features, q.ROLLING_WINDOW_FEATURES_SQL, KEYS),
    (fj.interaction_features, q.INTERACTION_FEATURES_SQL, KEYS),
    (fj.ratio_features, q.RATIO_FEATURES_SQL, KEYS),
    (fj.complexity_features, q.COMPLEXITY_FEATURES_SQL, KEYS),
    (cj.training_sequences, q.TRAINING_SEQUENCES_SQL, ["battery_id", "target_cycle"]),
    (fj.prediction_dataset, q.PREDICTION_DATASET_SQL, ["battery_id", "cycle", "feature"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches(job(spark, odd_dir), sql, odd_dir, keys, rtol=1e-6, atol=1e-8)


def _series(spark, values):
    rows = [(1, i + 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "battery_id long, cycle int, capacity double")
