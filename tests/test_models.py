from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellspark.operators import regression as rg


@pytest.fixture(scope="module")
def toy(spark):
    # made-up fade curves: SOH falls linearly with cycle, plus a noisy feature
    rows = []
    for b in range(6):
        for c in range(1, 41):
            soh = 1.0 - 0.004 * c - 0.01 * b
            rows.append((b, c, soh, soh * 2.0 + 0.001 * ((c * 7 + b) % 5), float((c * 13 + b) % 11),
                         None if (c + b) % 9 == 0 else float(c)))
    return spark.createDataFrame(rows, "battery_id long, cycle int, SOH double, capacity_retention double, "
                                       "noise double, cycle_copy double")


FEATURES = ["capacity_retention", "noise", "cycle_copy"]


def test_contiguous_folds_are_near_equal_and_ordered(spark, toy):
    f = rg.contiguous_folds(toy.filter("battery_id = 0 and cycle <= 12")).orderBy("cycle").toPandas()
    assert f.fold.tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_boosted_model_beats_mean_and_respects_bounds(spark, toy):
    spec = rg.RegressorSpec("boosted", 15, step_size=0.3, max_depth=3, patience=5)
    train = toy.filter("battery_id < 4")
    test = toy.filter("battery_id >= 4")
    model = rg.fit_regressor(train, FEATURES, "SOH", spec, validation=test, lower=0.0, upper=1.0)
    scored = model.transform(test)
    mean = train.agg(F.avg("SOH")).first()[0]
    base = scored.agg(F.sqrt(F.avg((F.col("SOH") - F.lit(mean)) ** 2))).first()[0]
    assert rg.rmse(scored, "SOH")[1] < base
    lo, hi = scored.agg(F.min("pred"), F.max("pred")).first()
    assert 0.0 <= lo and hi <= 1.0
    assert model.meta["history"] and model.meta["params"]["max_trees"] <= 15


def test_reload_scores_identically(spark, toy, tmp_path):
    model = rg.fit_regressor(toy, FEATURES, "SOH", rg.RegressorSpec("forest", 5, max_depth=4))
    model.save(str(tmp_path / "m"))
    again = rg.FittedRegressor.load(spark.newSession(), str(tmp_path / "m"))
    a = model.transform(toy).orderBy("battery_id", "cycle").select("pred").toPandas()
    b = again.transform(toy).orderBy("battery_id", "cycle").select("pred").toPandas()
    assert a.pred.tolist() == b.pred.tolist()
    assert again.meta == model.meta


def test_importances_sum_to_one_and_groups_average(spark, toy):
    model = rg.fit_regressor(toy, FEATURES, "SOH", rg.RegressorSpec("forest", 5, max_depth=4))
    t = rg.importance_table(spark, model, {"g": ["noise", "cycle_copy"]}).toPandas()
    feats = t[t.kind == "feature"].set_index("name").importance
    assert abs(feats.sum() - 1.0) < 1e-9 and (feats >= 0).all()
    g = t[t.kind == "group"].importance.iloc[0]
    assert abs(g - (feats["noise"] + feats["cycle_copy"]) / 2) < 1e-12


def test_cross_validation_and_learning_curve_shapes(spark, toy):
    spec = rg.RegressorSpec("boosted", 3, max_depth=2)
    cv = rg.cross_validate(spark, toy, FEATURES, "SOH", spec).toPandas().set_index("fold")
    assert sorted(cv.index) == [-1, 0, 1, 2, 3, 4]
    assert abs(cv.loc[-1, "rmse"] - cv.loc[[0, 1, 2, 3, 4], "rmse"].mean()) < 1e-12
    lc = rg.learning_curve(spark, toy, FEATURES, "SOH", spec, fractions=[0.5, 1.0]).toPandas()
    assert len(lc) == 2 and lc.train_size.is_monotonic_increasing


def test_stopped_model_equals_a_run_of_that_many_trees(spark, toy, tmp_path):
    spec = rg.RegressorSpec("boosted", 40, step_size=0.9, max_depth=4, subsample=0.8, patience=2)
    train, test = toy.filter("battery_id < 4"), toy.filter("battery_id >= 4")
    stopped = rg.fit_regressor(train, FEATURES, "SOH", spec, validation=test)
    count = stopped.meta["params"]["max_trees"]
    assert stopped.model.stages[-1].getNumTrees == count < 40
    best = min(stopped.meta["history"])
    assert stopped.meta["history"].index(best) == count - 1
    assert rg.rmse(stopped.transform(test), "SOH")[1] == pytest.approx(best, abs=1e-4)
    stopped.save(str(tmp_path / "m"))
    again = rg.FittedRegressor.load(spark, str(tmp_path / "m"))
    short = rg.fit_regressor(train.repartition(5), FEATURES, "SOH", replace(spec, max_trees=count, patience=1000), validation=test)
    scores = [m.transform(toy).orderBy("battery_id", "cycle").toPandas().pred.tolist() for m in (stopped, again, short)]
    assert scores[0] == scores[1] == scores[2]
