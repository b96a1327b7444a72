import re

import pytest

from cellspark.operators import cleaning
from cellspark.plans import cleaning_jobs as cl
from cellspark.plans import cleaning_sql as q
from oracle import assert_matches, run_sql

KEYS = ["battery_id", "cycle"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fill_cycle_gaps(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches(cl.fill_cycle_gaps(spark, d), q.FILL_CYCLE_GAPS_SQL, d, KEYS, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_remove_outlier_cycles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches(cl.remove_outlier_cycles(spark, d), q.REMOVE_OUTLIER_CYCLES_SQL, d, KEYS, rtol=1e-7, atol=1e-9)


def test_scale_and_validate(spark, odd_dir):
    assert_matches(cl.scale_cycle_features(spark, odd_dir), q.SCALE_CYCLE_FEATURES_SQL, odd_dir, KEYS,
                   rtol=1e-6, atol=1e-8)
    assert_matches(cl.validate_cycle_table(spark, odd_dir), q.VALIDATE_CYCLE_TABLE_SQL, odd_dir,
                   ["check", "column_name"], rtol=0, atol=0)


def test_fill_edges_follow_row_position(spark):
    rows = [(1, c, v) for c, v in zip([1, 2, 3, 9, 10, 11], [None, 1.0, None, None, 7.0, None])]
    df = spark.createDataFrame(rows, "battery_id long, cycle int, voltage_mean double")
    got = [r.voltage_mean for r in cleaning.fill_cycle_gaps(df).orderBy("cycle").collect()]
    assert got == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_stored_scaler_reapplies_unchanged(spark, odd_dir):
    table = cl.remove_outlier_cycles(spark, odd_dir)
    scaled, params = cleaning.scale_cycle_features(spark, table)
    again = cleaning.apply_scaler(table, params)
    a = scaled.orderBy(*KEYS).toPandas()
    b = again.orderBy(*KEYS).toPandas()
    assert a.equals(b)


def test_preprocess_audit_counts_removed_rows(spark, odd_dir, tmp_path):
    from cellspark.plans.cycle_jobs import cycle_table
    table = cycle_table(spark, odd_dir)
    cleaned, audit = cl.preprocess(spark, table, str(tmp_path))
    removed = sum(r.value for r in audit.filter("stage = 'outliers'").collect())
    assert table.count() - cleaned.count() == removed
    keys_in = {tuple(r) for r in table.select(*KEYS).collect()}
    assert {tuple(r) for r in cleaned.select(*KEYS).collect()} <= keys_in


def test_strict_validation_raises_on_grouped_nulls(spark):
    df = spark.createDataFrame([(1, 1, None, 0.9, 1.8)], "battery_id long, cycle int, voltage_mean double, "
                                                          "SOH double, capacity double")
    with pytest.raises(cleaning.ValidationError):
        cleaning.validate_cycle_table(spark, df, strict=True)
    assert cleaning.validate_cycle_table(spark, df).count() == 1


def test_only_columns_with_gaps_are_looked_through_and_once_each(spark, capsys):
    rows = [(1, c, 3.0 + c, None if c == 2 else float(c), None if c == 1 else 0.1 * c) for c in range(1, 5)]
    table = spark.createDataFrame(rows, "battery_id long, cycle int, voltage_mean double, voltage_std double, SOH_ma double")
    filled = cleaning.fill_cycle_gaps(table)
    filled.explain()
    found = re.findall(r"last\((\w+)#\d+, true\) windowspecdefinition", capsys.readouterr().out)
    assert found.count("voltage_std") == found.count("SOH_ma") == 2 and "voltage_mean" not in found
    assert [tuple(r) for r in filled.orderBy("cycle").collect()] == [
        (1, 1, 4.0, 1.0, 0.2), (1, 2, 5.0, 2.0, 0.2), (1, 3, 6.0, 3.0, pytest.approx(0.3)), (1, 4, 7.0, 4.0, 0.4)]
