import numpy as np
import pytest

from cellspark.plans import profiling_jobs as pj
from cellspark.plans import profiling_sql as q
from oracle import assert_matches, run_sql
from cellspark.plans.cycle_sql import CYCLE_TABLE_SQL

CASES = [
    (pj.table_profile, q.TABLE_PROFILE_SQL, ["column_name"]),
    (pj.missing_profile, q.MISSING_PROFILE_SQL, ["column_name"]),
    (pj.describe_groups, q.DESCRIBE_GROUPS_SQL, ["group_name", "column_name"]),
    (pj.target_correlations, q.TARGET_CORRELATIONS_SQL, ["target", "feature"]),
    (pj.correlation_matrix, q.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (pj.invalid_values, q.INVALID_VALUES_SQL, ["column_name", "check"]),
    (pj.cycle_coverage, q.CYCLE_COVERAGE_SQL, ["battery_id"]),
    (pj.feature_audit, q.FEATURE_AUDIT_SQL, ["feature", "issue"]),
    (pj.collinear_pairs, q.COLLINEAR_PAIRS_SQL, ["feature_a", "feature_b"]),
    (pj.outlier_audit, q.OUTLIER_AUDIT_SQL, ["feature"]),
    (pj.target_audit, q.TARGET_AUDIT_SQL, ["target"]),
    (pj.feature_histogram, q.FEATURE_HISTOGRAM_SQL, ["bin"]),
    (pj.density_curve, q.DENSITY_CURVE_SQL, ["grid_index"]),
    (pj.box_summary, q.BOX_SUMMARY_SQL, ["battery_id", "cycle"]),
    (pj.temperature_by_soh_band, q.TEMPERATURE_BY_SOH_BAND_SQL, ["band"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches(job(spark, odd_dir), sql, odd_dir, keys, rtol=1e-6, atol=1e-8)


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    got = pj.approx_feature_quantiles(spark, odd_dir).toPandas().set_index("column_name")
    table = run_sql(CYCLE_TABLE_SQL, odd_dir)
    for c in got.index:
        vals = np.sort(table[c].dropna().to_numpy(float))
        n = len(vals)
        assert got.loc[c, "n"] == n
        if n == 0:
            assert got.loc[c, ["q25", "q50", "q75"]].isna().all()
            continue
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got.loc[c, col]
            assert np.isclose(vals, v, rtol=1e-9, atol=1e-12).any()
            lo = np.searchsorted(vals, v - 1e-9 * abs(v), side="left")
            hi = np.searchsorted(vals, v + 1e-9 * abs(v), side="right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_quality_report_sections(spark, odd_dir, tmp_path):
    from cellspark.plans.cycle_jobs import cycle_table
    rep = pj.quality_report(spark, cycle_table(spark, odd_dir), str(tmp_path))
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"shape", "missing", "describe", "correlation", "invalid", "coverage"}
    targets = {p.name for p in (tmp_path / "correlations").iterdir() if p.name.startswith("target=")}
    assert targets == {"target=SOH", "target=capacity"}
