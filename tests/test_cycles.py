import re

import pytest

from cellspark.operators import cycles
from cellspark.plans import cycle_jobs as cj
from cellspark.plans import cycle_sql as q
from cellspark.sources import telemetry as tel
from oracle import assert_matches

CASES = [
    (cj.sample_electricals, q.SAMPLE_ELECTRICALS_SQL, ["seq"]),
    (cj.time_derivative, q.TIME_DERIVATIVE_SQL, ["seq"]),
    (cj.cycle_voltage, q.CYCLE_VOLTAGE_SQL, ["battery_id", "cycle"]),
    (cj.cycle_current, q.CYCLE_CURRENT_SQL, ["battery_id", "cycle"]),
    (cj.cycle_thermal, q.CYCLE_THERMAL_SQL, ["battery_id", "cycle"]),
    (cj.cycle_power, q.CYCLE_POWER_SQL, ["battery_id", "cycle"]),
    (cj.cycle_integrals, q.CYCLE_INTEGRALS_SQL, ["battery_id", "cycle"]),
    (cj.cycle_differentials, q.CYCLE_DIFFERENTIALS_SQL, ["battery_id", "cycle"]),
    (cj.cycle_health, q.CYCLE_HEALTH_SQL, ["battery_id", "cycle"]),
    (cj.cycle_summary, q.CYCLE_SUMMARY_SQL, ["battery_id", "cycle"]),
    (cj.cycle_degradation, q.CYCLE_DEGRADATION_SQL, ["battery_id", "cycle"]),
    (cj.cycle_detail, q.CYCLE_DETAIL_SQL, ["seq"]),
    (cj.charge_throughput, q.CHARGE_THROUGHPUT_SQL, ["seq"]),
    (cj.temperature_change, q.TEMPERATURE_CHANGE_SQL, ["battery_id", "cycle"]),
    (cj.cycle_envelopes, q.CYCLE_ENVELOPES_SQL, ["battery_id", "cycle"]),
    (cj.overview_kpis, q.OVERVIEW_KPIS_SQL, ["battery_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, keys):
    assert_matches(job(spark, odd_dir), sql, odd_dir, keys, rtol=1e-7, atol=1e-9)


def test_cycle_table_written_and_read_back(spark, small_dir, tmp_path):
    table = cj.build_cycle_table(spark, small_dir, str(tmp_path / "ct"))
    assert len(table.columns) == 60
    assert_matches(table, q.CYCLE_TABLE_SQL, small_dir, ["battery_id", "cycle"], rtol=1e-7, atol=1e-9)
    rows = table.count()
    again = cj.build_cycle_table(spark, small_dir, str(tmp_path / "ct"))
    assert again.count() == rows


def test_ingest_quarantines_and_deduplicates(spark, odd_dir, tmp_path):
    out = cj.ingest_measurements(spark, odd_dir, str(tmp_path / "ingest"))
    assert_matches(out, q.INGESTED_SAMPLES_SQL, odd_dir, ["seq"], rtol=0, atol=0)
    quarantine = spark.read.parquet(str(tmp_path / "ingest" / "quarantine"))
    raw = cj.raw_measurements(spark, odd_dir).distinct().count()
    assert out.count() + quarantine.count() == raw
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"no_cycle", "no_time"}


def test_cycle_windows_split_into_small_blocks_match(spark, odd_dir, monkeypatch):
    from cellspark.operators import cycles
    monkeypatch.setattr(cycles, "CYCLE_BLOCK", 3)
    assert_matches(cj.cycle_degradation(spark, odd_dir), q.CYCLE_DEGRADATION_SQL, odd_dir,
                   ["battery_id", "cycle"], rtol=1e-7, atol=1e-9)
    assert_matches(cj.cycle_health(spark, odd_dir), q.CYCLE_HEALTH_SQL, odd_dir,
                   ["battery_id", "cycle"], rtol=1e-7, atol=1e-9)


def test_tasks_keep_their_share_of_samples_as_the_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tel, "TASK_BYTES", 4000)
    tasks = []
    for rows in (1_000, 20_000):
        folder = tmp_path / str(rows)
        spark.range(rows).selectExpr("id % 50 AS battery_id", "id AS seq", "CAST(id % 700 AS int) AS cycle", "CAST(id AS double) AS time",
                                     "rand(1) AS charge_current").write.parquet(str(folder / "measurements.parquet"))
        tasks.append(cj.charge_throughput(spark, str(folder)).rdd.getNumPartitions())
        assert cj.charge_throughput(spark, str(folder)).count() == rows
    assert tasks[1] > 2 * tasks[0]


def test_neighbouring_samples_are_looked_up_once(spark, capsys):
    measures = ["time", "terminal_voltage", "terminal_current", "temperature", "charge_current", "capacity", "SOH"]
    samples = spark.createDataFrame([(1, 1, i, *[float(i + j) for j in range(7)]) for i in range(3)],
                                    "battery_id long, cycle int, seq long, " + ", ".join(f"{m} double" for m in measures))
    cycles.cycle_aggregates(samples).explain()
    found = re.findall(r"(?:lag|lead)\([^()]*\) windowspecdefinition", capsys.readouterr().out)
    assert found and len(found) == len(set(found))
