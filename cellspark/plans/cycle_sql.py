"""Reference SQL (DuckDB dialect) for the sample and cycle-table jobs.

Each constant states what a job in :mod:`cellspark.plans.cycle_jobs` returns,
over views named ``measurements``, ``readings`` and ``cycle_labels``. The
tests run both and compare. Divisions use ``NULLIF`` so a zero divisor gives
NULL, as the Spark jobs do.
"""

# Sample set: NaN read as NULL, unplaceable rows left out, repeats once.
SAMPLES_CTE = """
samples AS (
  SELECT DISTINCT battery_id, seq, event_time, received_at, cycle,
    CASE WHEN isnan(time) THEN NULL ELSE time END AS time,
    CASE WHEN isnan(terminal_voltage) THEN NULL ELSE terminal_voltage END AS terminal_voltage,
    CASE WHEN isnan(terminal_current) THEN NULL ELSE terminal_current END AS terminal_current,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(charge_current) THEN NULL ELSE charge_current END AS charge_current,
    CASE WHEN isnan(charge_voltage) THEN NULL ELSE charge_voltage END AS charge_voltage,
    CASE WHEN isnan(capacity) THEN NULL ELSE capacity END AS capacity,
    CASE WHEN isnan(SOH) THEN NULL ELSE SOH END AS SOH
  FROM measurements
  WHERE cycle IS NOT NULL AND time IS NOT NULL AND NOT isnan(time)
)"""

# Per-sample window columns within a cycle, in (time, seq) order.
STAGED_CTE = SAMPLES_CTE + """,
staged0 AS (
  SELECT *,
    terminal_voltage * terminal_current AS power,
    abs(terminal_voltage / NULLIF(terminal_current + 1e-10, 0)) AS internal_resistance,
    row_number() OVER ws AS position,
    lag(time) OVER ws AS t_prev, lead(time) OVER ws AS t_next,
    lag(terminal_voltage) OVER ws AS v_prev, lead(terminal_voltage) OVER ws AS v_next,
    lag(terminal_current) OVER ws AS i_prev, lead(terminal_current) OVER ws AS i_next,
    lag(temperature) OVER ws AS temp_prev,
    lag(terminal_voltage * terminal_current) OVER ws AS p_prev,
    quantile_cont(terminal_voltage, 0.9) OVER (PARTITION BY battery_id, cycle) AS v_q90,
    avg(terminal_voltage) OVER (PARTITION BY battery_id, cycle) AS v_avg
  FROM samples
  WINDOW ws AS (PARTITION BY battery_id, cycle ORDER BY time, seq)
),
staged AS (
  SELECT *,
    CASE WHEN t_prev IS NULL AND t_next IS NULL THEN NULL
         WHEN t_prev IS NULL THEN (v_next - terminal_voltage) / NULLIF(t_next - time, 0)
         WHEN t_next IS NULL THEN (terminal_voltage - v_prev) / NULLIF(time - t_prev, 0)
         WHEN time - t_prev <> 0 AND t_next - time <> 0 THEN
           ((time - t_prev) * (time - t_prev) * v_next
            + ((t_next - time) * (t_next - time) - (time - t_prev) * (time - t_prev)) * terminal_voltage
            - (t_next - time) * (t_next - time) * v_prev)
           / ((time - t_prev) * (t_next - time) * ((time - t_prev) + (t_next - time)))
    END AS dV_dt,
    CASE WHEN t_prev IS NULL AND t_next IS NULL THEN NULL
         WHEN t_prev IS NULL THEN (i_next - terminal_current) / NULLIF(t_next - time, 0)
         WHEN t_next IS NULL THEN (terminal_current - i_prev) / NULLIF(time - t_prev, 0)
         WHEN time - t_prev <> 0 AND t_next - time <> 0 THEN
           ((time - t_prev) * (time - t_prev) * i_next
            + ((t_next - time) * (t_next - time) - (time - t_prev) * (time - t_prev)) * terminal_current
            - (t_next - time) * (t_next - time) * i_prev)
           / ((time - t_prev) * (t_next - time) * ((time - t_prev) + (t_next - time)))
    END AS dI_dt,
    CASE WHEN position = 1 THEN 0.0 ELSE (time - t_prev) * (terminal_current + i_prev) / 2.0 END AS trap_i,
    CASE WHEN position = 1 THEN 0.0 ELSE (time - t_prev) * (temperature + temp_prev) / 2.0 END AS trap_t,
    CASE WHEN position = 1 THEN 0.0 ELSE (time - t_prev) * (power + p_prev) / 2.0 END AS trap_p
  FROM staged0
)"""

# One row per (battery_id, cycle): sample-level aggregates.
AGG_CTE = STAGED_CTE + """,
agg AS (
  SELECT battery_id, cycle,
    avg(terminal_voltage) AS voltage_mean,
    stddev_samp(terminal_voltage) AS voltage_std,
    max(terminal_voltage) AS voltage_max,
    min(terminal_voltage) AS voltage_min,
    max(terminal_voltage) - min(terminal_voltage) AS voltage_range,
    CASE WHEN count(*) FILTER (WHERE terminal_voltage IS NULL) = 0
              AND max(terminal_voltage) > min(terminal_voltage)
         THEN CASE WHEN count(*) = 2 THEN 0.0
                   ELSE avg(power(terminal_voltage - v_avg, 3)) / power(avg(power(terminal_voltage - v_avg, 2)), 1.5)
              END END
      AS voltage_skew,
    CASE WHEN count(*) FILTER (WHERE terminal_voltage IS NULL) = 0
              AND max(terminal_voltage) > min(terminal_voltage)
         THEN avg(power(terminal_voltage - v_avg, 4)) / power(avg(power(terminal_voltage - v_avg, 2)), 2) - 3 END
      AS voltage_kurtosis,
    max(terminal_voltage) / NULLIF(min(terminal_voltage) + 1e-10, 0) AS voltage_efficiency,
    stddev_samp(terminal_voltage) / NULLIF(avg(terminal_voltage) + 1e-10, 0) AS voltage_stability,
    count(*) FILTER (WHERE terminal_voltage > v_q90) AS charge_plateau,
    avg(terminal_current) AS current_mean,
    stddev_samp(terminal_current) AS current_std,
    max(time) - min(time) AS charge_time,
    avg(internal_resistance) AS avg_internal_resistance,
    max(internal_resistance) AS max_internal_resistance,
    CASE WHEN count(*) FILTER (WHERE terminal_current IS NULL) = 0 THEN sum(trap_i) END AS current_integral,
    CASE WHEN count(*) FILTER (WHERE temperature IS NULL) = 0 THEN sum(trap_t) END AS temp_integral,
    CASE WHEN count(*) FILTER (WHERE power IS NULL) = 0 THEN sum(trap_p) END AS energy_delivered,
    avg(temperature) AS temp_mean,
    max(temperature) AS temp_max,
    stddev_samp(temperature) AS temp_std,
    max(temperature) - min(temperature) AS temp_rise,
    (max(temperature) - avg(temperature)) / NULLIF(stddev_samp(temperature) + 1e-10, 0) AS temp_stress,
    avg(power) AS avg_power,
    max(power) AS max_power,
    avg(power) / NULLIF(max(power) + 1e-10, 0) AS power_efficiency,
    max(dV_dt) AS max_dV_dt,
    avg(dV_dt) AS mean_dV_dt,
    max(dI_dt) AS max_dI_dt,
    avg(dI_dt) AS mean_dI_dt,
    stddev_samp(dV_dt) / NULLIF(avg(dV_dt) + 1e-10, 0) AS voltage_rate_stability,
    max(CASE WHEN position = 1 THEN capacity END) AS capacity,
    max(CASE WHEN position = 1 THEN SOH END) AS SOH,
    abs(sum(charge_current) / NULLIF(sum(terminal_current) + 1e-10, 0)) AS coulombic_efficiency,
    avg(capacity) AS capacity_mean,
    stddev_samp(capacity) AS capacity_std,
    avg(SOH) AS SOH_mean,
    stddev_samp(SOH) AS SOH_std,
    avg(terminal_voltage) AS terminal_voltage_mean,
    stddev_samp(terminal_voltage) AS terminal_voltage_std,
    min(terminal_voltage) AS terminal_voltage_min,
    max(terminal_voltage) AS terminal_voltage_max,
    avg(terminal_current) AS terminal_current_mean,
    stddev_samp(terminal_current) AS terminal_current_std,
    min(terminal_current) AS terminal_current_min,
    max(terminal_current) AS terminal_current_max,
    avg(temperature) AS temperature_mean,
    max(temperature) AS temperature_max,
    stddev_samp(temperature) AS temperature_std
  FROM staged
  GROUP BY battery_id, cycle
)"""

# The full cycle table: aggregates plus cycle-order series.
CYCLE_TABLE_CTE = AGG_CTE + """,
cyc AS (
  SELECT *,
    capacity / NULLIF(max(CASE WHEN cycle = 1 THEN capacity END) OVER (PARTITION BY battery_id), 0)
      AS capacity_retention,
    (capacity_mean - lag(capacity_mean) OVER wc) / NULLIF(lag(capacity_mean) OVER wc, 0) AS capacity_degradation,
    (SOH_mean - lag(SOH_mean) OVER wc) / NULLIF(lag(SOH_mean) OVER wc, 0) AS SOH_degradation,
    CASE WHEN count(capacity_mean) OVER (wc ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN avg(capacity_mean) OVER (wc ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS capacity_ma,
    CASE WHEN count(SOH_mean) OVER (wc ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN avg(SOH_mean) OVER (wc ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS SOH_ma,
    (capacity_mean - lag(capacity_mean) OVER wc) / NULLIF(lag(capacity_mean) OVER wc, 0)
      - (lag(capacity_mean) OVER wc - lag(capacity_mean, 2) OVER wc) / NULLIF(lag(capacity_mean, 2) OVER wc, 0)
      AS capacity_degradation_rate,
    (SOH_mean - lag(SOH_mean) OVER wc) / NULLIF(lag(SOH_mean) OVER wc, 0)
      - (lag(SOH_mean) OVER wc - lag(SOH_mean, 2) OVER wc) / NULLIF(lag(SOH_mean, 2) OVER wc, 0)
      AS SOH_degradation_rate,
    terminal_voltage_std / NULLIF(terminal_voltage_mean, 0) AS voltage_stability_index,
    (temperature_max - temperature_mean) / NULLIF(temperature_std, 0) AS temperature_stress
  FROM agg
  WINDOW wc AS (PARTITION BY battery_id ORDER BY cycle)
),
cycle_table AS (
  SELECT battery_id, cycle,
    voltage_mean, voltage_std, voltage_max, voltage_min, voltage_range, voltage_skew, voltage_kurtosis,
    voltage_efficiency, voltage_stability, charge_plateau,
    current_mean, current_std, charge_time, avg_internal_resistance, max_internal_resistance,
    current_integral, temp_integral, energy_delivered,
    temp_mean, temp_max, temp_std, temp_rise, temp_stress,
    avg_power, max_power, power_efficiency,
    max_dV_dt, mean_dV_dt, max_dI_dt, mean_dI_dt, voltage_rate_stability,
    capacity, SOH, capacity_retention, coulombic_efficiency,
    capacity_mean, capacity_std, SOH_mean, SOH_std,
    terminal_voltage_mean, terminal_voltage_std, terminal_voltage_min, terminal_voltage_max,
    terminal_current_mean, terminal_current_std, terminal_current_min, terminal_current_max,
    temperature_mean, temperature_max, temperature_std,
    capacity_degradation, SOH_degradation, capacity_ma, SOH_ma,
    capacity_degradation_rate, SOH_degradation_rate, voltage_stability_index, temperature_stress
  FROM cyc
)"""

INGESTED_SAMPLES_SQL = "WITH " + SAMPLES_CTE + """
SELECT battery_id, seq, event_time, received_at, cycle, time, terminal_voltage, terminal_current,
       temperature, charge_current, charge_voltage, capacity, SOH
FROM samples"""

SAMPLE_ELECTRICALS_SQL = "WITH " + SAMPLES_CTE + """
SELECT battery_id, seq, cycle, time,
       terminal_voltage * terminal_current AS power,
       abs(terminal_voltage / NULLIF(terminal_current + 1e-10, 0)) AS internal_resistance
FROM samples"""

TIME_DERIVATIVE_SQL = "WITH " + STAGED_CTE + """
SELECT battery_id, seq, cycle, time, dV_dt, dI_dt FROM staged"""

CYCLE_VOLTAGE_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, voltage_mean, voltage_std, voltage_max, voltage_min, voltage_range, voltage_skew,
       voltage_kurtosis, voltage_efficiency, voltage_stability, charge_plateau
FROM agg"""

CYCLE_CURRENT_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, current_mean, current_std, charge_time, avg_internal_resistance,
       max_internal_resistance
FROM agg"""

CYCLE_THERMAL_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, temp_mean, temp_max, temp_std, temp_rise, temp_stress FROM agg"""

CYCLE_POWER_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, avg_power, max_power, power_efficiency FROM agg"""

CYCLE_INTEGRALS_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, current_integral, temp_integral, energy_delivered FROM agg"""

CYCLE_DIFFERENTIALS_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, max_dV_dt, mean_dV_dt, max_dI_dt, mean_dI_dt, voltage_rate_stability FROM agg"""

CYCLE_HEALTH_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle, capacity, SOH, capacity_retention, coulombic_efficiency FROM cycle_table"""

CYCLE_FEATURES_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle,
  voltage_mean, voltage_std, voltage_max, voltage_min, voltage_range, voltage_skew, voltage_kurtosis,
  voltage_efficiency, voltage_stability, charge_plateau,
  current_mean, current_std, charge_time, avg_internal_resistance, max_internal_resistance,
  current_integral, temp_integral, energy_delivered,
  temp_mean, temp_max, temp_std, temp_rise, temp_stress,
  avg_power, max_power, power_efficiency,
  max_dV_dt, mean_dV_dt, max_dI_dt, mean_dI_dt, voltage_rate_stability,
  capacity, SOH, capacity_retention, coulombic_efficiency
FROM cycle_table"""

CYCLE_SUMMARY_SQL = "WITH " + AGG_CTE + """
SELECT battery_id, cycle, capacity_mean, capacity_std, SOH_mean, SOH_std,
  terminal_voltage_mean, terminal_voltage_std, terminal_voltage_min, terminal_voltage_max,
  terminal_current_mean, terminal_current_std, terminal_current_min, terminal_current_max,
  temperature_mean, temperature_max, temperature_std
FROM agg"""

CYCLE_DEGRADATION_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle, capacity_mean, capacity_std, SOH_mean, SOH_std,
  terminal_voltage_mean, terminal_voltage_std, terminal_voltage_min, terminal_voltage_max,
  terminal_current_mean, terminal_current_std, terminal_current_min, terminal_current_max,
  temperature_mean, temperature_max, temperature_std,
  capacity_degradation, SOH_degradation, capacity_ma, SOH_ma,
  capacity_degradation_rate, SOH_degradation_rate, voltage_stability_index, temperature_stress
FROM cycle_table"""

CYCLE_TABLE_SQL = "WITH " + CYCLE_TABLE_CTE + "\nSELECT * FROM cycle_table"

CYCLE_DETAIL_SQL = "WITH " + SAMPLES_CTE + """
SELECT battery_id, cycle, seq,
  CAST(row_number() OVER (PARTITION BY battery_id, cycle ORDER BY time, seq) AS INTEGER) AS position,
  time, terminal_voltage, terminal_current, temperature
FROM samples WHERE cycle IN (1)"""

CHARGE_THROUGHPUT_SQL = "WITH " + SAMPLES_CTE + """
SELECT battery_id, cycle, seq, time, terminal_voltage,
  CASE WHEN charge_current IS NOT NULL THEN
    sum(charge_current) OVER (PARTITION BY battery_id, cycle ORDER BY time, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
    AS cumulative_charge_current
FROM samples"""

TEMPERATURE_CHANGE_SQL = "WITH " + SAMPLES_CTE + """,
per_cycle AS (SELECT battery_id, cycle, avg(temperature) AS temperature_mean FROM samples GROUP BY 1, 2)
SELECT battery_id, cycle, temperature_mean,
  temperature_mean - lag(temperature_mean) OVER (PARTITION BY battery_id ORDER BY cycle) AS temperature_change
FROM per_cycle"""

CYCLE_ENVELOPES_SQL = "WITH " + SAMPLES_CTE + """
SELECT battery_id, cycle,
  avg(capacity) AS capacity_mean,
  avg(SOH) * 100.0 AS soh_pct_mean,
  min(temperature) AS temp_min, avg(temperature) AS temp_mean, max(temperature) AS temp_max,
  avg(terminal_voltage) AS voltage_mean,
  avg(terminal_voltage) + stddev_samp(terminal_voltage) AS voltage_upper,
  avg(terminal_voltage) - stddev_samp(terminal_voltage) AS voltage_lower,
  avg(terminal_current) AS current_mean
FROM samples GROUP BY battery_id, cycle"""


def _corr(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2"
            f" AND stddev_pop({x}) FILTER (WHERE {both}) > 0"
            f" AND stddev_pop({y}) FILTER (WHERE {both}) > 0"
            f" THEN covar_pop({x}, {y}) FILTER (WHERE {both})"
            f" / (stddev_pop({x}) FILTER (WHERE {both}) * stddev_pop({y}) FILTER (WHERE {both})) END")


OVERVIEW_KPIS_SQL = "WITH " + SAMPLES_CTE + f"""
SELECT battery_id,
  count(DISTINCT cycle) AS cycle_count,
  avg(SOH) AS soh_mean, avg(capacity) AS capacity_mean, avg(temperature) AS temperature_mean,
  {_corr('capacity', 'SOH')} AS corr_capacity_soh,
  {_corr('temperature', 'SOH')} AS corr_temperature_soh,
  {_corr('terminal_voltage', 'SOH')} AS corr_voltage_soh,
  {_corr('terminal_current', 'SOH')} AS corr_current_soh
FROM samples GROUP BY battery_id"""
