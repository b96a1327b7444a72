"""Reference SQL (DuckDB) for the live-reading jobs."""

READINGS_CTE = """
rd AS (
  SELECT DISTINCT reading_id, battery_id, event_time, received_at,
    CASE WHEN isnan(terminal_voltage) THEN NULL ELSE terminal_voltage END AS terminal_voltage,
    CASE WHEN isnan(terminal_current) THEN NULL ELSE terminal_current END AS terminal_current,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(charge_current) THEN NULL ELSE charge_current END AS charge_current,
    CASE WHEN isnan(charge_voltage) THEN NULL ELSE charge_voltage END AS charge_voltage,
    CASE WHEN isnan(capacity) THEN NULL ELSE capacity END AS capacity,
    cycle
  FROM readings
)"""


def _div0(n: str, d: str) -> str:
    return f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL WHEN ({d}) = 0 THEN 0.0 ELSE ({n}) / ({d}) END)"


INSTANT_CTE = READINGS_CTE + f""",
inst AS (
  SELECT *,
    terminal_voltage * terminal_current AS power,
    charge_voltage * charge_current AS charge_power,
    {_div0('terminal_voltage', 'charge_voltage')} AS voltage_efficiency,
    {_div0('terminal_current', 'charge_current')} AS current_efficiency,
    {_div0('charge_voltage - terminal_voltage', 'terminal_current')} AS internal_resistance,
    terminal_voltage * terminal_current * 1.0 AS energy,
    charge_voltage * charge_current * 1.0 AS charge_energy,
    {_div0('terminal_voltage * terminal_current * 1.0', 'charge_voltage * charge_current * 1.0')}
      AS energy_efficiency
  FROM rd
)"""

INSTANT_FEATURES_SQL = "WITH " + INSTANT_CTE + """
SELECT reading_id, battery_id, event_time, power, charge_power, voltage_efficiency, current_efficiency,
  internal_resistance, energy, charge_energy, energy_efficiency,
  capacity / 1.0 AS capacity_retention,
  0.0 AS soh_change_rate,
  CASE WHEN temperature >= 0 AND temperature < 25 THEN 1.0 ELSE 0.0 END AS temp_range_0,
  CASE WHEN temperature >= 25 AND temperature < 40 THEN 1.0 ELSE 0.0 END AS temp_range_1,
  CASE WHEN temperature >= 40 AND temperature < 60 THEN 1.0 ELSE 0.0 END AS temp_range_2,
  (terminal_voltage - 3.7) / 0.5 AS voltage_stress,
  0.5 AS cycle_progress
FROM inst"""


def _skew(c: str) -> str:
    w = "OVER buf"
    n = f"count({c}) {w}"
    return (f"CASE WHEN {n} < 3 THEN NULL WHEN max({c}) {w} = min({c}) {w} THEN 0.0 "
            f"ELSE skewness({c}) {w} END")


LIVE_HISTORY_STATS_SQL = "WITH " + INSTANT_CTE + f"""
SELECT reading_id, battery_id, event_time,
  avg(terminal_voltage) OVER buf AS terminal_voltage_mean,
  stddev_samp(terminal_voltage) OVER buf AS terminal_voltage_std,
  max(terminal_voltage) OVER buf AS terminal_voltage_max,
  min(terminal_voltage) OVER buf AS terminal_voltage_min,
  {_skew('terminal_voltage')} AS terminal_voltage_skew,
  avg(terminal_current) OVER buf AS terminal_current_mean,
  stddev_samp(terminal_current) OVER buf AS terminal_current_std,
  max(terminal_current) OVER buf AS terminal_current_max,
  min(terminal_current) OVER buf AS terminal_current_min,
  {_skew('terminal_current')} AS terminal_current_skew,
  avg(temperature) OVER buf AS temperature_mean,
  stddev_samp(temperature) OVER buf AS temperature_std,
  max(temperature) OVER buf AS temperature_max,
  min(temperature) OVER buf AS temperature_min,
  avg(power) OVER buf AS power_mean,
  max(power) OVER buf AS power_max,
  sum(power) OVER buf AS power_sum,
  avg(internal_resistance) OVER buf AS internal_resistance_mean,
  stddev_samp(internal_resistance) OVER buf AS internal_resistance_std,
  avg(energy_efficiency) OVER buf AS energy_efficiency_mean,
  stddev_samp(energy_efficiency) OVER buf AS energy_efficiency_std
FROM inst
WINDOW buf AS (PARTITION BY battery_id ORDER BY event_time, reading_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""


def _warn(pos: int, name: str, lo: float, hi: float, title: str) -> str:
    w = hi - lo
    return f"""
  SELECT reading_id, battery_id, {pos} AS position, '{name}' AS parameter,
         CASE WHEN {name} < {lo} + 0.1 * {w} THEN 'Low' ELSE 'High' END AS level,
         CASE WHEN {name} < {lo} + 0.1 * {w} THEN 'Low' ELSE 'High' END || ' {title}' AS message
  FROM rd WHERE {name} < {lo} + 0.1 * {w} OR {name} > {hi} - 0.1 * {w}"""


RANGE_WARNINGS_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, battery_id, CAST(position AS INTEGER) AS position, parameter, level, message FROM (""" + \
    " UNION ALL ".join([
        _warn(1, "terminal_voltage", 2.5, 4.2, "Terminal Voltage"),
        _warn(2, "terminal_current", -20.0, 20.0, "Terminal Current"),
        _warn(3, "temperature", 0.0, 45.0, "Temperature"),
        _warn(4, "charge_current", 0.0, 10.0, "Charge Current"),
        _warn(5, "charge_voltage", 3.0, 4.2, "Charge Voltage"),
        _warn(6, "capacity", 0.5, 2.0, "Capacity"),
    ]) + ")"

CAPACITY_STATUS_SQL = "WITH " + READINGS_CTE + """
SELECT reading_id, battery_id, capacity, capacity / 2.0 AS relative_capacity,
  CASE WHEN capacity IS NULL THEN NULL WHEN capacity / 2.0 > 0.8 THEN 'normal'
       WHEN capacity / 2.0 > 0.6 THEN 'declining' ELSE 'critical' END AS capacity_status,
  CASE WHEN capacity IS NULL THEN NULL WHEN capacity / 2.0 > 0.8 THEN 'Capacity is normal'
       WHEN capacity / 2.0 > 0.6 THEN 'Capacity is declining' ELSE 'Capacity is critically low' END AS message
FROM rd"""

RECOMMENDATIONS_SQL = "WITH " + READINGS_CTE + """,
codes AS (
  SELECT reading_id, battery_id, list_filter([
      CASE WHEN capacity / 2.0 < 0.7 THEN 'replace' WHEN capacity / 2.0 < 0.8 THEN 'monitor' END,
      CASE WHEN temperature > 35 THEN 'cool' WHEN temperature < 15 THEN 'too_cold' END,
      CASE WHEN charge_voltage > 4.1 THEN 'lower_voltage' END,
      CASE WHEN charge_current > 5 THEN 'lower_current' END], lambda x: x IS NOT NULL) AS fired
  FROM rd
),
listed AS (
  SELECT reading_id, battery_id, CASE WHEN len(fired) = 0 THEN ['all_fine'] ELSE fired END AS codes FROM codes
),
flat AS (
  SELECT reading_id, battery_id, CAST(generate_subscripts(codes, 1) AS INTEGER) AS position, unnest(codes) AS code
  FROM listed
)
SELECT reading_id, battery_id, position, code,
  CASE code WHEN 'replace' THEN 'Consider battery replacement in the near future'
            WHEN 'monitor' THEN 'Increase monitoring frequency'
            WHEN 'cool' THEN 'Consider improving cooling to extend battery life'
            WHEN 'too_cold' THEN 'Operating temperature is low - may affect performance'
            WHEN 'lower_voltage' THEN 'Consider reducing charging voltage to extend battery life'
            WHEN 'lower_current' THEN 'High charging current detected - consider reducing'
            WHEN 'all_fine' THEN 'All parameters are within optimal ranges' END AS message
FROM flat"""
