"""Reference SQL (DuckDB) for the feature-engineering jobs."""

from cellspark.functions.groups import COMPLEXITY_GROUPS
from cellspark.operators.cycles import CYCLE_TABLE_COLUMNS
from cellspark.operators.features import (INTERACTION_PAIRS, RATIO_DEFINITIONS, ROLLING_SERIES,
                                          ROLLING_WINDOWS, TREND_SERIES)
from cellspark.plans.cycle_sql import AGG_CTE, CYCLE_TABLE_CTE


def _weighted(weights, terms):
    return "(" + " + ".join(f"{float(w)} * {t}" for w, t in zip(weights, terms)) + ") / 35.0"


def _savgol(m: str) -> str:
    def lag(k):
        return f"lag({m}, {k}) OVER w"

    def lead(k):
        return f"lead({m}, {k}) OVER w"

    first = _weighted((31, 9, -3, -5, 3), [m, lead(1), lead(2), lead(3), lead(4)])
    second = _weighted((9, 13, 12, 6, -5), [lag(1), m, lead(1), lead(2), lead(3)])
    last = _weighted((31, 9, -3, -5, 3), [m, lag(1), lag(2), lag(3), lag(4)])
    before_last = _weighted((9, 13, 12, 6, -5), [lead(1), m, lag(1), lag(2), lag(3)])
    interior = _weighted((-3, 12, 17, 12, -3), [lag(2), lag(1), m, lead(1), lead(2)])
    return (f"CASE WHEN n < 5 THEN NULL WHEN pos = 1 THEN {first} WHEN pos = 2 THEN {second} "
            f"WHEN pos = n THEN {last} WHEN pos = n - 1 THEN {before_last} ELSE {interior} END")


SMOOTH_CTE = CYCLE_TABLE_CTE + """,
ct AS (SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY cycle) AS pos,
              count(*) OVER (PARTITION BY battery_id) AS n FROM cycle_table),
smooth AS (
  SELECT battery_id, cycle, pos, n, """ + ", ".join(f"{_savgol(m)} AS {m}_smooth" for m in TREND_SERIES) + """
  FROM ct WINDOW w AS (PARTITION BY battery_id ORDER BY cycle)
)"""

SAVGOL_SMOOTH_SQL = "WITH " + SMOOTH_CTE + "\nSELECT battery_id, cycle, " + ", ".join(
    f"{m}_smooth" for m in TREND_SERIES) + " FROM smooth"


def _grad(c: str) -> str:
    return (f"CASE WHEN n < 2 THEN NULL WHEN pos = 1 THEN lead({c}) OVER w - {c} "
            f"WHEN pos = n THEN {c} - lag({c}) OVER w ELSE (lead({c}) OVER w - lag({c}) OVER w) / 2.0 END")


TREND_FEATURES_SQL = "WITH " + SMOOTH_CTE + """,
t1 AS (SELECT *, """ + ", ".join(f"{_grad(m + '_smooth')} AS {m}_trend" for m in TREND_SERIES) + """
       FROM smooth WINDOW w AS (PARTITION BY battery_id ORDER BY cycle)),
t2 AS (SELECT *, """ + ", ".join(
    f"{_grad(m + '_trend')} AS {m}_acceleration, stddev_samp({m}_trend) OVER "
    f"(w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS {m}_trend_stability" for m in TREND_SERIES) + """
       FROM t1 WINDOW w AS (PARTITION BY battery_id ORDER BY cycle))
SELECT battery_id, cycle, """ + ", ".join(
    f"{m}_trend, {m}_acceleration, {m}_trend_stability" for m in TREND_SERIES) + " FROM t2"

ROLLING_WINDOW_FEATURES_SQL = "WITH " + CYCLE_TABLE_CTE + "\nSELECT battery_id, cycle, " + ",\n  ".join(
    f"avg({m}) OVER (w ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS {m}_roll_mean_{k}, "
    f"stddev_samp({m}) OVER (w ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS {m}_roll_std_{k}, "
    f"({m} - lag({m}, {k}) OVER w) / {float(k)} AS {m}_roll_rate_{k}"
    for m in ROLLING_SERIES for k in ROLLING_WINDOWS) + \
    "\nFROM cycle_table WINDOW w AS (PARTITION BY battery_id ORDER BY cycle)"

INTERACTION_FEATURES_SQL = "WITH " + CYCLE_TABLE_CTE + "\nSELECT battery_id, cycle, " + ",\n  ".join(
    f"{a} * {b} AS {a}_{b}_interaction, {a} / NULLIF({b}, 0) AS {a}_{b}_ratio, {a} + {b} AS {a}_{b}_sum"
    for a, b in INTERACTION_PAIRS) + "\nFROM cycle_table"

_RATIOS = [name for name, _, _ in RATIO_DEFINITIONS]

RATIO_FEATURES_SQL = "WITH " + CYCLE_TABLE_CTE + """,
raw AS (SELECT battery_id, cycle, """ + ", ".join(
    f"{a} / NULLIF({b}, 0) AS {name}" for name, a, b in RATIO_DEFINITIONS) + """ FROM cycle_table),
q AS (SELECT """ + ", ".join(f"quantile_cont({r}, 0.99) AS q_{r}" for r in _RATIOS) + """ FROM raw),
clipped AS (SELECT battery_id, cycle, """ + ", ".join(
    f"CASE WHEN {r} IS NULL THEN NULL ELSE least(greatest(0.0, q_{r}), greatest(least(0.0, q_{r}), {r})) END AS {r}"
    for r in _RATIOS) + """ FROM raw, q),
ext AS (SELECT """ + ", ".join(f"min({r}) AS lo_{r}, max({r}) AS hi_{r}" for r in _RATIOS) + """ FROM clipped)
SELECT battery_id, cycle, """ + ", ".join(
    f"CASE WHEN hi_{r} = lo_{r} THEN NULL ELSE ({r} - lo_{r}) / (hi_{r} - lo_{r}) END AS {r}" for r in _RATIOS) + """
FROM clipped, ext"""


def _group_corr_sql(cols) -> str:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""(
  WITH w AS (SELECT row_number() OVER () AS rid, {casts} FROM cycle_table),
  u AS (UNPIVOT w ON {", ".join(cols)} INTO NAME column_name VALUE value),
  p AS (SELECT a.column_name AS a, b.column_name AS b, a.value AS x, b.value AS y FROM u a JOIN u b USING (rid)),
  r AS (SELECT a, b, CASE WHEN count(*) >= 2 AND max(x) > min(x) AND max(y) > min(y) THEN
          CASE WHEN a = b THEN 1.0 ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END END AS r
        FROM p GROUP BY a, b),
  m AS (SELECT a, avg(r) AS mr FROM r WHERE r IS NOT NULL GROUP BY a)
  SELECT avg(mr) FROM m
)"""


def _entropy(cols) -> str:
    return "-(" + " + ".join(f"coalesce(CASE WHEN {c} <> 0 THEN {c} * log2(abs({c})) END, 0.0)" for c in cols) + ")"


def _rms(cols) -> str:
    return "sqrt((" + " + ".join(f"coalesce({c} * {c}, 0.0)" for c in cols) + f") / {float(len(cols))})"


COMPLEXITY_FEATURES_SQL = "WITH " + CYCLE_TABLE_CTE + "\nSELECT battery_id, cycle, " + ",\n  ".join(
    f"{_entropy(cols)} AS {g}_entropy, {_rms(cols)} AS {g}_complexity, "
    f"CAST({_group_corr_sql(cols)} AS DOUBLE) AS {g}_correlation"
    for g, cols in COMPLEXITY_GROUPS.items()) + "\nFROM cycle_table"

TRAINING_SEQUENCES_SQL = "WITH " + AGG_CTE + """,
steps AS (
  SELECT battery_id, cycle, capacity, SOH,
    {'cycle': cycle, 'mean_voltage': voltage_mean, 'mean_current': current_mean, 'mean_temp': temp_mean,
     'capacity': capacity, 'SOH': SOH,
     'capacity_retention': capacity / NULLIF(max(CASE WHEN cycle = 1 THEN capacity END)
                                             OVER (PARTITION BY battery_id), 0),
     'voltage_retention': voltage_mean / NULLIF(max(CASE WHEN cycle = 1 THEN voltage_mean END)
                                                OVER (PARTITION BY battery_id), 0)} AS step
  FROM agg
),
seqs AS (
  SELECT battery_id, cycle, capacity, SOH,
    list(step) OVER (PARTITION BY battery_id ORDER BY cycle ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS steps
  FROM steps
)
SELECT battery_id, cycle AS target_cycle, steps, capacity AS target_capacity, SOH AS target_SOH
FROM seqs WHERE len(steps) = 10"""

_FEATURES = [c for c in CYCLE_TABLE_COLUMNS if c not in ("battery_id", "cycle", "SOH", "capacity")]

PREDICTION_DATASET_SQL = "WITH " + CYCLE_TABLE_CTE + """,
sp AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY battery_id ORDER BY cycle)
                      <= floor(0.8 * count(*) OVER (PARTITION BY battery_id)) THEN 'train' ELSE 'test' END AS split
  FROM cycle_table
),
prm AS (SELECT """ + ", ".join(
    f"avg({c}) FILTER (WHERE split = 'train') AS m_{c}, "
    f"coalesce(nullif(stddev_pop({c}) FILTER (WHERE split = 'train'), 0), 1.0) AS s_{c}" for c in _FEATURES) + """
  FROM sp),
sc AS (SELECT battery_id, cycle, split, SOH, capacity, """ + ", ".join(
    f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}" for c in _FEATURES) + """ FROM sp, prm),
lng AS (SELECT * FROM sc UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join(_FEATURES) + """))),
keep AS (
  SELECT feature FROM lng WHERE split = 'train' AND value IS NOT NULL AND SOH IS NOT NULL GROUP BY feature
  HAVING count(*) >= 2 AND max(value) > min(value) AND max(SOH) > min(SOH)
     AND abs(covar_pop(value, SOH) / (stddev_pop(value) * stddev_pop(SOH))) > 0.1
)
SELECT battery_id, cycle, feature, split, value, SOH, capacity FROM lng WHERE feature IN (SELECT feature FROM keep)"""
