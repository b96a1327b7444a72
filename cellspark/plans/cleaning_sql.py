"""Reference SQL (DuckDB) for the cleaning jobs, generated from the groups."""

from cellspark.functions.groups import CLEANING_GROUPS, FENCE_K, MOVING_AVERAGES
from cellspark.operators.cycles import CYCLE_TABLE_COLUMNS
from cellspark.plans.cycle_sql import CYCLE_TABLE_CTE

_INTERP = list(dict.fromkeys(CLEANING_GROUPS["voltage"] + CLEANING_GROUPS["current"]
                             + CLEANING_GROUPS["temperature"]))
_EFF = CLEANING_GROUPS["efficiency"]
_FFILL = CLEANING_GROUPS["degradation"] + MOVING_AVERAGES


def _interp(c: str) -> str:
    pv = f"last_value({c} IGNORE NULLS) OVER fw"
    pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER fw"
    nv = f"first_value({c} IGNORE NULLS) OVER bw"
    np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER bw"
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} "
            f"WHEN {pv} IS NOT NULL AND {nv} IS NOT NULL THEN {pv} + ({nv} - {pv}) * (pos - {pp}) / ({np_} - {pp}) "
            f"WHEN {pv} IS NOT NULL THEN {pv} ELSE {nv} END")


def _fill_expr(c: str) -> str:
    if c in _INTERP:
        return f"{_interp(c)} AS {c}"
    if c in _FFILL:
        return f"coalesce({c}, last_value({c} IGNORE NULLS) OVER fw, first_value({c} IGNORE NULLS) OVER bw) AS {c}"
    return c


FILLED_CTE = CYCLE_TABLE_CTE + """,
fill0 AS (SELECT *, CAST(row_number() OVER (PARTITION BY battery_id ORDER BY cycle) AS DOUBLE) AS pos
          FROM cycle_table),
fill1 AS (
  SELECT """ + ",\n    ".join(_fill_expr(c) for c in CYCLE_TABLE_COLUMNS) + """
  FROM fill0
  WINDOW fw AS (PARTITION BY battery_id ORDER BY cycle ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY battery_id ORDER BY cycle ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
medians AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS med_{c}" for c in _EFF) + """ FROM fill1),
filled AS (
  SELECT """ + ",\n    ".join(f"coalesce({c}, med_{c}) AS {c}" if c in _EFF else c
                                for c in CYCLE_TABLE_COLUMNS) + """
  FROM fill1, medians
)"""

FILL_CYCLE_GAPS_SQL = "WITH " + FILLED_CTE + "\nSELECT * FROM filled"


def _rounds() -> str:
    parts = []
    prev = "filled"
    for i, (g, cols) in enumerate(CLEANING_GROUPS.items(), start=1):
        k = FENCE_K[g]
        q = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q25, quantile_cont({c}, 0.75) AS {c}_q75" for c in cols)
        cond = " AND ".join(f"{c} BETWEEN {c}_q25 - {k} * ({c}_q75 - {c}_q25) AND {c}_q75 + {k} * ({c}_q75 - {c}_q25)"
                            for c in cols)
        cols_out = ", ".join(f"r.{c}" for c in CYCLE_TABLE_COLUMNS)
        parts.append(f"q{i} AS (SELECT {q} FROM {prev})")
        parts.append(f"round{i} AS (SELECT {cols_out} FROM {prev} r, q{i} WHERE {cond})")
        prev = f"round{i}"
    return ",\n".join(parts)


SURVIVORS_CTE = FILLED_CTE + ",\n" + _rounds() + ",\nsurvivors AS (SELECT * FROM round5)"

REMOVE_OUTLIER_CYCLES_SQL = "WITH " + SURVIVORS_CTE + "\nSELECT * FROM survivors"

_Z = list(dict.fromkeys(CLEANING_GROUPS["voltage"] + CLEANING_GROUPS["current"]
                        + CLEANING_GROUPS["temperature"] + CLEANING_GROUPS["degradation"]))

SCALED_CTE = SURVIVORS_CTE + """,
zstats AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _Z) + """ FROM survivors),
zs AS (
  SELECT """ + ",\n    ".join(
    (f"({c} - m_{c}) / (CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1.0 ELSE s_{c} END) AS {c}" if c in _Z else c)
    for c in CYCLE_TABLE_COLUMNS) + """
  FROM survivors, zstats
),
rstats AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.5) AS med_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr_{c}"
    for c in _EFF) + """ FROM zs),
scaled AS (
  SELECT """ + ",\n    ".join(
    (f"({c} - med_{c}) / (CASE WHEN iqr_{c} IS NULL OR iqr_{c} = 0 THEN 1.0 ELSE iqr_{c} END) AS {c}"
     if c in _EFF else c) for c in CYCLE_TABLE_COLUMNS) + """
  FROM zs, rstats
)"""

SCALE_CYCLE_FEATURES_SQL = "WITH " + SCALED_CTE + "\nSELECT * FROM scaled"

PREPROCESS_CYCLES_SQL = SCALE_CYCLE_FEATURES_SQL

VALIDATE_CYCLE_TABLE_SQL = "WITH " + SCALED_CTE + ",\nchecks AS (\n" + "\nUNION ALL\n".join(
    [f"  SELECT 'null' AS \"check\", '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
     f"FROM scaled" for c in CYCLE_TABLE_COLUMNS]
    + ["  SELECT 'soh_range', 'SOH', count(*) FILTER (WHERE SOH < 0 OR SOH > 100) FROM scaled",
       "  SELECT 'negative_capacity', 'capacity', count(*) FILTER (WHERE capacity < 0) FROM scaled"]
) + "\n)\nSELECT \"check\", column_name, CAST(violations AS BIGINT) AS violations FROM checks WHERE violations > 0"
