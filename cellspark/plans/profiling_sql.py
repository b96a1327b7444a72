"""Reference SQL (DuckDB) for the profiling jobs, generated from the cycle-table columns."""

from cellspark.functions.groups import PROFILE_GROUPS, SOH_FEATURES
from cellspark.operators.cycles import CYCLE_TABLE_COLUMNS
from cellspark.plans.cycle_sql import CYCLE_TABLE_CTE, SAMPLES_CTE

_TYPES = {"battery_id": "bigint", "cycle": "int", "charge_plateau": "bigint"}
_NUMERIC = [c for c in CYCLE_TABLE_COLUMNS if c != "battery_id"]


def _groups_of(name: str) -> str:
    hits = [g for g in PROFILE_GROUPS if g in name.lower()]
    return "[" + ", ".join(f"'{g}'" for g in hits) + "]::VARCHAR[]"


TABLE_PROFILE_SQL = "WITH " + CYCLE_TABLE_CTE + ",\nmeta AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', {i + 1}, '{_TYPES.get(c, 'double')}', {_groups_of(c)})" for i, c in enumerate(CYCLE_TABLE_COLUMNS)
) + f""") AS t(column_name, position, data_type, groups))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type,
  (SELECT count(*) FROM cycle_table) AS row_count, CAST({len(CYCLE_TABLE_COLUMNS)} AS INTEGER) AS column_count, groups
FROM meta"""

MISSING_PROFILE_SQL = "WITH " + CYCLE_TABLE_CTE + ",\nm AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n "
    f"FROM cycle_table" for c in CYCLE_TABLE_COLUMNS) + """
)
SELECT column_name, null_count, 100.0 * null_count / n AS null_pct FROM m WHERE null_count > 0"""


def _describe(g: str, c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"  SELECT '{g}' AS group_name, '{c}' AS column_name, count({c}) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q25, "
            f"quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM cycle_table")


DESCRIBE_GROUPS_SQL = "WITH " + CYCLE_TABLE_CTE + "\n" + "\nUNION ALL\n".join(
    _describe(g, c) for g in PROFILE_GROUPS for c in CYCLE_TABLE_COLUMNS if g in c.lower())


def corr_sql(x: str, y: str) -> str:
    """Guarded pairwise-complete Pearson r as a DuckDB aggregate expression."""
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2"
            f" AND max({x}) FILTER (WHERE {both}) > min({x}) FILTER (WHERE {both})"
            f" AND max({y}) FILTER (WHERE {both}) > min({y}) FILTER (WHERE {both})"
            f" THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) FILTER (WHERE {both})"
            f" / (stddev_pop({x}) FILTER (WHERE {both}) * stddev_pop({y}) FILTER (WHERE {both})))) END")


def _pairs_sql(pairs, source: str = "cycle_table") -> str:
    """Pairwise-complete r for the given (a, b) pairs, via a long-form self-join."""
    cols = list(dict.fromkeys([p[0] for p in pairs] + [p[1] for p in pairs]))
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    wanted = ", ".join(f"('{x}', '{y}')" for x, y in pairs)
    return f"""(
  WITH w AS (SELECT row_number() OVER () AS rid, {casts} FROM {source}),
  u AS (UNPIVOT w ON {", ".join(cols)} INTO NAME column_name VALUE value),
  p AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
        FROM u a JOIN u b USING (rid)),
  stats AS (
    SELECT column_a, column_b,
      CASE WHEN count(*) >= 2 AND max(x) > min(x) AND max(y) > min(y) THEN
        CASE WHEN column_a = column_b THEN 1.0
             ELSE greatest(-1.0, least(1.0, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))) END END AS r
    FROM p GROUP BY column_a, column_b
  ),
  wanted AS (SELECT * FROM (VALUES {wanted}) AS t(column_a, column_b))
  SELECT wanted.column_a, wanted.column_b, stats.r FROM wanted LEFT JOIN stats USING (column_a, column_b)
)"""


CORRELATION_MATRIX_SQL = "WITH " + CYCLE_TABLE_CTE + "\nSELECT * FROM " + _pairs_sql(
    [(a, b) for a in _NUMERIC for b in _NUMERIC])

TARGET_CORRELATIONS_SQL = "WITH " + CYCLE_TABLE_CTE + ",\nr AS (SELECT * FROM " + _pairs_sql(
    [(t, f) for t in ("SOH", "capacity") for f in _NUMERIC]) + """)
SELECT column_a AS target, column_b AS feature, r,
  CAST(row_number() OVER (PARTITION BY column_a ORDER BY round(r, 12) DESC NULLS LAST, column_b) AS INTEGER)
    AS rank
FROM r"""

_ZERO = [c for c in _NUMERIC if any(s in c.lower() for s in ("efficiency", "temperature", "voltage"))]

INVALID_VALUES_SQL = "WITH " + CYCLE_TABLE_CTE + ",\nv AS (\n" + "\nUNION ALL\n".join(
    [f"  SELECT '{c}' AS column_name, 'negative' AS \"check\", count(*) FILTER (WHERE {c} < 0) AS count "
     f"FROM cycle_table" for c in _NUMERIC]
    + [f"  SELECT '{c}', 'zero', count(*) FILTER (WHERE {c} = 0) FROM cycle_table" for c in _ZERO]) + """
)
SELECT column_name, "check", count FROM v WHERE count > 0"""

CYCLE_COVERAGE_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, count(DISTINCT cycle) AS distinct_cycles, min(cycle) AS min_cycle, max(cycle) AS max_cycle
FROM cycle_table GROUP BY battery_id"""

FEATURE_AUDIT_SQL = "WITH " + CYCLE_TABLE_CTE + ",\na AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS feature, CAST(count(*) - count({f}) AS DOUBLE) / count(*) AS share, "
    f"CASE WHEN count({f}) = 0 THEN 0 WHEN min({f}) = max({f}) THEN 1 ELSE 2 END AS distinct_values "
    f"FROM cycle_table" for f in SOH_FEATURES) + """
)
SELECT feature, 'high_nulls' AS issue, share AS value FROM a WHERE share > 0.1
UNION ALL
SELECT feature, 'constant', CAST(distinct_values AS DOUBLE) FROM a WHERE distinct_values <= 1"""

COLLINEAR_PAIRS_SQL = "WITH " + CYCLE_TABLE_CTE + ",\nr AS (SELECT * FROM " + _pairs_sql(
    [(a, b) for i, a in enumerate(SOH_FEATURES) for b in SOH_FEATURES[i + 1:]]) + """)
SELECT column_a AS feature_a, column_b AS feature_b, r FROM r WHERE abs(r) > 0.95"""

OUTLIER_AUDIT_SQL = "WITH " + CYCLE_TABLE_CTE + ",\no AS (\n" + "\nUNION ALL\n".join(
    f"""  SELECT '{f}' AS feature, count(*) FILTER (WHERE {f} IS NULL) AS null_count,
    (count({f}) = 0 OR min({f}) = max({f})) AS zero_variance,
    CAST(count(*) FILTER (WHERE {f} < q.q25 - 1.5 * (q.q75 - q.q25) OR {f} > q.q75 + 1.5 * (q.q75 - q.q25))
      AS DOUBLE) / count(*) AS outlier_share
  FROM cycle_table, (SELECT quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.75) AS q75 FROM cycle_table) q"""
    for f in SOH_FEATURES) + """
)
SELECT feature, null_count, zero_variance, outlier_share,
  (null_count > 0 OR zero_variance OR outlier_share > 0.1) AS flagged
FROM o"""

TARGET_AUDIT_SQL = "WITH " + CYCLE_TABLE_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target, count(*) AS row_count, count(*) FILTER (WHERE {t} IS NULL) AS null_count,
  count(*) FILTER (WHERE isinf({t})) AS infinite_count, count(*) FILTER (WHERE {t} < 0) AS negative_count,
  (count(*) > 0 AND count(*) FILTER (WHERE {t} IS NULL) = 0 AND count(*) FILTER (WHERE isinf({t})) = 0
   AND count(*) FILTER (WHERE {t} < 0) = 0) AS ok
FROM cycle_table""" for t in ("SOH", "capacity"))

FEATURE_HISTOGRAM_SQL = "WITH " + CYCLE_TABLE_CTE + """,
s AS (SELECT min(SOH) AS lo, max(SOH) AS hi, (max(SOH) - min(SOH)) / 50 AS width FROM cycle_table),
b AS (
  SELECT CASE WHEN s.width = 0 THEN 0 ELSE least(49, CAST(floor((SOH - s.lo) / s.width) AS INTEGER)) END AS bin
  FROM cycle_table, s WHERE SOH IS NOT NULL
),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.width AS lower, s.lo + (g.bin + 1) * s.width AS upper,
  coalesce(c.count, 0) AS count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.lo IS NOT NULL"""

DENSITY_CURVE_SQL = "WITH " + CYCLE_TABLE_CTE + """,
v AS (SELECT SOH AS v FROM cycle_table WHERE SOH IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -1.0 / 5.0) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT range AS j, s.lo - 3 * s.h + range * ((s.hi + 3 * s.h - (s.lo - 3 * s.h)) / 199) AS x
      FROM range(200), s WHERE s.n >= 2 AND s.h > 0)
SELECT CAST(g.j AS INTEGER) AS grid_index, g.x,
  sum(exp(-pow((g.x - v.v) / s.h, 2) / 2.0)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY g.j, g.x, s.n, s.h"""

BOX_SUMMARY_SQL = "WITH " + SAMPLES_CTE + """,
q AS (
  SELECT battery_id, cycle, count(terminal_current) AS n, quantile_cont(terminal_current, 0.25) AS q1,
    quantile_cont(terminal_current, 0.5) AS median, quantile_cont(terminal_current, 0.75) AS q3
  FROM samples WHERE terminal_current IS NOT NULL GROUP BY battery_id, cycle
)
SELECT q.battery_id, q.cycle, q.n, q.q1, q.median, q.q3,
  min(s.terminal_current) FILTER (WHERE s.terminal_current >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(s.terminal_current) FILTER (WHERE s.terminal_current <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE s.terminal_current < q.q1 - 1.5 * (q.q3 - q.q1)
                      OR s.terminal_current > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN samples s ON s.battery_id = q.battery_id AND s.cycle = q.cycle AND s.terminal_current IS NOT NULL
GROUP BY q.battery_id, q.cycle, q.n, q.q1, q.median, q.q3"""

TEMPERATURE_BY_SOH_BAND_SQL = "WITH " + SAMPLES_CTE + """,
e AS (SELECT min(SOH) AS lo, max(SOH) AS hi FROM samples WHERE SOH IS NOT NULL),
b AS (
  SELECT CASE WHEN e.hi = e.lo THEN 2 ELSE
      CAST(SOH > e.lo + 1 * (e.hi - e.lo) / 5 AS INTEGER) + CAST(SOH > e.lo + 2 * (e.hi - e.lo) / 5 AS INTEGER)
    + CAST(SOH > e.lo + 3 * (e.hi - e.lo) / 5 AS INTEGER) + CAST(SOH > e.lo + 4 * (e.hi - e.lo) / 5 AS INTEGER) END
    AS band, temperature AS t
  FROM samples, e WHERE SOH IS NOT NULL
),
q AS (SELECT band, count(t) AS n, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median,
             quantile_cont(t, 0.75) AS q3 FROM b GROUP BY band)
SELECT CAST(q.band AS INTEGER) AS band,
  CASE WHEN e.hi = e.lo THEN e.lo ELSE e.lo + q.band * (e.hi - e.lo) / 5 END AS lower,
  CASE WHEN e.hi = e.lo THEN e.hi ELSE e.lo + (q.band + 1) * (e.hi - e.lo) / 5 END AS upper,
  q.n, q.q1, q.median, q.q3,
  min(b.t) FILTER (WHERE b.t >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(b.t) FILTER (WHERE b.t <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE b.t < q.q1 - 1.5 * (q.q3 - q.q1) OR b.t > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN b USING (band), e
GROUP BY q.band, e.lo, e.hi, q.n, q.q1, q.median, q.q3"""
