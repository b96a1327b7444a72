"""Reference SQL (DuckDB) for the fleet-health and split jobs."""

from cellspark.plans.cycle_sql import AGG_CTE, CYCLE_TABLE_CTE

HEALTH_STATUS_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle, SOH,
  CASE WHEN SOH IS NULL THEN NULL WHEN SOH > 0.8 THEN 'good' WHEN SOH > 0.6 THEN 'attention'
       ELSE 'critical' END AS health_status,
  CASE WHEN SOH IS NULL THEN NULL WHEN SOH > 0.8 THEN 'Battery health is good'
       WHEN SOH > 0.6 THEN 'Battery health needs attention' ELSE 'Battery health is critical' END AS message,
  SOH - 0.8 AS margin
FROM cycle_table"""

BATTERY_FADE_STATUS_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle, capacity, SOH, capacity_retention, capacity_mean, SOH_mean,
  capacity_degradation, capacity_degradation_rate, capacity_ma, SOH_ma,
  CASE WHEN SOH IS NULL THEN NULL WHEN SOH > 0.8 THEN 'good' WHEN SOH > 0.6 THEN 'attention'
       ELSE 'critical' END AS health_status,
  SOH - 0.8 AS margin
FROM cycle_table"""

TREND_CTE = CYCLE_TABLE_CTE + """,
pts AS (SELECT battery_id, cycle, CAST(cycle AS DOUBLE) AS x, SOH AS y FROM cycle_table WHERE SOH IS NOT NULL),
fit0 AS (
  SELECT *, count(*) OVER b AS n, avg(x) OVER b AS xbar, avg(y) OVER b AS ybar,
         min(x) OVER b AS xmin, max(x) OVER b AS xmax
  FROM pts WINDOW b AS (PARTITION BY battery_id)
),
fit1 AS (
  SELECT *, sum((x - xbar) * (x - xbar)) OVER b AS sxx, sum((x - xbar) * (y - ybar)) OVER b AS sxy
  FROM fit0 WINDOW b AS (PARTITION BY battery_id)
),
fit2 AS (
  SELECT *, CASE WHEN n >= 2 AND xmax > xmin THEN sxy / NULLIF(sxx, 0) END AS slope FROM fit1
),
fit3 AS (
  SELECT *, ybar + slope * (x - xbar) AS fitted FROM fit2
),
fit4 AS (
  SELECT *, sum((y - fitted) * (y - fitted)) OVER (PARTITION BY battery_id) AS sse FROM fit3
),
trend AS (
  SELECT *,
    CASE WHEN n >= 3 THEN 1.96 * sqrt(sse / NULLIF(n - 2, 0))
                          * sqrt(1.0 / n + (x - xbar) * (x - xbar) / NULLIF(sxx, 0)) END AS half
  FROM fit4
)"""

SOH_TREND_BAND_SQL = "WITH " + TREND_CTE + """
SELECT battery_id, cycle, y AS SOH, fitted, fitted - half AS lower, fitted + half AS upper, slope,
  fitted < 0.8 AS below_warning, fitted < 0.6 AS below_critical
FROM trend"""

FLEET_ATTENTION_LIST_SQL = "WITH " + TREND_CTE + """,
latest0 AS (
  SELECT battery_id, max(cycle) AS last_cycle, count(*) AS cycles, min(SOH) AS min_soh
  FROM cycle_table GROUP BY battery_id
),
latest AS (
  SELECT l.*, t.SOH AS last_soh FROM latest0 l
  JOIN cycle_table t ON t.battery_id = l.battery_id AND t.cycle = l.last_cycle
),
slopes AS (SELECT battery_id, max(slope) AS fade_per_cycle FROM trend GROUP BY battery_id)
SELECT l.battery_id, l.last_cycle, l.last_soh,
  CASE WHEN l.last_soh IS NULL THEN NULL WHEN l.last_soh > 0.8 THEN 'good' WHEN l.last_soh > 0.6 THEN 'attention'
       ELSE 'critical' END AS health_status,
  l.cycles, s.fade_per_cycle, l.min_soh
FROM latest l LEFT JOIN slopes s USING (battery_id)"""

CAPACITY_TEMPERATURE_FIT_SQL = "WITH " + AGG_CTE + """,
pts AS (SELECT battery_id, temperature_mean AS x, capacity_mean AS y FROM agg
        WHERE capacity_mean IS NOT NULL AND temperature_mean IS NOT NULL),
c AS (SELECT *, x - avg(x) OVER (PARTITION BY battery_id) AS dx, y - avg(y) OVER (PARTITION BY battery_id) AS dy
      FROM pts),
s AS (SELECT battery_id, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, min(x) AS xmin, max(x) AS xmax,
             sum(dx * dx) AS sxx, sum(dx * dy) AS sxy FROM c GROUP BY battery_id)
SELECT battery_id, n,
  CASE WHEN n >= 2 AND xmax > xmin THEN sxy / NULLIF(sxx, 0) END AS slope,
  CASE WHEN n >= 2 AND xmax > xmin THEN ybar - sxy / NULLIF(sxx, 0) * xbar END AS intercept
FROM s"""

TEMPORAL_SPLIT_SQL = "WITH " + CYCLE_TABLE_CTE + """
SELECT battery_id, cycle,
  CASE WHEN row_number() OVER (PARTITION BY battery_id ORDER BY cycle)
            <= floor(0.8 * count(*) OVER (PARTITION BY battery_id)) THEN 'train' ELSE 'test' END AS split
FROM cycle_table"""

SPACED_CYCLES_SQL = "WITH " + CYCLE_TABLE_CTE + """,
r AS (SELECT battery_id, cycle,
        CAST(row_number() OVER (PARTITION BY battery_id ORDER BY cycle) AS INTEGER) AS rank,
        greatest(1, floor(count(*) OVER (PARTITION BY battery_id) / 5)) AS step
      FROM (SELECT DISTINCT battery_id, cycle FROM cycle_table))
SELECT battery_id, cycle, rank FROM r WHERE (rank - 1) % step = 0"""

ATTACH_LABELS_SQL = "WITH " + CYCLE_TABLE_CTE + """,
decided AS (SELECT * FROM cycle_labels WHERE known IS NOT NULL),
latest AS (
  SELECT battery_id, cycle, known, labeled_at,
         count(*) OVER (PARTITION BY battery_id, cycle) AS n_verdicts,
         row_number() OVER (PARTITION BY battery_id, cycle ORDER BY labeled_at DESC, label_id DESC) AS rn
  FROM decided
)
SELECT t.battery_id, t.cycle, l.known, l.labeled_at, coalesce(l.n_verdicts, 0) AS n_verdicts
FROM cycle_table t LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l USING (battery_id, cycle)"""
