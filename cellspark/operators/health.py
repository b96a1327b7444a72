"""Health rules and fade summaries over the cycle table.

These answer "how fast is each battery fading, and which need attention?":
per-cycle status against the warning (0.8) and critical (0.6) SOH levels,
per-battery linear fade trends with confidence bands, and a one-line-per-
battery attention list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.exprs import col, div

WARNING_SOH = 0.8
CRITICAL_SOH = 0.6

# Status labels and messages of the SOH rule, best to worst.
HEALTH_MESSAGES = {
    "good": "Battery health is good",
    "attention": "Battery health needs attention",
    "critical": "Battery health is critical",
}


def health_label(soh, warning: float = WARNING_SOH, critical: float = CRITICAL_SOH) -> F.Column:
    s = col(soh)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s > warning, F.lit("good"))
            .when(s > critical, F.lit("attention"))
            .otherwise(F.lit("critical")))


def _message(label: F.Column, messages: dict) -> F.Column:
    expr = F.lit(None).cast("string")
    for key, text in reversed(list(messages.items())):
        expr = F.when(label == key, F.lit(text)).otherwise(expr)
    return expr


def health_status(cycles: DataFrame, soh_scale: float = 1.0) -> DataFrame:
    """Per cycle: SOH, status, message and the margin to the warning level.

    ``soh_scale`` is 1 for SOH stored as a fraction, 100 for percent.
    """
    s = F.col("SOH") / F.lit(float(soh_scale))
    label = health_label(s)
    return cycles.select("battery_id", "cycle", "SOH", label.alias("health_status"),
                         _message(label, HEALTH_MESSAGES).alias("message"),
                         (s - WARNING_SOH).alias("margin"))


def battery_fade_status(cycle_table: DataFrame) -> DataFrame:
    """Per cycle: retention, fade, fade rate, moving averages and status."""
    return cycle_table.select(
        "battery_id", "cycle", "capacity", "SOH", "capacity_retention", "capacity_mean", "SOH_mean",
        "capacity_degradation", "capacity_degradation_rate", "capacity_ma", "SOH_ma",
        health_label("SOH").alias("health_status"), (F.col("SOH") - WARNING_SOH).alias("margin"))


def _with_trend(cycle_table: DataFrame, z: float) -> DataFrame:
    """Add the per-battery SOH-on-cycle fit to every cycle row; rows with a
    NULL SOH take no part in the fit."""
    b = Window.partitionBy("battery_id")
    has = F.col("SOH").isNotNull()
    x = F.when(has, F.col("cycle").cast("double"))
    y = F.col("SOH")
    fit = cycle_table.withColumns({
        "_n": F.count(y).over(b),
        "_xbar": F.avg(x).over(b),
        "_ybar": F.avg(y).over(b),
        "_xmin": F.min(x).over(b),
        "_xmax": F.max(x).over(b),
    })
    dx = x - F.col("_xbar")
    fit = fit.withColumns({"_sxx": F.sum(dx * dx).over(b),
                           "_sxy": F.sum(dx * (y - F.col("_ybar"))).over(b)})
    ok = (F.col("_n") >= 2) & (F.col("_xmax") > F.col("_xmin"))
    fit = fit.withColumn("slope", F.when(ok, div(F.col("_sxy"), F.col("_sxx"))))
    fit = fit.withColumn("fitted", F.col("_ybar") + F.col("slope") * (x - F.col("_xbar")))
    resid = y - F.col("fitted")
    fit = fit.withColumn("_sse", F.sum(resid * resid).over(b))
    s = F.sqrt(div(F.col("_sse"), F.col("_n") - 2))
    half = F.when(F.col("_n") >= 3, z * s * F.sqrt(1.0 / F.col("_n") + div(dx * dx, F.col("_sxx"))))
    return fit.withColumns({"lower": F.col("fitted") - half, "upper": F.col("fitted") + half})


def soh_trend_band(cycle_table: DataFrame, z: float = 1.96) -> DataFrame:
    """Per battery, least-squares SOH line over cycles with a 95% band.

    One row per cycle with a SOH value; ``below_warning`` and
    ``below_critical`` compare the fitted line with the 0.8 and 0.6 levels.
    """
    fit = _with_trend(cycle_table.select("battery_id", "cycle", "SOH"), z)
    return (fit.filter(F.col("SOH").isNotNull())
            .select("battery_id", "cycle", "SOH", "fitted", "lower", "upper", "slope",
                    (F.col("fitted") < WARNING_SOH).alias("below_warning"),
                    (F.col("fitted") < CRITICAL_SOH).alias("below_critical")))


def fleet_attention_list(cycle_table: DataFrame) -> DataFrame:
    """One row per battery: latest health and status, cycles, fade speed and
    lowest SOH, to rank the fleet for attention.

    The trend fit and the per-battery summary share one exchange on
    ``battery_id``.
    """
    fit = _with_trend(cycle_table.select("battery_id", "cycle", "SOH"), 1.96)
    latest = fit.groupBy("battery_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.max_by(F.struct("SOH"), "cycle").alias("_last"),
        F.count(F.lit(1)).alias("cycles"),
        F.max("slope").alias("fade_per_cycle"),
        F.min("SOH").alias("min_soh"),
    )
    last_soh = F.col("_last.SOH")
    return latest.select("battery_id", "last_cycle", last_soh.alias("last_soh"),
                         health_label(last_soh).alias("health_status"),
                         "cycles", "fade_per_cycle", "min_soh")


def replacement_forecast(cycle_table: DataFrame, cycle_starts: DataFrame) -> DataFrame:
    """When each battery's SOH line reaches the warning and the critical level.

    ``cycle_starts`` has ``started_at`` for each (battery_id, cycle). Cycles become
    days at the battery's own pace, from its first cycle to its last. A battery
    without a line has NULLs, one that doesn't fade has no ``cycles_left``.
    """
    trend = _with_trend(cycle_table.select("battery_id", "cycle", "SOH"), 1.96)
    lines = trend.groupBy("battery_id").agg(F.max("cycle").alias("last_cycle"), F.min("cycle").alias("_first"), F.max("slope").alias("slope"),
                                            F.max("_xbar").alias("_xbar"), F.max("_ybar").alias("_ybar"))
    starts = cycle_starts.groupBy("battery_id").agg(
        F.min_by("started_at", "cycle").alias("_from"), F.max_by("started_at", "cycle").alias("_to"),
        (F.max("cycle") - F.min("cycle")).alias("_cycles"))
    days = (F.unix_micros("_to") - F.unix_micros("_from")) / 86400e6
    fitted = F.col("_ybar") + F.col("slope") * (F.col("last_cycle") - F.col("_xbar"))
    levels = F.array(*[F.struct(F.lit(n).alias("level"), F.lit(v).alias("limit")) for n, v in (("warning", WARNING_SOH), ("critical", CRITICAL_SOH))])
    each = (lines.join(starts, "battery_id", "left").withColumns({"fitted_soh": fitted, "_pace": div(days, F.col("_cycles"))})
            .select("*", F.inline(levels)))
    left = (F.when(F.col("fitted_soh") < F.col("limit"), 0.0)
            .when(F.col("slope") <= -1e-9, (F.col("fitted_soh") - F.col("limit")) / -F.col("slope")))
    return each.withColumn("cycles_left", left).select("battery_id", "level", "last_cycle", "fitted_soh", "cycles_left",
                                                       (F.col("cycles_left") * F.col("_pace")).alias("days_left"))


def capacity_temperature_fit(summary: DataFrame) -> DataFrame:
    """Per battery, least-squares line of cycle-mean capacity on cycle-mean
    temperature over cycles where both exist (one exchange on battery_id)."""
    both = summary.filter(F.col("capacity_mean").isNotNull() & F.col("temperature_mean").isNotNull())
    b = Window.partitionBy("battery_id")
    x, y = F.col("temperature_mean"), F.col("capacity_mean")
    centred = both.select("battery_id", (x - F.avg(x).over(b)).alias("_dx"), (y - F.avg(y).over(b)).alias("_dy"),
                          x.alias("_x"), y.alias("_y"))
    stats = centred.groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_xbar"), F.avg("_y").alias("_ybar"),
        F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_sxx"),
        F.sum(F.col("_dx") * F.col("_dy")).alias("_sxy"))
    ok = (F.col("n") >= 2) & (F.col("_xmax") > F.col("_xmin"))
    slope = F.when(ok, div(F.col("_sxy"), F.col("_sxx")))
    return stats.select("battery_id", "n", slope.alias("slope"),
                        F.when(ok, F.col("_ybar") - slope * F.col("_xbar")).alias("intercept"))
