"""Samples to the per-cycle table.

Samples are hashed on ``(battery_id, cycle)`` once (by the de-duplication
in :func:`cellspark.sources.telemetry.sample_set`); sample-order windows and
the per-cycle aggregate run on that partitioning. The much smaller per-cycle
result is then windowed in cycle order (fade, its rate, moving averages) in
blocks of cycles with a 4-row halo, and joined to each battery's cycle-1
capacity for retention, so no battery's history has to fit in one task.

Sample order within a cycle is ``(time, seq)``; cycle order within a battery
is ``cycle``, skipping absent cycle numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.functions.exprs import EPS, all_present, div
from cellspark.functions.halo import CHUNK, HALO, with_halo
from cellspark.session import shared_dir

KEYS = ["battery_id", "cycle"]

V, I, T, t = "terminal_voltage", "terminal_current", "temperature", "time"


def sample_window():
    """Samples of one cycle in logger order."""
    return Window.partitionBy(*KEYS).orderBy(t, "seq")


def cycle_window():
    """Cycles of one battery in cycle order."""
    return Window.partitionBy("battery_id").orderBy("cycle")


def electricals(samples: DataFrame) -> DataFrame:
    """Add ``power = V*I`` and ``internal_resistance = |V / (I + eps)|``."""
    return samples.withColumns({
        "power": F.col(V) * F.col(I),
        "internal_resistance": F.abs(div(F.col(V), F.col(I) + EPS)),
    })


def with_neighbours(rows: DataFrame, w, before=(), after=()) -> DataFrame:
    """Adds ``_before_x`` and ``_after_x``, the values of the rows next to a row.

    As columns of their own they are looked up once, however often a formula uses them.
    """
    return rows.withColumns({f"_before_{c}": F.lag(c).over(w) for c in before} | {f"_after_{c}": F.lead(c).over(w) for c in after})


def _gradient(y: str) -> F.Column:
    """Rate of change of ``y`` on uneven time: second-order interior
    differences and one-sided differences at the two ends of the cycle."""
    t0, t1, tm = F.col(f"_before_{t}"), F.col(t), F.col(f"_after_{t}")
    y0, y1, ym = F.col(f"_before_{y}"), F.col(y), F.col(f"_after_{y}")
    a = t1 - t0
    b = tm - t1
    interior = div(a * a * ym + (b * b - a * a) * y1 - b * b * y0, a * b * (a + b))
    first = div(ym - y1, b)
    last = div(y1 - y0, a)
    return (F.when(t0.isNull() & tm.isNull(), F.lit(None).cast("double"))
            .when(t0.isNull(), first)
            .when(tm.isNull(), last)
            .otherwise(F.when((a != 0) & (b != 0), interior)))


def with_sample_windows(samples: DataFrame) -> DataFrame:
    """Per-sample window columns used by the cycle aggregate.

    Adds power, internal resistance, the two rates of change, the trapezoid
    terms of current, temperature and power, the sample's position and the
    cycle's 0.9 voltage quantile.
    """
    w = sample_window()
    whole = Window.partitionBy(*KEYS)
    s = with_neighbours(electricals(samples), w, [t, V, I, T, "power"], [t, V, I]).withColumn("position", F.row_number().over(w))
    dt = F.col(t) - F.col(f"_before_{t}")

    def trap(y):
        return F.when(F.col("position") == 1, F.lit(0.0)).otherwise(dt * (F.col(y) + F.col(f"_before_{y}")) / 2.0)

    return s.withColumns({
        "dV_dt": _gradient(V),
        "dI_dt": _gradient(I),
        "_trap_I": trap(I),
        "_trap_T": trap(T),
        "_trap_P": trap("power"),
        "_v_q90": F.percentile(V, 0.9).over(whole),
    })


def _first_sample(c: str) -> F.Column:
    return F.max(F.when(F.col("position") == 1, F.col(c)))


def _integral(term: str, y: str) -> F.Column:
    return F.when(all_present(y), F.sum(term))


def cycle_aggregates(samples: DataFrame) -> DataFrame:
    """One row per (battery_id, cycle): the sample-level aggregates of the
    cycle table (everything but retention and the cycle-order series)."""
    s = with_sample_windows(samples)
    vm, vs = F.avg(V), F.stddev_samp(V)
    vmax, vmin = F.max(V), F.min(V)
    tm, ts, tmax = F.avg(T), F.stddev_samp(T), F.max(T)
    moments_ok = all_present(V) & (vmax > vmin)
    agg = s.groupBy(*KEYS).agg(
        vm.alias("voltage_mean"),
        vs.alias("voltage_std"),
        vmax.alias("voltage_max"),
        vmin.alias("voltage_min"),
        (vmax - vmin).alias("voltage_range"),
        F.when(moments_ok, F.skewness(V)).alias("voltage_skew"),
        F.when(moments_ok, F.kurtosis(V)).alias("voltage_kurtosis"),
        div(vmax, vmin + EPS).alias("voltage_efficiency"),
        div(vs, vm + EPS).alias("voltage_stability"),
        F.count_if(F.col(V) > F.col("_v_q90")).alias("charge_plateau"),
        F.avg(I).alias("current_mean"),
        F.stddev_samp(I).alias("current_std"),
        (F.max(t) - F.min(t)).alias("charge_time"),
        F.avg("internal_resistance").alias("avg_internal_resistance"),
        F.max("internal_resistance").alias("max_internal_resistance"),
        _integral("_trap_I", I).alias("current_integral"),
        _integral("_trap_T", T).alias("temp_integral"),
        _integral("_trap_P", "power").alias("energy_delivered"),
        tm.alias("temp_mean"),
        tmax.alias("temp_max"),
        ts.alias("temp_std"),
        (tmax - F.min(T)).alias("temp_rise"),
        div(tmax - tm, ts + EPS).alias("temp_stress"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        div(F.avg("power"), F.max("power") + EPS).alias("power_efficiency"),
        F.max("dV_dt").alias("max_dV_dt"),
        F.avg("dV_dt").alias("mean_dV_dt"),
        F.max("dI_dt").alias("max_dI_dt"),
        F.avg("dI_dt").alias("mean_dI_dt"),
        div(F.stddev_samp("dV_dt"), F.avg("dV_dt") + EPS).alias("voltage_rate_stability"),
        _first_sample("capacity").alias("capacity"),
        _first_sample("SOH").alias("SOH"),
        F.abs(div(F.sum("charge_current"), F.sum(I) + EPS)).alias("coulombic_efficiency"),
        # cycle summary
        F.avg("capacity").alias("capacity_mean"),
        F.stddev_samp("capacity").alias("capacity_std"),
        F.avg("SOH").alias("SOH_mean"),
        F.stddev_samp("SOH").alias("SOH_std"),
        vm.alias("terminal_voltage_mean"),
        vs.alias("terminal_voltage_std"),
        vmin.alias("terminal_voltage_min"),
        vmax.alias("terminal_voltage_max"),
        F.avg(I).alias("terminal_current_mean"),
        F.stddev_samp(I).alias("terminal_current_std"),
        F.min(I).alias("terminal_current_min"),
        F.max(I).alias("terminal_current_max"),
        tm.alias("temperature_mean"),
        tmax.alias("temperature_max"),
        ts.alias("temperature_std"),
        # helpers for training sequences
        F.avg(T).alias("_mean_temp"),
    )
    return agg


FEATURE_COLUMNS = [
    "voltage_mean", "voltage_std", "voltage_max", "voltage_min", "voltage_range", "voltage_skew",
    "voltage_kurtosis", "voltage_efficiency", "voltage_stability", "charge_plateau",
    "current_mean", "current_std", "charge_time", "avg_internal_resistance", "max_internal_resistance",
    "current_integral", "temp_integral", "energy_delivered",
    "temp_mean", "temp_max", "temp_std", "temp_rise", "temp_stress",
    "avg_power", "max_power", "power_efficiency",
    "max_dV_dt", "mean_dV_dt", "max_dI_dt", "mean_dI_dt", "voltage_rate_stability",
    "capacity", "SOH", "capacity_retention", "coulombic_efficiency",
]

SUMMARY_COLUMNS = [
    "capacity_mean", "capacity_std", "SOH_mean", "SOH_std",
    "terminal_voltage_mean", "terminal_voltage_std", "terminal_voltage_min", "terminal_voltage_max",
    "terminal_current_mean", "terminal_current_std", "terminal_current_min", "terminal_current_max",
    "temperature_mean", "temperature_max", "temperature_std",
]

DEGRADATION_COLUMNS = [
    "capacity_degradation", "SOH_degradation", "capacity_ma", "SOH_ma",
    "capacity_degradation_rate", "SOH_degradation_rate", "voltage_stability_index", "temperature_stress",
]

CYCLE_TABLE_COLUMNS = KEYS + FEATURE_COLUMNS + SUMMARY_COLUMNS + DEGRADATION_COLUMNS


def _fade(m: str) -> tuple[F.Column, F.Column]:
    p1, p2 = F.col(f"_before_{m}"), F.col(f"_before2_{m}")
    deg = div(F.col(m) - p1, p1)
    prev_deg = div(p1 - p2, p2)
    return deg, deg - prev_deg


def _moving_average(m: str, w, n: int = 5) -> F.Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(m).over(frame) == n, F.avg(m).over(frame))


# Cycle-order windows look back at most 4 rows; each battery's cycles are
# windowed in blocks of this many cycle numbers, each block carrying the 4
# cycle rows before it, so a cell with a very long history spreads over tasks.
CYCLE_BLOCK = 1000
LOOKBACK = 4


def with_cycle_windows(agg: DataFrame) -> DataFrame:
    """Cycle-order columns: retention against cycle 1, fade and its rate,
    5-cycle moving averages and the two stability indices."""
    base = agg.filter(F.col("cycle") == 1).select("battery_id", F.col("capacity").alias("_base_capacity"))
    staged = with_halo(agg, "battery_id", ["cycle"], F.floor(F.col("cycle") / CYCLE_BLOCK).cast("long"), LOOKBACK)
    w = Window.partitionBy("battery_id", CHUNK).orderBy("cycle")
    faded = ["capacity_mean", "SOH_mean"]
    beside = with_neighbours(staged, w, faded).withColumns({f"_before2_{m}": F.lag(m, 2).over(w) for m in faded})
    cap_deg, cap_rate = _fade("capacity_mean")
    soh_deg, soh_rate = _fade("SOH_mean")
    windowed = beside.withColumns({
        "capacity_degradation": cap_deg,
        "SOH_degradation": soh_deg,
        "capacity_ma": _moving_average("capacity_mean", w),
        "SOH_ma": _moving_average("SOH_mean", w),
        "capacity_degradation_rate": cap_rate,
        "SOH_degradation_rate": soh_rate,
    }).filter(~F.col(HALO)).drop(HALO, CHUNK)
    return windowed.join(base, "battery_id", "left").withColumns({
        "capacity_retention": div(F.col("capacity"), F.col("_base_capacity")),
        "voltage_stability_index": div(F.col("terminal_voltage_std"), F.col("terminal_voltage_mean")),
        "temperature_stress": div(F.col("temperature_max") - F.col("temperature_mean"),
                                  F.col("temperature_std")),
    }).drop("_base_capacity")


def cycle_table(samples: DataFrame) -> DataFrame:
    """The 59-column cycle table (plus ``battery_id``) from the sample set.

    The per-cycle aggregate feeds three branches (the rows, their halo and
    the cycle-1 capacities), so it is checkpointed once to the shared folder
    instead of being recomputed from the samples by each branch.
    """
    shared_dir(samples.sparkSession)
    agg = cycle_aggregates(samples).checkpoint(eager=True)
    return with_cycle_windows(agg).select(*CYCLE_TABLE_COLUMNS)


def cycle_features(samples: DataFrame) -> DataFrame:
    """The 35 per-cycle features."""
    return cycle_table(samples).select(*KEYS, *FEATURE_COLUMNS)


def cycle_summary(samples: DataFrame) -> DataFrame:
    """Per-cycle means, deviations and extremes (15 columns); no cycle windows."""
    return cycle_aggregates(samples).select(*KEYS, *SUMMARY_COLUMNS)


def cycle_degradation(samples: DataFrame) -> DataFrame:
    """The summary plus fade, fade rate, moving averages and stability indices."""
    return cycle_table(samples).select(*KEYS, *SUMMARY_COLUMNS, *DEGRADATION_COLUMNS)


def time_derivative(samples: DataFrame) -> DataFrame:
    """Per-sample ``dV_dt`` and ``dI_dt``."""
    beside = with_neighbours(samples.select("battery_id", "seq", "cycle", t, V, I), sample_window(), [t, V, I], [t, V, I])
    return beside.select("battery_id", "seq", "cycle", t, _gradient(V).alias("dV_dt"), _gradient(I).alias("dI_dt"))


def sample_electricals(samples: DataFrame) -> DataFrame:
    """Per-sample power and internal-resistance estimate."""
    return electricals(samples).select("battery_id", "seq", "cycle", t, "power", "internal_resistance")


def cycle_detail(samples: DataFrame, cycles=(1,)) -> DataFrame:
    """Samples of the chosen cycle numbers, every battery, with their 1-based
    position in the cycle. The cycle filter is pushed to the scan."""
    w = sample_window()
    chosen = samples.filter(F.col("cycle").isin(list(cycles)))
    return chosen.select("battery_id", "cycle", "seq", F.row_number().over(w).alias("position"),
                         t, V, I, T)


def charge_throughput(samples: DataFrame) -> DataFrame:
    """Running (not time-weighted) sum of charge current through each cycle."""
    w = sample_window().rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("charge_current").over(w)
    return samples.select("battery_id", "cycle", "seq", t, V,
                          F.when(F.col("charge_current").isNotNull(), running)
                          .alias("cumulative_charge_current"))


def temperature_change(samples: DataFrame) -> DataFrame:
    """Change of mean temperature from the battery's previous existing cycle."""
    per_cycle = samples.groupBy(*KEYS).agg(F.avg(T).alias("temperature_mean"))
    w = cycle_window()
    return per_cycle.select(*KEYS, "temperature_mean",
                            (F.col("temperature_mean") - F.lag("temperature_mean").over(w))
                            .alias("temperature_change"))


def cycle_envelopes(samples: DataFrame) -> DataFrame:
    """Per-cycle envelopes for fade and thermal charts."""
    vm, vs = F.avg(V), F.stddev_samp(V)
    return samples.groupBy(*KEYS).agg(
        F.avg("capacity").alias("capacity_mean"),
        (F.avg("SOH") * 100.0).alias("soh_pct_mean"),
        F.min(T).alias("temp_min"),
        F.avg(T).alias("temp_mean"),
        F.max(T).alias("temp_max"),
        vm.alias("voltage_mean"),
        (vm + vs).alias("voltage_upper"),
        (vm - vs).alias("voltage_lower"),
        F.avg(I).alias("current_mean"),
    )


def overview_kpis(samples: DataFrame) -> DataFrame:
    """Per-battery overview: cycles seen, means, and correlation with SOH."""
    from cellspark.functions.exprs import guarded_corr
    return samples.groupBy("battery_id").agg(
        F.count_distinct("cycle").alias("cycle_count"),
        F.avg("SOH").alias("soh_mean"),
        F.avg("capacity").alias("capacity_mean"),
        F.avg(T).alias("temperature_mean"),
        guarded_corr("capacity", "SOH").alias("corr_capacity_soh"),
        guarded_corr(T, "SOH").alias("corr_temperature_soh"),
        guarded_corr(V, "SOH").alias("corr_voltage_soh"),
        guarded_corr(I, "SOH").alias("corr_current_soh"),
    )


def training_sequences(samples: DataFrame, length: int = 10) -> DataFrame:
    """Sequences of the previous ``length`` cycles, labelled with this cycle's
    first capacity and SOH; one row per cycle with that many predecessors."""
    agg = cycle_aggregates(samples)
    w = cycle_window()
    battery = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base_cap = F.max(F.when(F.col("cycle") == 1, F.col("capacity"))).over(battery)
    base_v = F.max(F.when(F.col("cycle") == 1, F.col("voltage_mean"))).over(battery)
    step = F.struct(
        F.col("cycle"),
        F.col("voltage_mean").alias("mean_voltage"),
        F.col("current_mean").alias("mean_current"),
        F.col("_mean_temp").alias("mean_temp"),
        F.col("capacity"),
        F.col("SOH"),
        div(F.col("capacity"), base_cap).alias("capacity_retention"),
        div(F.col("voltage_mean"), base_v).alias("voltage_retention"),
    )
    stepped = agg.withColumn("_step", step)
    frame = w.rowsBetween(-length, -1)
    seq = stepped.withColumn("steps", F.collect_list("_step").over(frame))
    return (seq.filter(F.size("steps") == length)
            .select("battery_id", F.col("cycle").alias("target_cycle"), "steps",
                    F.col("capacity").alias("target_capacity"), F.col("SOH").alias("target_SOH")))
