"""Fleet health, splits and sampling jobs over the cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.operators import cycles, health, splits
from cellspark.plans.cycle_jobs import samples
from cellspark.sources import telemetry as tel


def cycle_table_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle table as a lazy plan, for single-pass jobs."""
    return cycles.cycle_table(samples(spark, data_dir))


def health_status(spark, data_dir, soh_scale: float = 1.0):
    return health.health_status(cycle_table_plan(spark, data_dir), soh_scale)


def battery_fade_status(spark, data_dir):
    return health.battery_fade_status(cycle_table_plan(spark, data_dir))


def soh_trend_band(spark, data_dir):
    return health.soh_trend_band(cycle_table_plan(spark, data_dir))


def fleet_attention_list(spark, data_dir):
    return health.fleet_attention_list(cycle_table_plan(spark, data_dir))


def capacity_temperature_fit(spark, data_dir):
    return health.capacity_temperature_fit(cycles.cycle_summary(samples(spark, data_dir)))


def temporal_split(spark, data_dir, train_size: float = 0.8):
    return splits.temporal_split(cycle_table_plan(spark, data_dir), train_size)


def random_split(spark, data_dir, seed: int = 42):
    return splits.random_split(cycle_table_plan(spark, data_dir), seed)


def spaced_cycles(spark, data_dir):
    return splits.spaced_cycles(cycle_table_plan(spark, data_dir))


def sample_rows(spark, data_dir, n: int = 1000, seed: int = 42):
    return splits.sample_rows(samples(spark, data_dir), n, seed)


def attach_labels(spark, data_dir):
    """Each cycle's latest decided inspection verdict and its verdict count."""
    from pyspark.sql import functions as F
    labels = tel.read_cycle_labels(spark, tel.table_path(data_dir, "cycle_labels"))
    verdicts = tel.latest_verdicts(labels)
    table = cycle_table_plan(spark, data_dir).select("battery_id", "cycle")
    return (table.join(verdicts, ["battery_id", "cycle"], "left")
            .select("battery_id", "cycle", "known", "labeled_at",
                    F.coalesce("n_verdicts", F.lit(0)).cast("bigint").alias("n_verdicts")))


def replacement_forecast(spark, data_dir):
    """When to replace each battery, in cycles and days."""
    logged = samples(spark, data_dir)
    starts = logged.groupBy("battery_id", "cycle").agg(F.min("event_time").alias("started_at"))
    return health.replacement_forecast(cycles.cycle_table(logged), starts)
