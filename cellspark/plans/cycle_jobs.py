"""Jobs from the raw telemetry folder to samples and the cycle table.

Each job takes the session and the folder holding ``measurements.parquet``
(and, where used, ``readings.parquet`` and ``cycle_labels.parquet``) and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellspark.operators import cycles
from cellspark.session import fresh_path, output_path
from cellspark.sources import sinks
from cellspark.sources import telemetry as tel


def raw_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tel.read_measurements(spark, tel.table_path(data_dir, "measurements"))


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample set: NaN as NULL, placeable rows only, repeats once."""
    return tel.sample_set(raw_measurements(spark, data_dir), tel.task_count(spark, tel.table_path(data_dir, "measurements")))


def cycle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle table, checkpointed to the shared folder.

    Downstream jobs make several passes over it (quantile fences, scalers,
    correlation matrices), so the lineage back to the samples is cut once.
    """
    output_path(spark)  # make sure the checkpoint folder is registered
    return cycles.cycle_table(samples(spark, data_dir)).checkpoint(eager=True)


def ingest_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw samples with the fixed schema, normalise, de-duplicate,
    quarantine unplaceable rows, write the sample table and return it.

    Writes ``samples/`` and ``quarantine/`` (with a ``reason``) below
    ``out_dir``; a rerun replaces both.
    """
    out_dir = out_dir or fresh_path(spark, "ingest")
    raw = tel.normalise_measures(raw_measurements(spark, data_dir))
    placeable, quarantine = tel.split_placeable(raw)
    tasks = tel.task_count(spark, tel.table_path(data_dir, "measurements"))
    sample_table = tel.deal_by_cycle(placeable, tasks).dropDuplicates(["battery_id", "cycle", "seq"])
    sinks.write_table(quarantine.dropDuplicates(), f"{out_dir}/quarantine")
    return sinks.write_and_reload(spark, sample_table, f"{out_dir}/samples")


def build_cycle_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Samples to the 59-column cycle table, written as Parquet and read back."""
    out_path = out_path or fresh_path(spark, "cycle_table")
    table = cycles.cycle_table(samples(spark, data_dir))
    return sinks.write_and_reload(spark, table, out_path)


def sample_electricals(spark, data_dir):
    return cycles.sample_electricals(samples(spark, data_dir))


def time_derivative(spark, data_dir):
    return cycles.time_derivative(samples(spark, data_dir))


def _cycle_cols(spark, data_dir, cols):
    return cycles.cycle_table(samples(spark, data_dir)).select(*cycles.KEYS, *cols)


def cycle_voltage(spark, data_dir):
    return _cycle_cols(spark, data_dir, ["voltage_mean", "voltage_std", "voltage_max", "voltage_min",
                                         "voltage_range", "voltage_skew", "voltage_kurtosis",
                                         "voltage_efficiency", "voltage_stability", "charge_plateau"])


def cycle_current(spark, data_dir):
    return cycles.cycle_aggregates(samples(spark, data_dir)).select(
        *cycles.KEYS, "current_mean", "current_std", "charge_time",
        "avg_internal_resistance", "max_internal_resistance")


def cycle_thermal(spark, data_dir):
    return cycles.cycle_aggregates(samples(spark, data_dir)).select(
        *cycles.KEYS, "temp_mean", "temp_max", "temp_std", "temp_rise", "temp_stress")


def cycle_power(spark, data_dir):
    return cycles.cycle_aggregates(samples(spark, data_dir)).select(
        *cycles.KEYS, "avg_power", "max_power", "power_efficiency")


def cycle_integrals(spark, data_dir):
    return cycles.cycle_aggregates(samples(spark, data_dir)).select(
        *cycles.KEYS, "current_integral", "temp_integral", "energy_delivered")


def cycle_differentials(spark, data_dir):
    return cycles.cycle_aggregates(samples(spark, data_dir)).select(
        *cycles.KEYS, "max_dV_dt", "mean_dV_dt", "max_dI_dt", "mean_dI_dt", "voltage_rate_stability")


def cycle_health(spark, data_dir):
    return _cycle_cols(spark, data_dir, ["capacity", "SOH", "capacity_retention", "coulombic_efficiency"])


def cycle_features(spark, data_dir):
    return cycles.cycle_features(samples(spark, data_dir))


def cycle_summary(spark, data_dir):
    return cycles.cycle_summary(samples(spark, data_dir))


def cycle_degradation(spark, data_dir):
    return cycles.cycle_degradation(samples(spark, data_dir))


def cycle_detail(spark, data_dir, cycle_numbers=(1,)):
    return cycles.cycle_detail(samples(spark, data_dir), cycle_numbers)


def charge_throughput(spark, data_dir):
    return cycles.charge_throughput(samples(spark, data_dir))


def temperature_change(spark, data_dir):
    return cycles.temperature_change(samples(spark, data_dir))


def cycle_envelopes(spark, data_dir):
    return cycles.cycle_envelopes(samples(spark, data_dir))


def overview_kpis(spark, data_dir):
    return cycles.overview_kpis(samples(spark, data_dir))


def training_sequences(spark, data_dir, length: int = 10):
    return cycles.training_sequences(samples(spark, data_dir), length)
