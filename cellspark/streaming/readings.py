"""Streaming acceptance of live readings, their features and alerts.

Readings are taken in order of arrival. One that is not later, by (event_time,
reading_id), than the last accepted reading of its battery is a redelivery or a
late arrival and is dropped. So the result depends on the order of the feed, not
on how it is cut into micro-batches. State holds each battery's last accepted
readings, as many as a feature looks back on, and a restart from the checkpoint
goes on from there.
"""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, StructField, StructType

from cellspark.functions.halo import CHUNK, HALO
from cellspark.operators import live
from cellspark.session import ship_package
from cellspark.sources.telemetry import READING_MEASURES, READING_SCHEMA, normalise_measures

COLUMNS = [f.name for f in READING_SCHEMA.fields]
LOOK_BACK = live.HISTORY - 1
WITH_HALO = StructType([*READING_SCHEMA.fields, StructField(HALO, BooleanType())])


def accept_in_order(readings: pd.DataFrame, last: tuple | None) -> pd.DataFrame:
    """One battery's readings that are later than all accepted before them, in order of arrival."""
    ordered = readings.sort_values(["received_at", "event_time", "reading_id"], kind="stable")
    kept = []
    for at, position in enumerate(zip(ordered["event_time"], ordered["reading_id"])):
        if last is None or position > last:
            kept.append(at)
            last = position
    return ordered.iloc[kept]


def _accept(key, batches, state):
    before = pickle.loads(state.get[0]) if state.exists else None
    new = pd.concat(list(batches), ignore_index=True)[COLUMNS]
    last = None if before is None else (before["event_time"].iloc[-1], before["reading_id"].iloc[-1])
    accepted = accept_in_order(new, last)
    if accepted.empty:
        return
    known = accepted if before is None else pd.concat([before, accepted], ignore_index=True)
    state.update((pickle.dumps(known.tail(LOOK_BACK).reset_index(drop=True)),))
    if before is not None:
        yield before.assign(**{HALO: True})
    yield accepted.assign(**{HALO: False})


def with_history(stream: DataFrame) -> DataFrame:
    """The accepted readings of a stream (NaN read as NULL), each batch with the
    up to 19 readings before it, which are marked in ``_halo``."""
    ship_package(stream.sparkSession)
    clean = normalise_measures(stream, READING_MEASURES)
    return clean.groupBy("battery_id").applyInPandasWithState(
        _accept, WITH_HALO, "readings binary", "append", GroupStateTimeout.NoTimeout)


def accepted_readings(stream: DataFrame) -> DataFrame:
    return with_history(stream).filter(~F.col(HALO)).drop(HALO)


def _source(spark: SparkSession, source_dir: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def run_live_features(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Append the 88 live features of every accepted reading to the table at ``sink_dir``.

    Runs until the files in ``source_dir`` are consumed. Each micro-batch has a
    folder of its own, which a batch repeated after a stop writes again, so that
    every reading is there once.
    """
    def features(batch: DataFrame, number: int) -> None:
        made = live.chunked_feature_vector(batch.withColumn(CHUNK, F.lit(0)))
        made.write.mode("overwrite").parquet(f"{sink_dir}/batch={number}")

    (with_history(_source(spark, source_dir, max_files_per_trigger)).writeStream.foreachBatch(features)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(sink_dir).drop("batch")


ALERT_COLUMNS = ["reading_id", "battery_id", "event_time", "warnings", "capacity_status", "recommendations"]


def alert_columns(readings: DataFrame) -> DataFrame:
    """Warnings, capacity status and advice codes of each reading."""
    return readings.select(
        "reading_id", "battery_id", "event_time",
        live.warning_messages().alias("warnings"),
        live.capacity_label(F.col("capacity")).alias("capacity_status"),
        live.advice_codes(live.relative_capacity_soh()).alias("recommendations"))


def run_reading_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Run the alert stream over the files present in ``source_dir`` until
    they are consumed, appending alerts to the Parquet table at ``sink_dir``.

    Re-running with the same checkpoint resumes where the last run stopped;
    the file sink's commit log keeps every accepted reading exactly once.
    """
    alerts = alert_columns(accepted_readings(_source(spark, source_dir, max_files_per_trigger)))
    query = (alerts.writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink_dir)


def batch_reading_alerts(readings: DataFrame) -> DataFrame:
    """The batch form of the alert stream, for a whole readings table
    delivered in one piece: accepted readings are the distinct ones."""
    return alert_columns(readings)
