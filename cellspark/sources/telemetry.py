"""Readers for the three telemetry tables, with fixed schemas.

Columns are bound by name; NaN in a measure becomes NULL. Exact repeats
(re-sent uploads or redelivered feed messages) are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.functions.exprs import nan_to_null

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("battery_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("terminal_voltage", T.DoubleType()),
    T.StructField("terminal_current", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("charge_current", T.DoubleType()),
    T.StructField("charge_voltage", T.DoubleType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("SOH", T.DoubleType()),
])

READING_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("battery_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("terminal_voltage", T.DoubleType()),
    T.StructField("terminal_current", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("charge_current", T.DoubleType()),
    T.StructField("charge_voltage", T.DoubleType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("cycle", T.IntegerType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("battery_id", T.LongType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("known", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("inspector", T.StringType()),
    T.StructField("note", T.StringType()),
])

MEASURES = ["terminal_voltage", "terminal_current", "temperature", "charge_current",
            "charge_voltage", "capacity", "SOH"]
READING_MEASURES = ["terminal_voltage", "terminal_current", "temperature", "charge_current",
                    "charge_voltage", "capacity"]


# Stored bytes that go to one task: some 400,000 samples.
TASK_BYTES = 8 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def task_count(spark: SparkSession, path: str) -> int:
    """How many tasks to deal a stored table's rows to, so that each task's share stays the same as the table grows."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read with an explicit schema; CSV must carry a header row."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_measurements(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, MEASUREMENT_SCHEMA, fmt)


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, READING_SCHEMA, fmt)


def read_cycle_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, LABEL_SCHEMA, fmt)


def normalise_measures(df: DataFrame, measures=None) -> DataFrame:
    """NaN to NULL in the given double columns (default: every double)."""
    if measures is None:
        measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({m: nan_to_null(m) for m in measures if m in df.columns})


def split_placeable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate samples that can be placed in a cycle from those that cannot.

    Returns ``(placeable, quarantine)``; the quarantine carries a ``reason``:
    'no_cycle' when the cycle number is missing, else 'no_time'.
    """
    reason = (F.when(F.col("cycle").isNull(), F.lit("no_cycle"))
              .when(F.col("time").isNull(), F.lit("no_time")))
    placeable = raw.filter(F.col("cycle").isNotNull() & F.col("time").isNotNull())
    quarantine = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return placeable, quarantine


def deal_by_cycle(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows hashed on battery and cycle over ``tasks`` tasks, or as many as the session's settings give."""
    return rows.repartition(*([tasks] if tasks else []), "battery_id", "cycle")


def sample_set(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """The sample set every per-cycle operator starts from.

    NaN read as NULL, rows without cycle or time left out, and repeats of a
    ``seq`` counted once. Repeats carry the same battery and cycle, so the
    de-duplication is keyed by ``(battery_id, cycle, seq)``: that shuffle is
    hash-partitioned on the battery and cycle, which the per-cycle windows and
    aggregates downstream reuse without another exchange. ``tasks`` sets over
    how many tasks (see ``task_count``).
    """
    placeable, _ = split_placeable(normalise_measures(raw))
    return deal_by_cycle(placeable, tasks).dropDuplicates(["battery_id", "cycle", "seq"])


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Live readings with NaN read as NULL and redelivered messages counted once.

    The de-duplication hashes on (battery_id, reading_id), so a battery that
    sends a tenth of the feed still spreads over all tasks; per-battery
    windows re-partition by battery and day chunk afterwards.
    """
    return normalise_measures(raw, READING_MEASURES).dropDuplicates(["battery_id", "reading_id"])


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """Per (battery_id, cycle): the latest decided inspection verdict.

    Undecided rows (NULL ``known``) are ignored; ties on ``labeled_at`` go to
    the larger ``label_id``. Adds ``n_verdicts``, the count of decided rows.
    """
    decided = labels.filter(F.col("known").isNotNull())
    return (decided.groupBy("battery_id", "cycle")
            .agg(F.max_by(F.struct("known", "labeled_at"), F.struct("labeled_at", "label_id")).alias("v"),
                 F.count(F.lit(1)).alias("n_verdicts"))
            .select("battery_id", "cycle", F.col("v.known").alias("known"),
                    F.col("v.labeled_at").alias("labeled_at"), "n_verdicts"))
