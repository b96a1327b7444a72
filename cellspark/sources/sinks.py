"""Writers for tables and reports.

Every write replaces its target (``overwrite``), so rerunning a job never
appends duplicates. Reading a written Parquet table back returns the same
rows, names and types.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> str:
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return the table read back.

    The reread cuts the lineage: later jobs start from the files, not from a
    replay of every upstream stage.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def read_cycle_table(spark: SparkSession, path: str, types: StructType) -> DataFrame:
    """A cycle table stored as headered CSV, bound by column names in any order.

    ``types`` gives the known columns' types. Others are kept as text, and known
    ones that the file lacks stay absent; but cleaning and training need cycle,
    SOH and capacity, so a file without one of them is refused.
    """
    stored = spark.read.option("header", True).csv(path)
    missing = [c for c in ("cycle", "SOH", "capacity") if c not in stored.columns]
    if missing:
        raise ValueError(f"the cycle table at {path} lacks {', '.join(missing)}")
    known = {f.name: f.dataType for f in types.fields}
    return stored.select(*[F.col(f"`{c}`").cast(known[c]).alias(c) if c in known else F.col(f"`{c}`") for c in stored.columns])


def write_json_documents(df: DataFrame, path: str) -> str:
    """Write a long-form report as JSON lines."""
    df.write.mode("overwrite").json(path)
    return path


def long_form(df: DataFrame, section: str, feature_col, metrics: list[str]) -> DataFrame:
    """Unpivot metric columns into (section, feature, metric, value) rows."""
    feature = F.col(feature_col).cast("string") if isinstance(feature_col, str) else feature_col
    stacked = df.select(feature.alias("feature"),
                        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                     F.col(m).cast("double").alias("value"))
                                            for m in metrics])).alias("kv"))
    return stacked.select(F.lit(section).alias("section"), F.coalesce("feature", F.lit("")).alias("feature"),
                          F.col("kv.metric").alias("metric"), F.col("kv.value").alias("value"))


def if_saved(read: Callable[[], T]) -> T | None:
    """What ``read`` returns, or None if nothing lies at its path; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
