"""Splits, spaced selections and seeded samples of cycle rows and samples.

Random choices hash the row key with a seed, so they depend only on the key
and the seed and never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform_hash(seed: int, *cols) -> F.Column:
    """A deterministic uniform value in [0, 1) from the key columns and seed."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


# Cycle numbers that one task ranks at a time.
BLOCK_CYCLES = 1000


def with_ranks(table: DataFrame, block_cycles: int | None = None) -> DataFrame:
    """Adds ``_rank``, a row's place (from 1) in its battery's cycle order, and ``_n``, the battery's rows.

    Rows are ranked within blocks of cycle numbers, and the rows before each block
    are added from the blocks' counts, so a battery of any length spreads over tasks.
    """
    blocks = table.withColumn("_block", F.floor(F.col("cycle") / (block_cycles or BLOCK_CYCLES)))
    by_battery = Window.partitionBy("battery_id")
    before = F.sum("_size").over(by_battery.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    sizes = (blocks.groupBy("battery_id", "_block").agg(F.count(F.lit(1)).alias("_size"))
             .withColumns({"_before": F.coalesce(before, F.lit(0)), "_n": F.sum("_size").over(by_battery)})
             .select(F.col("battery_id").alias("_id"), F.col("_block").alias("_b"), "_before", "_n"))
    rank = F.row_number().over(Window.partitionBy("battery_id", "_block").orderBy("cycle"))
    return (blocks.withColumn("_rank", rank)
            .join(sizes, F.col("battery_id").eqNullSafe(F.col("_id")) & F.col("_block").eqNullSafe(F.col("_b")))
            .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_id", "_b", "_block", "_before"))


def with_temporal_split(cycle_table: DataFrame, train_size: float = 0.8) -> DataFrame:
    """The table with a ``split`` column: the earliest ``floor(train_size * n)`` cycles of each battery train, the rest test."""
    first = F.col("_rank") <= F.floor(F.lit(float(train_size)) * F.col("_n"))
    return with_ranks(cycle_table).withColumn("split", F.when(first, "train").otherwise("test")).drop("_rank", "_n")


def temporal_split(cycle_table: DataFrame, train_size: float = 0.8) -> DataFrame:
    """Each cycle's part in the same split, without the other columns."""
    return with_temporal_split(cycle_table.select("battery_id", "cycle"), train_size)


def random_split_column(seed: int = 42, test_share: float = 0.2, validation_share: float = 0.2,
                        keys=("battery_id", "cycle")) -> F.Column:
    """'test' with probability ``test_share``; of the rest, 'validation' with
    probability ``validation_share``; else 'train'."""
    u = uniform_hash(seed, *keys)
    cut = test_share + (1.0 - test_share) * validation_share
    return (F.when(u < test_share, F.lit("test"))
            .when(u < cut, F.lit("validation"))
            .otherwise(F.lit("train")))


def random_split(cycle_table: DataFrame, seed: int = 42, test_share: float = 0.2,
                 validation_share: float = 0.2) -> DataFrame:
    return cycle_table.select("battery_id", "cycle",
                              random_split_column(seed, test_share, validation_share).alias("split"))


def spaced_cycles(cycle_table: DataFrame, parts: int = 5) -> DataFrame:
    """Every ``max(1, n // parts)``-th distinct cycle of each battery, from the first."""
    ranked = with_ranks(cycle_table.select("battery_id", "cycle").distinct())
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / parts))
    return ranked.filter((F.col("_rank") - 1) % step == 0).select("battery_id", "cycle", F.col("_rank").cast("int").alias("rank"))


def sample_rows(samples: DataFrame, n: int = 1000, seed: int = 42, key: str = "seq") -> DataFrame:
    """A uniform random subset of ``min(n, N)`` rows without replacement.

    Rows are ranked by a seeded hash of their key and the first ``n`` kept;
    Spark plans this as a per-partition top-n and one small merge, so no
    partition ever holds more than ``n`` candidate rows.
    """
    return (samples.withColumn("_u", F.xxhash64(F.lit(int(seed)), F.col(key)))
            .orderBy("_u", key).limit(n).drop("_u"))
