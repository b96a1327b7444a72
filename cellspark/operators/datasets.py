"""Model-ready datasets built from the cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.functions.correlation import pairwise_corr
from cellspark.operators.splits import with_temporal_split
from cellspark.session import shared_dir

TARGETS = ("SOH", "capacity")


def fit_train_scaler(table: DataFrame, features, split_col: str = "split") -> dict:
    """Mean and population deviation of each feature over training rows
    (deviation 0 uses 1)."""
    train = table.filter(F.col(split_col) == "train")
    r = train.agg(*[F.avg(c).alias(f"m|{c}") for c in features],
                  *[F.stddev_pop(c).alias(f"s|{c}") for c in features]).first().asDict()
    params = {}
    for c in features:
        s = r[f"s|{c}"]
        params[c] = (r[f"m|{c}"], 1.0 if s is None or s == 0 else float(s))
    return params


def scaler_table(spark: SparkSession, params: dict) -> DataFrame:
    return spark.createDataFrame([(c, m, s) for c, (m, s) in params.items()],
                                 "feature string, mean double, scale double")


def prediction_dataset(spark: SparkSession, table: DataFrame, train_size: float = 0.8,
                       min_abs_r: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Temporal split, features standardised on training rows, and features
    kept by their correlation with SOH on training rows.

    Returns the long-form dataset (battery_id, cycle, feature, split, value,
    SOH, capacity) and the scaling parameter table.
    """
    shared_dir(spark)
    split = with_temporal_split(table, train_size)
    features = [c for c in table.columns if c not in ("battery_id", "cycle") + TARGETS]
    params = fit_train_scaler(split, features)
    scaled = split.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) if m is not None else F.col(c).cast("double")
                                for c, (m, s) in params.items()}).checkpoint(eager=True)
    train = scaled.filter(F.col("split") == "train")
    r = pairwise_corr(train, ["SOH"] + features, [("SOH", c) for c in features]).collect()
    kept = [row["column_b"] for row in r if row["r"] is not None and abs(row["r"]) > min_abs_r]
    kept = [c for c in features if c in set(kept)]
    if kept:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                    for c in kept]))
        long = scaled.select("battery_id", "cycle", "split", "SOH", "capacity", pairs.alias("kv"))
        out = long.select("battery_id", "cycle", F.col("kv.feature").alias("feature"), "split",
                          F.col("kv.value").alias("value"), "SOH", "capacity")
    else:
        out = spark.createDataFrame([], "battery_id bigint, cycle int, feature string, split string, value double, "
                                        "SOH double, capacity double")
    return out, scaler_table(spark, params)
