"""Cleaning of the cycle table: fill gaps, fence outliers, scale, validate.

Per-battery fills are window passes over cycle order; pooled statistics
(medians, quartiles, means, deviations) are fitted once over the whole table
and kept as small parameter tables, so that the same fit can be applied
unchanged to new data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.functions.groups import CLEANING_GROUPS, FENCE_K, MOVING_AVERAGES, REQUIRED_COLUMNS, present
from cellspark.functions.quantiles import column_quantiles

INTERPOLATED_GROUPS = ("voltage", "current", "temperature")
Z_SCORED_GROUPS = ("voltage", "current", "temperature", "degradation")
ROBUST_GROUP = "efficiency"


def _forward():
    return Window.partitionBy("battery_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)


def _backward():
    # a reversed running frame: "next non-NULL" in linear time
    return Window.partitionBy("battery_id").orderBy(F.desc("cycle")).rowsBetween(Window.unboundedPreceding, 0)


def _with_known(table: DataFrame, columns) -> DataFrame:
    """Adds ``_last_x`` and ``_next_x``, the nearest known values at or before and at or after a row.

    As columns of their own they are looked up once, however often a formula uses them.
    """
    return table.withColumns({f"_{side}_{c}": F.last(c, ignorenulls=True).over(w)
                              for side, w in (("last", _forward()), ("next", _backward())) for c in columns})


def _interpolate(c: str) -> F.Column:
    x, pos = F.col(c), F.col("_pos")
    pv, pp, nv, np_ = (F.col(name) for name in (f"_last_{c}", f"_last_at_{c}", f"_next_{c}", f"_next_at_{c}"))
    between = pv + (nv - pv) * (pos - pp) / (np_ - pp)
    return (F.when(x.isNotNull(), x)
            .when(pv.isNotNull() & nv.isNotNull(), between)
            .when(pv.isNotNull(), pv)
            .otherwise(nv))


def _ffill_bfill(c: str) -> F.Column:
    return F.coalesce(c, f"_last_{c}", f"_next_{c}")


def interpolated_columns(table: DataFrame) -> list[str]:
    cols = []
    for g in INTERPOLATED_GROUPS:
        cols += present(table.columns, CLEANING_GROUPS[g])
    return list(dict.fromkeys(cols))


def fill_cycle_gaps(table: DataFrame) -> DataFrame:
    """Fill NULLs: linear interpolation in row position per battery for the
    voltage, current and temperature groups (ends copy the nearest value),
    then pooled medians for the efficiency group, then forward/backward fill
    per battery for the degradation group and the moving averages.

    One pass finds the columns that have NULLs; the others are left as they are."""
    lines, eff = interpolated_columns(table), present(table.columns, CLEANING_GROUPS[ROBUST_GROUP])
    ffill = present(table.columns, CLEANING_GROUPS["degradation"] + MOVING_AVERAGES)
    filled = table.withColumns({c: F.col(c).cast("double") for c in dict.fromkeys(lines + eff)})
    grouped = list(dict.fromkeys(lines + ffill + eff))
    gaps = table.agg(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()).alias(c) for c in grouped]).first()
    lines, ffill, eff = ([c for c in cols if gaps[c]] for cols in (lines, ffill, eff))
    if lines or ffill:
        pos = F.row_number().over(Window.partitionBy("battery_id").orderBy("cycle")).cast("double")
        placed = filled.withColumn("_pos", pos).withColumns({f"at_{c}": F.when(F.col(c).isNotNull(), F.col("_pos")) for c in lines})
        known = _with_known(placed, [*lines, *ffill, *(f"at_{c}" for c in lines)])
        filled = known.withColumns({c: _interpolate(c) for c in lines} | {c: _ffill_bfill(c) for c in ffill})
    medians = column_quantiles(filled, eff, [0.5])
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c][0]).cast("double")) for c in eff})
    return filled.select(*table.columns)


def outlier_rounds(table: DataFrame, groups=None) -> tuple[DataFrame, list[dict]]:
    """Keep rows inside the interquartile fences of every column of a group,
    group after group; each round's quartiles use the previous survivors.

    Returns the survivors and one report entry per round. Each round's fences
    become literals in the filter, so the plan grows by one filter per round.
    """
    groups = groups or list(CLEANING_GROUPS)
    survivors = table
    remaining = table.count()
    report = []
    for g in groups:
        cols = present(table.columns, CLEANING_GROUPS[g])
        if not cols:
            report.append({"group": g, "removed": 0, "remaining": remaining})
            continue
        k = FENCE_K[g]
        qs = column_quantiles(survivors, cols, [0.25, 0.75])
        conds = []
        for c in cols:
            q25, q75 = qs[c]
            if q25 is None:
                conds.append(F.lit(False))
                continue
            iqr = q75 - q25
            conds.append(F.col(c).between(F.lit(q25 - k * iqr), F.lit(q75 + k * iqr)))
        survivors = survivors.filter(reduce(lambda a, b: a & b, conds))
        left = survivors.count()
        report.append({"group": g, "removed": remaining - left, "remaining": left})
        remaining = left
    return survivors, report


def remove_outlier_cycles(table: DataFrame) -> DataFrame:
    return outlier_rounds(table)[0]


PARAMETER_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


def zscore_columns(table: DataFrame, groups=Z_SCORED_GROUPS) -> list[str]:
    cols = []
    for g in groups:
        cols += present(table.columns, CLEANING_GROUPS[g])
    cols = [c for c in dict.fromkeys(cols) if c not in REQUIRED_COLUMNS]
    return cols


def fit_scaler(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Fit the cycle-table scaler as a parameter table.

    Step 1: z-scores (mean, population deviation; deviation 0 uses 1) for the
    voltage, current, temperature and degradation groups. Step 2: median/IQR
    scaling (IQR 0 uses 1) for the efficiency group, fitted after step 1.
    """
    zcols = zscore_columns(table)
    rows = []
    if zcols:
        stats = table.agg(*[F.avg(c).alias(f"m_{c}") for c in zcols],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in zcols]).first()
        for c in zcols:
            s = stats[f"s_{c}"]
            rows.append((c, "zscore", 1, stats[f"m_{c}"], 1.0 if s is None or s == 0 else float(s)))
    step1 = apply_scaler(table, spark.createDataFrame(rows, PARAMETER_SCHEMA))
    rcols = [c for c in present(table.columns, CLEANING_GROUPS[ROBUST_GROUP]) if c not in REQUIRED_COLUMNS]
    qs = column_quantiles(step1, rcols, [0.25, 0.5, 0.75])
    for c in rcols:
        q25, med, q75 = qs[c]
        iqr = None if q25 is None else q75 - q25
        rows.append((c, "robust", 2, med, 1.0 if not iqr else float(iqr)))
    return spark.createDataFrame(rows, PARAMETER_SCHEMA)


def apply_scaler(table: DataFrame, params: DataFrame) -> DataFrame:
    """Apply a stored parameter table; its rows become literals of the plan."""
    out = table
    for step in (1, 2):
        rows = [r for r in params.collect() if r["step"] == step and r["column_name"] in table.columns]
        if rows:
            out = out.withColumns({r["column_name"]: (F.col(r["column_name"]) - F.lit(r["center"])) / F.lit(r["scale"])
                                   for r in rows})
    return out


def scale_cycle_features(spark: SparkSession, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    params = fit_scaler(spark, table)
    return apply_scaler(table, params), params


VALIDATION_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])


class ValidationError(ValueError):
    """A cleaned table still holds NULLs where training needs values."""


def validate_cycle_table(spark: SparkSession, table: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (check, column) with violations: NULLs per column, absent
    required columns, SOH outside [0, 100], negative capacity. Empty means
    valid. ``strict`` raises on NULLs in grouped or required columns."""
    cols = table.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in cols]
    if "SOH" in cols:
        aggs.append(F.count_if((F.col("SOH") < 0) | (F.col("SOH") > 100)).alias("soh_range:SOH"))
    if "capacity" in cols:
        aggs.append(F.count_if(F.col("capacity") < 0).alias("negative_capacity:capacity"))
    counts = table.agg(*aggs).first().asDict()
    rows = [(k.split(":", 1)[0], k.split(":", 1)[1], int(v)) for k, v in counts.items() if v]
    rows += [("missing_column", c, 1) for c in REQUIRED_COLUMNS if c not in cols]
    if strict:
        guarded = set(REQUIRED_COLUMNS)
        for g in CLEANING_GROUPS.values():
            guarded.update(g)
        bad = [r for r in rows if r[0] == "null" and r[1] in guarded]
        if bad:
            raise ValidationError(f"NULLs in required or grouped columns: {bad}")
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)
