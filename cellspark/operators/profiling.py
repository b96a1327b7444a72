"""Profiles, audits and distribution summaries of a cycle table.

Every report is a small DataFrame computed by one or a few aggregation
passes over the table; per-column results are unpivoted into long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.functions.correlation import pairwise_corr
from cellspark.functions.exprs import SQRT_2PI
from cellspark.functions.groups import PROFILE_GROUPS, SOH_FEATURES, profile_groups_of, present
from cellspark.functions.quantiles import column_quantiles, exact_quantiles, to_long

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(table: DataFrame, exclude=("battery_id",)) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def table_profile(spark: SparkSession, table: DataFrame) -> DataFrame:
    rows = table.count()
    cols = table.schema.fields
    data = [(f.name, i + 1, f.dataType.simpleString(), rows, len(cols), profile_groups_of(f.name))
            for i, f in enumerate(cols)]
    return spark.createDataFrame(data, "column_name string, position int, data_type string, row_count bigint, "
                                       "column_count int, groups array<string>")


def null_counts(table: DataFrame) -> tuple[int, dict]:
    r = table.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first().asDict()
    return r.pop("__rows"), r


def missing_profile(spark: SparkSession, table: DataFrame) -> DataFrame:
    rows, nulls = null_counts(table)
    data = [(c, int(v), 100.0 * v / rows) for c, v in nulls.items() if v]
    return spark.createDataFrame(data, "column_name string, null_count bigint, null_pct double")


DESCRIBE_SCHEMA = ("group_name string, column_name string, count bigint, mean double, std double, min double, "
                   "q25 double, q50 double, q75 double, max double")


def describe_columns(table: DataFrame, columns) -> dict:
    """count, mean, sample std, min, quartiles and max of each column."""
    if not columns:
        return {}
    agg = table.agg(*[F.count(c).alias(f"n|{c}") for c in columns],
                    *[F.avg(c).alias(f"mean|{c}") for c in columns],
                    *[F.stddev_samp(c).alias(f"std|{c}") for c in columns],
                    *[F.min(F.col(c).cast("double")).alias(f"min|{c}") for c in columns],
                    *[F.max(F.col(c).cast("double")).alias(f"max|{c}") for c in columns]).first().asDict()
    qs = column_quantiles(table, columns, [0.25, 0.5, 0.75])
    return {c: (agg[f"n|{c}"], agg[f"mean|{c}"], agg[f"std|{c}"], agg[f"min|{c}"], *qs[c], agg[f"max|{c}"])
            for c in columns}


def describe_groups(spark: SparkSession, table: DataFrame) -> DataFrame:
    cols = numeric_columns(table, exclude=())
    grouped = [(g, c) for g in PROFILE_GROUPS for c in table.columns if c in cols and g in c.lower()]
    stats = describe_columns(table, list(dict.fromkeys(c for _, c in grouped)))
    return spark.createDataFrame([(g, c, *stats[c]) for g, c in grouped], DESCRIBE_SCHEMA)


def target_correlations(table: DataFrame, targets=("SOH", "capacity")) -> DataFrame:
    cols = numeric_columns(table)
    targets = [t for t in targets if t in cols]
    pairs = [(t, f) for t in targets for f in cols]
    r = pairwise_corr(table, cols, pairs).select(F.col("column_a").alias("target"),
                                                 F.col("column_b").alias("feature"), "r")
    # identical columns have equal r in exact arithmetic; ranking on r rounded
    # to 12 places lets the name break such ties regardless of summation order
    w = Window.partitionBy("target").orderBy(F.desc_nulls_last(F.round("r", 12)), "feature")
    return r.withColumn("rank", F.row_number().over(w).cast("int"))


def correlation_matrix(table: DataFrame) -> DataFrame:
    return pairwise_corr(table, numeric_columns(table))


def invalid_values(spark: SparkSession, table: DataFrame) -> DataFrame:
    cols = numeric_columns(table)
    zero_cols = [c for c in cols if any(s in c.lower() for s in ("efficiency", "temperature", "voltage"))]
    r = table.agg(*[F.count_if(F.col(c) < 0).alias(f"negative|{c}") for c in cols],
                  *[F.count_if(F.col(c) == 0).alias(f"zero|{c}") for c in zero_cols]).first().asDict()
    data = [(k.split("|")[1], k.split("|")[0], int(v)) for k, v in r.items() if v]
    return spark.createDataFrame(data, "column_name string, check string, count bigint")


def cycle_coverage(table: DataFrame) -> DataFrame:
    return table.groupBy("battery_id").agg(F.count_distinct("cycle").alias("distinct_cycles"),
                                           F.min("cycle").alias("min_cycle"), F.max("cycle").alias("max_cycle"))


def feature_audit(spark: SparkSession, table: DataFrame, features=None, max_null_share: float = 0.1) -> DataFrame:
    features = list(features or SOH_FEATURES)
    have = present(table.columns, features)
    r = table.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(c).alias(f"n|{c}") for c in have],
                  *[F.min(c).alias(f"min|{c}") for c in have],
                  *[F.max(c).alias(f"max|{c}") for c in have]).first().asDict()
    rows = r["__rows"]
    data = []
    for f in features:
        if f not in have:
            data.append((f, "missing", None))
            continue
        n = r[f"n|{f}"]
        share = (rows - n) / rows if rows else 0.0
        if share > max_null_share:
            data.append((f, "high_nulls", float(share)))
        distinct = 0 if n == 0 else (1 if r[f"min|{f}"] == r[f"max|{f}"] else 2)
        if distinct <= 1:
            data.append((f, "constant", float(distinct)))
    return spark.createDataFrame(data, "feature string, issue string, value double")


def collinear_pairs(table: DataFrame, features=None, threshold: float = 0.95) -> DataFrame:
    features = present(table.columns, list(features or SOH_FEATURES))
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    r = pairwise_corr(table, features, pairs)
    return (r.filter(F.abs("r") > threshold)
            .select(F.col("column_a").alias("feature_a"), F.col("column_b").alias("feature_b"), "r"))


def outlier_audit(spark: SparkSession, table: DataFrame, features=None, k: float = 1.5,
                  max_share: float = 0.1) -> DataFrame:
    features = present(table.columns, list(features or SOH_FEATURES))
    qs = column_quantiles(table, features, [0.25, 0.75])
    outside = []
    for f in features:
        q25, q75 = qs[f]
        if q25 is None:
            outside.append(F.lit(0).alias(f"out|{f}"))
            continue
        iqr = q75 - q25
        lo, hi = q25 - k * iqr, q75 + k * iqr
        outside.append(F.count_if((F.col(f) < lo) | (F.col(f) > hi)).alias(f"out|{f}"))
    r = table.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f).isNull()).alias(f"null|{f}") for f in features],
                  *[F.min(f).alias(f"min|{f}") for f in features],
                  *[F.max(f).alias(f"max|{f}") for f in features], *outside).first().asDict()
    rows = r["__rows"]
    data = []
    for f in features:
        nulls = r[f"null|{f}"]
        zero_var = r[f"min|{f}"] is None or r[f"min|{f}"] == r[f"max|{f}"]
        share = r[f"out|{f}"] / rows if rows else 0.0
        data.append((f, int(nulls), bool(zero_var), float(share), bool(nulls > 0 or zero_var or share > max_share)))
    return spark.createDataFrame(data, "feature string, null_count bigint, zero_variance boolean, "
                                       "outlier_share double, flagged boolean")


def target_audit(spark: SparkSession, table: DataFrame, targets=("SOH", "capacity")) -> DataFrame:
    have = present(table.columns, list(targets))
    inf = float("inf")
    r = table.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(t).isNull()).alias(f"null|{t}") for t in have],
                  *[F.count_if(F.col(t).isin(inf, -inf)).alias(f"inf|{t}") for t in have],
                  *[F.count_if(F.col(t) < 0).alias(f"neg|{t}") for t in have]).first().asDict()
    rows = r["__rows"]
    data = []
    for t in targets:
        if t not in have:
            data.append((t, rows, rows, 0, 0, False))
            continue
        nulls, infs, negs = r[f"null|{t}"], r[f"inf|{t}"], r[f"neg|{t}"]
        data.append((t, rows, nulls, infs, negs, bool(rows > 0 and nulls == 0 and infs == 0 and negs == 0)))
    return spark.createDataFrame(data, "target string, row_count bigint, null_count bigint, infinite_count bigint, "
                                       "negative_count bigint, ok boolean")


def approx_feature_quantiles(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles with rank error at most ``n / accuracy`` (1% needs 100);
    each value returned is an actual value of the column."""
    cols = numeric_columns(table)
    long = to_long(table, cols)
    agg = long.groupBy("column_name").agg(F.count("value").alias("n"),
                                         F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    names = table.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(agg, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def feature_histogram(table: DataFrame, column: str = "SOH", bins: int = 50) -> DataFrame:
    x = F.col(column).cast("double")
    stats = table.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if stats["lo"] is None:
        return table.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.lit(bins - 1), F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"))
    counts = table.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = table.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_curve(table: DataFrame, column: str = "SOH", grid_size: int = 200) -> DataFrame:
    """Gaussian KDE on a fixed grid with Scott's bandwidth.

    Each row contributes its kernel to every grid point; the per-row array is
    exploded and summed with partial aggregation, so the shuffle holds one
    row per grid point per task.
    """
    x = F.col(column).cast("double")
    s = table.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"),
                  F.max(x).alias("hi")).first()
    empty = table.sparkSession.createDataFrame([], "grid_index int, x double, density double")
    if s["n"] < 2 or not s["s"]:
        return empty
    n, h = s["n"], s["s"] * s["n"] ** (-1.0 / 5.0)
    start, stop = s["lo"] - 3 * h, s["hi"] + 3 * h
    step = (stop - start) / (grid_size - 1)
    j = F.col("_j")
    gx = F.lit(start) + j * F.lit(step)
    values = table.select(x.alias("v")).filter(F.col("v").isNotNull())
    kern = values.select(F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("_j"), "v")
    dens = kern.groupBy("_j").agg(F.sum(F.exp(-F.pow((gx - F.col("v")) / F.lit(h), 2) / 2.0)).alias("_k"))
    return dens.select(F.col("_j").cast("int").alias("grid_index"), gx.alias("x"),
                       (F.col("_k") / F.lit(n * h * SQRT_2PI)).alias("density"))


def box_summary(samples: DataFrame, column: str = "terminal_current") -> DataFrame:
    """Box-plot numbers of a sample column within each cycle.

    Groups are single cycles (bounded), so Spark's exact grouped percentile
    fits in a task; the quartiles ride a window on the same partitioning as
    the final aggregate (one exchange).
    """
    x = F.col(column)
    cyc = Window.partitionBy("battery_id", "cycle")
    staged = samples.select("battery_id", "cycle", x.alias("_x")).filter(F.col("_x").isNotNull()) \
        .withColumn("_q", F.percentile("_x", [0.25, 0.5, 0.75]).over(cyc))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("_x")
    return staged.groupBy("battery_id", "cycle").agg(
        F.count(F.lit(1)).alias("n"), F.first(q1).alias("q1"), F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"), F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"), F.count_if((v < lo) | (v > hi)).alias("outlier_count"))


def temperature_by_soh_band(samples: DataFrame, bands: int = 5) -> DataFrame:
    """Temperature box numbers in equal-width, right-closed SOH bands."""
    withsoh = samples.filter(F.col("SOH").isNotNull())
    ext = withsoh.agg(F.min("SOH").alias("lo"), F.max("SOH").alias("hi")).first()
    spark = samples.sparkSession
    schema = ("band int, lower double, upper double, n bigint, q1 double, median double, q3 double, "
              "whisker_low double, whisker_high double, outlier_count bigint")
    if ext["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = ext["lo"], ext["hi"]
    edges = [lo + k * (hi - lo) / bands for k in range(bands + 1)]
    if hi == lo:
        band = F.lit(bands // 2)
    else:
        band = sum((F.col("SOH") > F.lit(e)).cast("int") for e in edges[1:-1])
    banded = withsoh.select(band.cast("int").alias("band"), F.col("temperature").alias("value"))
    present_bands = [r["band"] for r in banded.select("band").distinct().collect()]
    qs = {r["band"]: r for r in exact_quantiles(banded, [0.25, 0.5, 0.75], ["band"]).collect()}
    whisk = []
    for b in present_bands:
        r = qs.get(b)
        if r is None:
            continue
        iqr = r["q2"] - r["q0"]
        whisk.append((b, r["q0"] - 1.5 * iqr, r["q2"] + 1.5 * iqr))
    x = F.col("value")
    fence_lo = F.lit(None).cast("double")
    fence_hi = F.lit(None).cast("double")
    for b, flo, fhi in whisk:
        fence_lo = F.when(F.col("band") == b, F.lit(flo)).otherwise(fence_lo)
        fence_hi = F.when(F.col("band") == b, F.lit(fhi)).otherwise(fence_hi)
    w = banded.groupBy("band").agg(F.min(F.when(x >= fence_lo, x)).alias("whisker_low"),
                                   F.max(F.when(x <= fence_hi, x)).alias("whisker_high"),
                                   F.count_if((x < fence_lo) | (x > fence_hi)).alias("outlier_count")).collect()
    wmap = {r["band"]: r for r in w}
    data = []
    for b in sorted(present_bands):
        r = qs.get(b)
        lower = edges[b] if hi != lo else lo
        upper = edges[b + 1] if hi != lo else hi
        if r is None:
            data.append((b, lower, upper, 0, None, None, None, None, None, 0))
        else:
            ww = wmap[b]
            data.append((b, lower, upper, r["n"], r["q0"], r["q1"], r["q2"], ww["whisker_low"], ww["whisker_high"],
                         ww["outlier_count"]))
    return spark.createDataFrame(data, schema)

