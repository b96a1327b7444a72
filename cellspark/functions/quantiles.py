"""Exact interpolated quantiles of large pooled groups.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so a quantile pooled over a whole table ends up in one task.
Here the exact answer is reached in two distributed passes instead:

1. ``percentile_approx`` (rank error at most ``n / accuracy``) brackets each
   wanted rank between two values, together with the group size;
2. one aggregation counts the values below each bracket, and inside it how
   often each distinct value occurs (about ``4 n / accuracy`` of them at most);
   running sums of those counts lead to the order statistics on either side of
   the wanted rank, and only these two values per quantile are collected.

A bracket that misses (it cannot under the approximate guarantee) is
detected from the counts and widened before the slice is ranked. Results use
linear interpolation between order statistics, as numpy's default, DuckDB's
``quantile_cont`` and Spark's ``percentile`` do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 100_000


def to_long(df: DataFrame, columns, name_col: str = "column_name", keep=()) -> DataFrame:
    """Unpivot ``columns`` into (``name_col``, value) rows, NULL values dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
                                for c in columns]))
    return (df.select(*keep, pairs.alias("_kv"))
            .select(*keep, F.col(f"_kv.{name_col}").alias(name_col), F.col("_kv.value").alias("value"))
            .filter(F.col("value").isNotNull()))


def exact_quantiles(long: DataFrame, probs, group_cols=(), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of ``value`` per group, as a small DataFrame.

    ``long`` has the group columns and a double ``value`` (NULLs ignored).
    Returns one row per group with ``n`` and ``q{i}`` for each probability;
    groups without values are absent. The number of groups must be small
    (columns of a table, a handful of bands): bracket values are collected
    and broadcast, one row per group.
    """
    groups = list(group_cols)
    rows, schema = _quantile_rows(long, probs, groups, accuracy)
    return long.sparkSession.createDataFrame(rows, schema)


def _quantile_rows(long: DataFrame, probs, groups, accuracy):
    probs = [float(p) for p in probs]
    k = len(probs)
    values = long.filter(F.col("value").isNotNull())
    single = not groups
    key = groups or ["_all"]
    if single:
        values = values.withColumn("_all", F.lit(0))
    values = values.select(*key, "value")
    margin = 2.0
    rows = None
    while rows is None:
        rows = _attempt(values, probs, key, accuracy, margin)
        margin *= 8.0
    schema = values.select(*key).schema
    for name in ["n"] + [f"q{i}" for i in range(k)]:
        schema = schema.add(name, "long" if name == "n" else "double")
    out = [tuple(r[c] for c in key) + (r["n"],) + tuple(r[f"q{i}"] for i in range(k)) for r in rows]
    if single:
        schema = T.StructType(schema.fields[1:])
        out = [r[1:] for r in out]
    return out, schema


def _deltas(accuracy, margin):
    """Candidate distances from a wanted probability, in geometric steps."""
    out, d = [0.0], margin / accuracy
    while d < 1.0:
        out.append(d)
        d *= 4.0
    return out + [1.0]


def _pick_bracket(p, n, accuracy, deltas, values_at):
    """Tightest candidate pair whose guaranteed ranks enclose the wanted ones.

    ``percentile_approx`` at ``q`` returns a value whose rank lies within
    ``n / accuracy`` of ``ceil(q n) - 1``.
    """
    pos = p * (n - 1)
    err = math.ceil(n / accuracy)
    lo, hi = None, None
    for j, d in enumerate(deltas):
        q = max(0.0, p - d)
        if q <= 0.0 or math.ceil(q * n) - 1 + err <= math.floor(pos):
            lo = ("min",) if q <= 0.0 else ("approx", j)
            break
    for j, d in enumerate(deltas):
        q = min(1.0, p + d)
        if q >= 1.0 or math.ceil(q * n) - 1 - err >= math.ceil(pos):
            hi = ("max",) if q >= 1.0 else ("approx", j)
            break
    return values_at(lo, "lo"), values_at(hi, "hi")


def _attempt(values: DataFrame, probs, groups, accuracy, margin):
    """One bracketing pass; returns result rows, or None on a miss."""
    k = len(probs)
    deltas = _deltas(accuracy, margin)
    m = len(deltas)
    lo_q = [max(0.0, p - d) for p in probs for d in deltas]
    hi_q = [min(1.0, p + d) for p in probs for d in deltas]
    approx = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", lo_q + hi_q, accuracy).alias("_b"),
        F.min("value").alias("_min"), F.max("value").alias("_max")).collect()
    if not approx:
        return []
    # Bracket values become literals of the plan (one CASE branch per group),
    # so the plan carries at most a few numbers per group and needs no join.
    keyed = {}
    for r in approx:
        n, b = r["n"], r["_b"]
        lows, highs = [], []
        for i, p in enumerate(probs):
            def values_at(choice, side, i=i):
                if choice[0] == "min":
                    return r["_min"]
                if choice[0] == "max":
                    return r["_max"]
                offset = 0 if side == "lo" else k * m
                return b[offset + i * m + choice[1]]
            lo_v, hi_v = _pick_bracket(p, n, accuracy, deltas, values_at)
            lows.append(lo_v)
            highs.append(hi_v)
        keyed[tuple(r[g] for g in groups)] = (n, lows, highs, [p * (n - 1) for p in probs])
    # One CASE maps a row's group to its position; bracket values and ranks are
    # then read from literal arrays by that position.
    order = list(keyed)
    idx = F.lit(None).cast("int")
    for j, key in enumerate(order):
        idx = F.when(_same(groups, key), F.lit(j + 1)).otherwise(idx)
    v = F.col("value")

    def lookup(pick, i):
        return F.element_at(F.array(*[F.lit(float(pick(keyed[key][1:], i))) for key in order]), F.col("_gi"))

    inside = [F.when(v <= lookup(lambda e, i: e[1][i], i), F.struct(
        F.lit(i).alias("i"), F.when(v >= lookup(lambda e, i: e[0][i], i), v).alias("value"))) for i in range(k)]
    # values below a bracket share its NULL row
    counts = (values.withColumn("_gi", idx).select("_gi", F.inline(F.array_compact(F.array(*inside))))
              .groupBy("_gi", "i", "value").agg(F.count(F.lit(1)).alias("times")))
    by_value = Window.partitionBy("_gi", "i").orderBy(F.asc_nulls_first("value"))
    reached = F.sum("times").over(by_value)
    ranks = F.array(*[F.array(*[F.lit(float(keyed[key][3][i])) for i in range(k)]) for key in order])
    rank = F.element_at(F.element_at(ranks, F.col("_gi")), F.col("i") + 1)
    found = (counts.withColumns({"_upto": reached, "_rank": rank}).groupBy("_gi", "i").agg(
        F.max(F.when(v.isNull(), F.col("_upto") > F.floor("_rank"))).alias("missed"),
        F.min(F.when(F.col("_upto") > F.floor("_rank"), v)).alias("low"),
        F.min(F.when(F.col("_upto") > F.ceil("_rank"), v)).alias("high")).collect())
    result = {(r["_gi"], r["i"]): r for r in found}
    out = []
    for j, key in enumerate(order, start=1):
        row = dict(zip(groups, key))
        row["n"] = keyed[key][0]
        for i in range(k):
            r, pos = result.get((j, i)), keyed[key][3][i]
            if r is None or r["missed"] or r["low"] is None or r["high"] is None:
                return None
            row[f"q{i}"] = r["low"] + (pos - math.floor(pos)) * (r["high"] - r["low"])
        out.append(row)
    return out


def _same(groups, key) -> F.Column:
    same = F.lit(True)
    for column, value in zip(groups, key):
        same = same & F.col(column).eqNullSafe(F.lit(value))
    return same


def column_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Exact quantiles of each column of a table, pooled over all rows.

    Returns ``{column: [q for each prob]}`` on the driver; only one number
    per column and probability is collected.
    """
    if not columns:
        return {}
    long = to_long(df, columns)
    rows, _ = _quantile_rows(long, probs, ["column_name"], accuracy)
    out = {c: [None] * len(probs) for c in columns}
    for r in rows:
        out[r[0]] = list(r[2:])
    return out


def interpolated(values, p: float):
    """Linear-interpolation quantile of a small Python list (test helper)."""
    xs = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not xs:
        return None
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])
