"""Evaluation of regression predictions and anomaly labels.

Every function takes columns — truth, prediction, split, labels, scores —
so any model (or any closed-form predictor) can be evaluated the same way.
Results are small DataFrames; long-form reports unite them as
(section, feature, metric, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.functions.correlation import pairwise_corr
from cellspark.functions.exprs import EPS
from cellspark.functions.groups import EVALUATION_FEATURES, SEPARATION_FEATURES, present
from cellspark.functions.quantiles import exact_quantiles
from cellspark.sources.sinks import long_form

METRIC_COLUMNS = ["n", "rmse", "mae", "r2", "mape", "within_1pct", "within_5pct", "within_10pct"]
ERROR_COLUMNS = ["mean_error", "std_error", "max_abs_error", "median_abs_error", "mean_pct_error",
                 "std_pct_error", "max_pct_error"]


def residuals(pred: DataFrame, label: str = "y", prediction: str = "p") -> DataFrame:
    """Rows with a truth value, with ``e = y - p``, ``pct = 100 |e| / y`` and ``pct_size``, its size (y != 0)."""
    y, p = F.col(label), F.col(prediction)
    return (pred.filter(y.isNotNull())
            .withColumns({"e": y - p, "pct": F.when(y != 0, 100.0 * F.abs(y - p) / y),
                          "pct_size": F.when(y != 0, 100.0 * F.abs((y - p) / y))}))


def regression_metrics(pred: DataFrame, label: str = "y", prediction: str = "p", split: str = "split") -> DataFrame:
    """Per split: n, RMSE, MAE, R² = 1 - SSE/SST, MAPE and tolerance shares."""
    r = residuals(pred, label, prediction)
    y = F.col(label)
    e, pct = F.col("e"), F.col("pct_size")
    n = F.count(F.lit(1))
    sst = n * F.var_pop(y)
    return r.groupBy(split).agg(
        n.alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(F.max(y) > F.min(y), 1.0 - F.sum(e * e) / sst).alias("r2"),
        F.avg(pct).alias("mape"),
        (F.count_if(pct <= 1) / n).alias("within_1pct"),
        (F.count_if(pct <= 5) / n).alias("within_5pct"),
        (F.count_if(pct <= 10) / n).alias("within_10pct"),
    ).withColumnRenamed(split, "split")


def residual_stats(pred: DataFrame, label: str = "y", prediction: str = "p", split: str = "split") -> DataFrame:
    """Per split: bias, population spread, largest and median absolute error,
    and percentage-error statistics."""
    r = residuals(pred, label, prediction)
    e, pct = F.col("e"), F.col("pct")
    stats = r.groupBy(split).agg(
        F.avg(e).alias("mean_error"), F.stddev_pop(e).alias("std_error"), F.max(F.abs(e)).alias("max_abs_error"),
        F.avg(pct).alias("mean_pct_error"), F.stddev_pop(pct).alias("std_pct_error"),
        F.max(pct).alias("max_pct_error"))
    med = exact_quantiles(r.select(F.col(split), F.abs(e).alias("value")), [0.5], [split])
    return (stats.join(med.select(split, F.col("q0").alias("median_abs_error")), split, "left")
            .select(F.col(split).alias("split"), *ERROR_COLUMNS))


def residual_correlations(pred: DataFrame, features=None, split: str = "split", on_split: str = "test",
                          label: str = "y", prediction: str = "p") -> DataFrame:
    """Correlation of each feature with the residual on one split; features
    with any NULL there, constant there, or under 2 rows are left out."""
    r = residuals(pred, label, prediction).filter(F.col(split) == on_split)
    feats = present(r.columns, list(features or EVALUATION_FEATURES))
    counts = r.agg(F.count(F.lit(1)).alias("__n"), *[F.count(c).alias(c) for c in feats]).first().asDict()
    n = counts.pop("__n")
    usable = [c for c in feats if counts[c] == n and n >= 2]
    if not usable:
        return r.sparkSession.createDataFrame([], "feature string, r double")
    corr = pairwise_corr(r, ["e"] + usable, [("e", c) for c in usable])
    return corr.filter(F.col("r").isNotNull()).select(F.col("column_b").alias("feature"), "r")


def fade_rate_accuracy(pred: DataFrame, split: str = "split", on_split: str = "test",
                       label: str = "y", prediction: str = "p") -> DataFrame:
    """Per battery on one split: true and predicted fade per cycle,
    ``(last - first) / (n - 1)`` of the per-cycle means."""
    r = residuals(pred, label, prediction).filter(F.col(split) == on_split)
    per_cycle = r.groupBy("battery_id", "cycle").agg(F.avg(label).alias("_y"), F.avg(prediction).alias("_p"))
    per = per_cycle.groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.max_by("_y", "cycle").alias("_yl"), F.min_by("_y", "cycle").alias("_yf"),
        F.max_by("_p", "cycle").alias("_pl"), F.min_by("_p", "cycle").alias("_pf"))
    d = F.col("n_cycles") - 1
    true_fade = F.when(F.col("n_cycles") >= 2, (F.col("_yl") - F.col("_yf")) / d)
    pred_fade = F.when(F.col("n_cycles") >= 2, (F.col("_pl") - F.col("_pf")) / d)
    return per.select("battery_id", "n_cycles", true_fade.alias("true_fade"), pred_fade.alias("pred_fade"),
                      (pred_fade - true_fade).alias("fade_error"))


def regression_report(pred: DataFrame, importance: DataFrame | None = None, **kw) -> DataFrame:
    """Metrics, error statistics, residual correlations and fade accuracy in
    one long table; an 'importance' section is added for a fitted model."""
    parts = [
        long_form(regression_metrics(pred), "metrics", "split", METRIC_COLUMNS),
        long_form(residual_stats(pred), "errors", "split", ERROR_COLUMNS),
        long_form(residual_correlations(pred, **kw), "residual_correlation", "feature", ["r"]),
        long_form(fade_rate_accuracy(pred), "fade", "battery_id", ["n_cycles", "true_fade", "pred_fade",
                                                                    "fade_error"]),
    ]
    if importance is not None:
        parts.append(long_form(importance.withColumn("feature", F.concat_ws(":", "kind", "name")),
                               "importance", "feature", ["importance", "rank"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- anomaly labels -------------------------------------------------------

STAT_COLUMNS = ["total", "flagged", "ratio", "score_mean", "score_std", "score_min", "score_max"]
SEPARATION_COLUMNS = ["mean_normal", "std_normal", "mean_anomaly", "std_anomaly", "separation"]
CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "false_positive_rate", "f1"]


def anomaly_stats(labels: DataFrame, score: str = "mean_score") -> DataFrame:
    rows = labels.filter(F.col("prediction").isNotNull())
    s = F.col(score)
    return rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("prediction") == -1).alias("flagged"),
                    F.avg(s).alias("score_mean"), F.stddev_pop(s).alias("score_std"),
                    F.min(s).alias("score_min"), F.max(s).alias("score_max")) \
        .select("total", "flagged", (F.col("flagged") / F.col("total")).alias("ratio"),
                "score_mean", "score_std", "score_min", "score_max")


def _one_row_long(df: DataFrame, features, columns) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), *[F.col(f"{c}|{f}").alias(c) for c in columns])
                                  for f in features]))
    return df.select(stacked.alias("s")).select("s.*")


def anomaly_separation(labelled: DataFrame, features=None) -> DataFrame:
    """Per feature: class means and sample deviations, and the separation
    ``|mean_normal - mean_anomaly| / (population deviation of normal + eps)``."""
    feats = present(labelled.columns, list(features or SEPARATION_FEATURES))
    rows = labelled.filter(F.col("prediction").isNotNull())
    anom = F.col("is_anomaly")
    aggs = []
    for f in feats:
        x = F.col(f)
        xn, xa = F.when(~anom, x), F.when(anom, x)
        aggs += [F.avg(xn).alias(f"mean_normal|{f}"), F.stddev_samp(xn).alias(f"std_normal|{f}"),
                 F.avg(xa).alias(f"mean_anomaly|{f}"), F.stddev_samp(xa).alias(f"std_anomaly|{f}"),
                 F.stddev_pop(xn).alias(f"pop_normal|{f}")]
    wide = rows.agg(*aggs)
    wide = wide.withColumns({f"separation|{f}": F.abs(F.col(f"mean_normal|{f}") - F.col(f"mean_anomaly|{f}"))
                             / (F.col(f"pop_normal|{f}") + EPS) for f in feats})
    return _one_row_long(wide, feats, SEPARATION_COLUMNS)


def anomaly_confusion(pairs: DataFrame, truth: str = "known", predicted: str = "is_anomaly") -> DataFrame:
    """Confusion counts and rates over rows where both truth and prediction exist."""
    both = pairs.filter(F.col(truth).isNotNull() & F.col(predicted).isNotNull())
    t = F.col(truth) == 1
    p = F.col(predicted)
    c = both.agg(F.count_if(~t & ~p).alias("tn"), F.count_if(~t & p).alias("fp"),
                 F.count_if(t & ~p).alias("fn"), F.count_if(t & p).alias("tp"))
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    total = tn + fp + fn + tp
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    staged = c.select("tn", "fp", "fn", "tp",
                      F.when(total > 0, (tp + tn) / total).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"),
                      ratio(fp, fp + tn).alias("false_positive_rate"))
    pr = F.col("precision") + F.col("recall")
    return staged.withColumn("f1", F.when(pr == 0, F.lit(0.0))
                             .otherwise(2 * F.col("precision") * F.col("recall") / pr))


def anomaly_characteristics(labelled: DataFrame, features) -> DataFrame:
    """How anomalous rows differ from normal ones, feature by feature."""
    feats = present(labelled.columns, list(features))
    rows = labelled.filter(F.col("prediction").isNotNull())
    anom = F.col("is_anomaly")
    aggs = [F.count(F.lit(1)).alias("__rows"), F.count_if(anom).alias("__anom")]
    for f in feats:
        x = F.col(f)
        xn, xa = F.when(~anom, x), F.when(anom, x)
        aggs += [F.avg(xa).alias(f"ma|{f}"), F.avg(xn).alias(f"mn|{f}"), F.stddev_samp(xa).alias(f"sa|{f}"),
                 F.stddev_samp(xn).alias(f"sn|{f}"), F.min(xa).alias(f"lo|{f}"), F.max(xa).alias(f"hi|{f}")]
    wide = rows.agg(*aggs)
    cols = {}
    for f in feats:
        mn = F.col(f"mn|{f}")
        cols[f"n_anomalies|{f}"] = F.col("__anom")
        cols[f"pct_anomalies|{f}"] = 100.0 * F.col("__anom") / F.col("__rows")
        cols[f"mean_diff|{f}"] = F.col(f"ma|{f}") - mn
        cols[f"std_diff|{f}"] = F.col(f"sa|{f}") - F.col(f"sn|{f}")
        cols[f"max_deviation|{f}"] = F.greatest(F.abs(F.col(f"lo|{f}") - mn), F.abs(F.col(f"hi|{f}") - mn))
    wide = wide.withColumns(cols)
    return _one_row_long(wide, feats,
                         ["n_anomalies", "pct_anomalies", "mean_diff", "std_diff", "max_deviation"])


def anomaly_report(labelled: DataFrame, verdicts: DataFrame | None = None, score: str = "mean_score") -> DataFrame:
    """Statistics, per-feature separation and, when verdicts match any
    predicted cycle, the confusion summary, as one long table."""
    stats = anomaly_stats(labelled, score).withColumn("_f", F.lit(""))
    parts = [long_form(stats, "stats", "_f", STAT_COLUMNS),
             long_form(anomaly_separation(labelled), "separation", "feature", SEPARATION_COLUMNS)]
    if verdicts is not None:
        pairs = labelled.join(verdicts.select("battery_id", "cycle", "known"), ["battery_id", "cycle"])
        conf = anomaly_confusion(pairs)
        counts = conf.first()
        if counts["tn"] + counts["fp"] + counts["fn"] + counts["tp"] > 0:
            parts.append(long_form(conf.withColumn("_f", F.lit("")), "validation", "_f", CONFUSION_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
