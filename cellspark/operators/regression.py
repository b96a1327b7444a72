"""Tree-ensemble regressors for SOH and capacity.

Boosted trees are grown by :mod:`cellspark.operators.boosting`, many models in
one go, and random forests by Spark MLlib. A fitted regressor is a
``PipelineModel`` (mean imputation fitted on the training rows, vector
assembly, boosted trees or a random forest) plus a
metadata record: features, imputation means, importances, parameters,
training history, output bounds and — when the model was trained on a
cleaned table — the cleaning scaler, so that raw cycle tables can be scored
with exactly the transformation the model saw. Features are bound by name.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellspark.functions.groups import present
from cellspark.operators.boosting import FIT, STOP, TEST, grow_models, to_model
from cellspark.operators.splits import uniform_hash, with_ranks
from cellspark.session import shared_dir


@dataclass(frozen=True)
class RegressorSpec:
    """Model settings; ``patience`` enables early stopping on validation rows."""
    kind: str                      # "boosted" or "forest"
    max_trees: int
    step_size: float = 0.1
    max_depth: int = 5
    min_instances_per_node: int = 1
    min_split: int = 2             # rows that a node needs to split
    subsample: float = 1.0
    feature_subset: str = "all"
    patience: int | None = None
    min_gain: float = 0.0
    bootstrap: bool = True
    seed: int = 42


# Default settings of the four regressors.
SOH_BOOSTED = RegressorSpec("boosted", 500, step_size=0.02, max_depth=8, min_instances_per_node=5,
                            subsample=0.8, feature_subset="0.8", patience=50)
SOH_GBM = RegressorSpec("boosted", 300, step_size=0.05, max_depth=6, min_split=5)
SOH_FOREST = RegressorSpec("forest", 200, max_depth=12, min_instances_per_node=5, feature_subset="all",
                           bootstrap=True)
CAPACITY_BOOSTED = RegressorSpec("boosted", 500, step_size=0.01, max_depth=6, min_instances_per_node=4, min_split=5,
                                 subsample=0.8, patience=20, min_gain=1e-4)

PRED = "prediction"


def _forest(spec: RegressorSpec, label: str):
    return RandomForestRegressor(labelCol=label, featuresCol="features", predictionCol=PRED, numTrees=spec.max_trees,
                                 maxDepth=spec.max_depth, minInstancesPerNode=spec.min_instances_per_node,
                                 featureSubsetStrategy=spec.feature_subset, bootstrap=spec.bootstrap,
                                 subsamplingRate=spec.subsample, seed=spec.seed)


def _preparation(features) -> Pipeline:
    imputed = [f"_imp_{c}" for c in features]
    return Pipeline(stages=[Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
                            VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep")])


class FittedRegressor:
    def __init__(self, model: PipelineModel, meta: dict):
        self.model = model
        self.meta = meta

    @property
    def features(self):
        return self.meta["features"]

    def transform(self, df: DataFrame, out_col: str = "pred", raw: bool = False) -> DataFrame:
        """Score rows; NULL features take the stored training means.

        ``raw=True`` marks an uncleaned cycle table: the cleaning scaler the
        model was trained behind is applied first.
        """
        scaled = apply_scaler_meta(df, self.meta.get("scaler")) if raw else df
        missing = [c for c in self.features if c not in scaled.columns]
        if missing:
            scaled = scaled.withColumns({c: F.lit(None).cast("double") for c in missing})
        scaled = scaled.withColumns({c: F.col(c).cast("double") for c in self.features})
        lo, hi = self.meta.get("lower"), self.meta.get("upper")
        p = F.col(PRED)
        if lo is not None:
            p = F.greatest(F.lit(float(lo)), p)
        if hi is not None:
            p = F.least(F.lit(float(hi)), p)
        out = self.model.transform(scaled).withColumn(out_col, p)
        keep = [c for c in df.columns] + [out_col]
        return out.select(*[F.col(c) for c in keep])

    def save(self, path: str):
        self.model.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        (spark.createDataFrame([(json.dumps(self.meta),)], "meta string").coalesce(1)
         .write.mode("overwrite").text(f"{path}/metadata"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedRegressor":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return FittedRegressor(PipelineModel.load(f"{path}/pipeline"), meta)

    def info(self) -> dict:
        """Features, importances, parameters and history of the model."""
        return {k: self.meta[k] for k in ("features", "importances", "params", "history", "imputation_means")}


def apply_scaler_meta(df: DataFrame, scaler) -> DataFrame:
    """Apply stored (column, center, scale) steps in order."""
    if not scaler:
        return df
    out = df
    for step in sorted({s["step"] for s in scaler}):
        cols = {s["column_name"]: (F.col(s["column_name"]) - F.lit(s["center"])) / F.lit(s["scale"])
                for s in scaler if s["step"] == step and s["column_name"] in df.columns}
        out = out.withColumns(cols)
    return out


def model_inputs(table: DataFrame, features, target: str, keys=("battery_id", "cycle")) -> DataFrame:
    """Keys, the listed features that the table has, each once, and the target, all unchanged.

    Raises ValueError, before anything is computed, if the target or every feature is absent.
    """
    wanted = [c for c in dict.fromkeys(features) if c != target and c not in keys]
    found = present(table.columns, wanted)
    if target not in table.columns:
        raise ValueError(f"the table has no target column {target!r}")
    if not found:
        raise ValueError(f"the table has none of the features {wanted}")
    return table.select(*keys, *found, target)


def _doubles(df: DataFrame, features, label: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull()).withColumns({c: F.col(c).cast("double") for c in features})


def _row_id(df: DataFrame) -> F.Column:
    """A number for each row: of its key where it has one, else of all its values."""
    key = [c for c in ("battery_id", "cycle", "reading_id") if c in df.columns]
    return F.xxhash64(*(key or df.columns))


def _grow(prepared: DataFrame, features, label: str, spec: RegressorSpec, roles: F.Column):
    shared_dir(prepared.sparkSession)
    return grow_models(prepared, [f"_imp_{c}" for c in features], label, roles, spec, _row_id(prepared))


def fit_regressor(train: DataFrame, features, label: str, spec: RegressorSpec, validation: DataFrame | None = None,
                  lower: float | None = None, upper: float | None = None, scaler=None,
                  folds: F.Column | None = None) -> FittedRegressor:
    """Fit on training rows (rows without a label are dropped).

    With ``spec.patience`` and validation rows, boosting ends once the
    validation error has not improved for that many trees, and the trees up to
    the best one are kept. ``folds`` (see ``fold_roles``) adds cross-validation
    models that grow in the same passes; their errors are in ``fold_errors``.
    """
    feats = model_inputs(train, features, label, keys=()).columns[:-1]
    rows = _doubles(train, feats, label)
    if spec.kind == "forest":
        rows = rows.persist()
        model, history, trees, fold_errors = Pipeline(stages=[*_preparation(feats).getStages(), _forest(spec, label)]).fit(rows), [], spec.max_trees, []
        rows.unpersist()
    else:
        prepare = _preparation(feats).fit(rows)
        both = rows.withColumn("_part", F.lit(FIT))
        if spec.patience and validation is not None:
            both = both.unionByName(_doubles(validation, feats, label).withColumn("_part", F.lit(STOP)), allowMissingColumns=True)
        roles = F.array(F.struct(F.lit(0).alias("model"), F.col("_part").alias("part")))
        if folds is not None:
            roles = F.concat(roles, F.coalesce(folds, F.array().cast("array<struct<model: int, part: int>>")))
        grown, means, edges = _grow(prepare.transform(both), feats, label, spec, roles)
        if not means:
            raise ValueError(f"no training row has a value for {label}")
        boosted = to_model(grown, 0, means[0], edges, spec.step_size, {"featuresCol": "features", "labelCol": label, "predictionCol": PRED,
                                                                      "maxDepth": spec.max_depth, "stepSize": spec.step_size})
        model, trees = PipelineModel([*prepare.stages, boosted]), boosted.getNumTrees
        errors = grown.where("model = 0 AND error IS NOT NULL").orderBy("tree").select("error").collect()
        history = [math.sqrt(r[0]) for r in errors]
        fold_errors = model_errors(grown.where("model > 0"))
    imputer = model.stages[0]
    means = {c: float(v) if v is not None else None
             for c, v in zip(feats, imputer.surrogateDF.first().asDict().values())}
    importances = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(importances)
    importances = [x / total if total else 0.0 for x in importances]
    meta = {"features": feats, "label": label, "imputation_means": means,
            "importances": dict(zip(feats, importances)), "params": asdict(replace(spec, max_trees=trees)),
            "history": history, "lower": lower, "upper": upper, "scaler": scaler}
    fitted = FittedRegressor(model, meta)
    fitted.fold_errors = fold_errors
    return fitted


def model_errors(grown: DataFrame) -> list[tuple]:
    """(model, rows fitted, their RMSE, rows tested, their RMSE) of each model; its stopping rows count as fitted."""
    out = []
    for model, n, squares in sorted(grown.where("tree = -1").select("model", "part_rows", "part_squares").collect()):
        fit, test = n[FIT] + n[STOP], n[TEST]
        out.append((model, fit, math.sqrt((squares[FIT] + squares[STOP]) / fit) if fit else None,
                    test, math.sqrt(squares[TEST] / test) if test else None))
    return out


def rmse(pred: DataFrame, label: str, col: str = "pred") -> tuple[int, float | None]:
    r = pred.filter(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col(label) - F.col(col)) ** 2)).alias("rmse")).first()
    return r["n"], r["rmse"]


def contiguous_folds(table: DataFrame, k: int = 5, col: str = "fold") -> DataFrame:
    """Per battery, rows in cycle order cut into ``k`` contiguous, near-equal
    parts (earlier parts larger), numbered ``0..k-1``. Adds ``_rank`` and ``_n`` too."""
    r, size = F.col("_rank") - 1, F.floor(F.col("_n") / k)
    extra = F.col("_n") % k
    big = extra * (size + 1)
    fold = F.when(r < big, F.floor(r / (size + 1))).otherwise(extra + F.floor((r - big) / F.greatest(size, F.lit(1))))
    return with_ranks(table).withColumn(col, fold.cast("int"))


def fold_roles(spec: RegressorSpec, k: int = 5, fractions=(1.0,), first_model: int = 1) -> F.Column:
    """What a row of ``contiguous_folds`` is to the model of each fraction and fold.

    The fold itself tests. Of the battery's other rows, the first ``fraction`` in
    cycle order fit the model; if it stops early, a seeded tenth of them decides when.
    """
    n, rank, own = F.col("_n"), F.col("_rank"), F.col("fold")
    part = F.lit(FIT) if not spec.patience else F.when(uniform_hash(7, "battery_id", "cycle") < 0.1, STOP).otherwise(FIT)
    roles = []
    for i, fraction in enumerate(fractions):
        for f in range(k):
            size = F.floor(n / k) + F.when(F.lit(f) < n % k, 1).otherwise(0)
            place = rank - F.when(own > f, size).otherwise(0)
            role = F.when(own == f, TEST).when(place <= F.ceil(F.lit(float(fraction)) * (n - size)), part)
            roles.append(F.when(role.isNotNull(), F.struct(F.lit(first_model + i * k + f).alias("model"), role.alias("part"))))
    return F.array_compact(F.array(*roles))


def fold_summary(errors: list[tuple]) -> tuple[float | None, float | None]:
    """Mean and population deviation of the folds' test RMSEs."""
    errs = [e[4] for e in errors if e[4] is not None]
    mean = sum(errs) / len(errs) if errs else None
    return mean, math.sqrt(sum((e - mean) ** 2 for e in errs) / len(errs)) if errs else None


def _fold_models(train: DataFrame, features, label: str, spec: RegressorSpec, k: int, fractions) -> list[tuple]:
    """Errors of the models of all fractions and folds."""
    feats = present(train.columns, list(features))
    folded = contiguous_folds(_doubles(train, feats, label), k)
    if spec.kind != "forest":
        prepared = _preparation(feats).fit(folded).transform(folded)
        return model_errors(_grow(prepared, feats, label, spec, fold_roles(spec, k, fractions))[0])
    out, folded = [], folded.withColumn("_roles", fold_roles(spec, k, fractions)).persist()
    for number in range(1, k * len(fractions) + 1):
        part = F.element_at(F.filter("_roles", lambda r: r["model"] == number), 1)["part"]
        own = folded.withColumn("_part", F.when(F.size(F.filter("_roles", lambda r: r["model"] == number)) > 0, part))
        fit = own.filter(F.col("_part") == FIT)
        model = fit_regressor(fit, feats, label, spec)
        out.append((number, *rmse(model.transform(fit), label), *rmse(model.transform(own.filter(F.col("_part") == TEST)), label)))
    folded.unpersist()
    return out


def cross_validate(spark: SparkSession, train: DataFrame, features, label: str, spec: RegressorSpec, k: int = 5) -> DataFrame:
    """RMSE on each held-out contiguous fold, plus fold -1 with the mean RMSE
    and the population deviation of the fold RMSEs."""
    errors = _fold_models(train, features, label, spec, k, [1.0])
    data = [(model - 1, n, err, None) for model, _, _, n, err in errors]
    data.append((-1, sum(row[1] for row in data), *fold_summary(errors)))
    return spark.createDataFrame(data, "fold int, n bigint, rmse double, rmse_std double")


def learning_curve(spark: SparkSession, train: DataFrame, features, label: str, spec: RegressorSpec, k: int = 5,
                   fractions=None) -> DataFrame:
    """Mean train and validation RMSE when fitting on the first fraction of
    each fold complement, taken per battery in cycle order."""
    fractions = fractions or [round(0.1 * i, 1) for i in range(1, 11)]
    errors = _fold_models(train, features, label, spec, k, fractions)
    out = []
    for i, fraction in enumerate(fractions):
        mine = [e for e in errors if (e[0] - 1) // k == i]

        def mean(column):
            values = [e[column] for e in mine if e[column] is not None]
            return sum(values) / len(values) if values else None

        out.append((float(fraction), mean(1), mean(2), mean(4)))
    return spark.createDataFrame(out, "train_fraction double, train_size double, train_rmse double, "
                                      "validation_rmse double")


def importance_table(spark: SparkSession, model: FittedRegressor, groups: dict) -> DataFrame:
    """Per-feature importances (summing to 1) and the mean per feature group,
    ranked within kind by importance, ties by name."""
    imp = model.meta["importances"]
    rows = [("feature", f, float(v)) for f, v in imp.items()]
    for g, cols in groups.items():
        have = [imp[c] for c in cols if c in imp]
        if have:
            rows.append(("group", g, sum(have) / len(have)))
    df = spark.createDataFrame(rows, "kind string, name string, importance double")
    w = Window.partitionBy("kind").orderBy(F.desc("importance"), "name")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
