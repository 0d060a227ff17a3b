"""Candidate classifiers on MLlib: settings, class weights, fitting and scoring.

Settings come from a tuning-grid row.  Every learner is an MLlib estimator
trained data-parallel on the cluster, with class weights as a weight column:

* boosted trees - ``GBTClassifier`` (first-order gradient boosting); a leaf
  budget instead of a depth becomes the largest depth that cannot exceed it,
  plus a minimum leaf size;
* random forest - ``RandomForestClassifier``, bootstrap rows, square root of
  the features per split;
* decision tree - ``DecisionTreeClassifier``, Gini, as deep as MLlib allows;
* logistic regression - ``LogisticRegression`` with L2 strength 1 / (C * sum
  of weights), which minimises 0.5*|w|^2 + C * sum_i weight_i * logloss_i on
  unstandardised features, intercept unpenalised.

Scores are ``prob_one`` (the fraud probability) and ``prediction`` = 1.0
exactly when ``prob_one`` > 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.assembly import FEATURES_COL
from cardsentry.operators.weights import WEIGHT_COL, ClassWeights
from cardsentry.schema import DEFAULT_SEED, LABEL, PREDICTION, PROB_ONE

# MLlib's deepest tree; used where a setting asks for unlimited depth.
MAX_TREE_DEPTH = 30
# Rows of one partition at most while a model is fitted, so that larger training sets are fitted by several tasks.
FIT_PARTITION_ROWS = 50_000
# Memory of one task for the open nodes of a forest; nodes beyond it take another pass over the rows.
FOREST_NODES_MB = 512
# Smallest leaf for a leaf-budget booster (a leaf-wise learner's usual minimum leaf size).
LEAF_BUDGET_MIN_ROWS = 20


@dataclass(frozen=True)
class ModelSettings:
    """One row of the tuning grid."""

    grid_id: int
    model: str
    n_estimators: int | None = None
    max_depth: int | None = None
    max_leaves: int | None = None
    learning_rate: float | None = None
    subsample: float | None = None
    colsample_bytree: float | None = None
    feature_subset: str | None = None
    inv_reg: float | None = None
    weighting: str = "balanced"

    @classmethod
    def from_row(cls, row: Row) -> "ModelSettings":
        d = row.asDict()

        def num(key, cast):
            v = d.get(key)
            if v is None or (isinstance(v, float) and math.isnan(v)):
                return None
            return cast(v)

        return cls(
            grid_id=int(d["grid_id"]),
            model=d["model"],
            n_estimators=num("n_estimators", int),
            max_depth=num("max_depth", int),
            max_leaves=num("max_leaves", int),
            learning_rate=num("learning_rate", float),
            subsample=num("subsample", float),
            colsample_bytree=num("colsample_bytree", float),
            feature_subset=d.get("feature_subset"),
            inv_reg=num("inv_reg", float),
            weighting=d.get("weighting") or "balanced",
        )

    @property
    def family(self) -> str:
        if self.model.startswith("boost"):
            return "boost"
        if self.model.startswith("forest"):
            return "forest"
        if self.model.startswith("tree"):
            return "tree"
        if self.model.startswith("logistic"):
            return "logistic"
        raise ValueError(f"unknown model family for {self.model!r}")

    def as_dict(self) -> dict:
        return {k: getattr(self, k) for k in self.__dataclass_fields__}


def load_settings(grid: DataFrame, grid_id: int) -> ModelSettings:
    """The settings with ``grid_id`` (the grid is a small fixed table)."""
    row = grid.where(F.col("grid_id") == F.lit(grid_id)).first()
    if row is None:
        raise KeyError(f"no setting {grid_id} in the tuning grid")
    return ModelSettings.from_row(row)


def _subset_strategy(fraction: float | None, default: str = "all") -> str:
    # MLlib reads "1" as one feature and "1.0" as all of them, so fractions are passed as floats.
    if fraction is None or fraction >= 1.0:
        return default
    return repr(float(fraction))


def estimator(
    s: ModelSettings,
    total_weight: float | None = None,
    features_col: str = FEATURES_COL,
    label: str = LABEL,
    weight_col: str = WEIGHT_COL,
    seed: int = DEFAULT_SEED,
):
    """The MLlib estimator for settings ``s``.

    ``total_weight`` (the sum of training weights) is needed by the logistic
    model to express its C as MLlib's averaged-loss regularisation.
    """
    common = dict(featuresCol=features_col, labelCol=label, weightCol=weight_col)
    if s.family == "boost":
        depth = s.max_depth
        min_rows = 1
        if depth is None and s.max_leaves:
            depth = max(1, s.max_leaves.bit_length() - 1)
            min_rows = LEAF_BUDGET_MIN_ROWS
        return GBTClassifier(
            **common,
            maxIter=s.n_estimators or 100,
            maxDepth=depth or 6,
            stepSize=s.learning_rate or 0.1,
            subsamplingRate=s.subsample or 1.0,
            featureSubsetStrategy=_subset_strategy(s.colsample_bytree),
            minInstancesPerNode=min_rows,
            seed=seed,
        )
    if s.family == "forest":
        return RandomForestClassifier(
            **common,
            numTrees=s.n_estimators or 100,
            maxDepth=s.max_depth or MAX_TREE_DEPTH,
            featureSubsetStrategy=s.feature_subset or "sqrt",
            bootstrap=True,
            impurity="gini",
            # Each row keeps its place in every tree; else each pass walks all trees again from their roots.
            cacheNodeIds=True,
            maxMemoryInMB=FOREST_NODES_MB,
            seed=seed,
        )
    if s.family == "tree":
        return DecisionTreeClassifier(
            **common,
            maxDepth=s.max_depth or MAX_TREE_DEPTH,
            impurity="gini",
            seed=seed,
        )
    c = s.inv_reg or 1.0
    if not total_weight:
        raise ValueError("the logistic model needs the total training weight")
    return LogisticRegression(
        **common,
        regParam=1.0 / (c * total_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )


@dataclass
class FittedModel:
    settings: ModelSettings
    weights: ClassWeights
    model: Model


def fixed_layout(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` in partitions and an order that follow from their content alone.

    MLlib samples rows by their place in their partition, so a model would
    otherwise change with the session's number of partitions.  Rows of equal
    hash are equal, so their order does not matter.
    """
    parts = max(1, math.ceil(n_rows / FIT_PARTITION_ROWS))
    hashed = rows.withColumn("_row_hash", F.xxhash64(*rows.columns))
    return hashed.repartition(parts, "_row_hash").sortWithinPartitions("_row_hash").drop("_row_hash")


def fit(
    train: DataFrame,
    s: ModelSettings,
    features_col: str = FEATURES_COL,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> FittedModel:
    """Fits settings ``s`` on ``train`` (a vector feature column), weights from ``train`` only."""
    return fit_weighted(train, s, ClassWeights.fit(train, s.weighting, label), features_col, label, seed)


def fit_weighted(
    train: DataFrame,
    s: ModelSettings,
    weights: ClassWeights,
    features_col: str = FEATURES_COL,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> FittedModel:
    """Fits settings ``s`` on ``train`` with class weights fitted beforehand on the same rows."""
    total = weights.negatives * weights.weight_neg + weights.positives * weights.weight_pos
    est = estimator(s, total, features_col, label, WEIGHT_COL, seed)
    rows = weights.apply(train, label).select(features_col, label, WEIGHT_COL)
    return FittedModel(s, weights, est.fit(fixed_layout(rows, weights.negatives + weights.positives)))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The booster as it stood after ``rounds`` rounds: later rounds add trees and change none."""
    fitted = model._java_obj
    kind = SparkSession.active().sparkContext._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    cut = GBTClassificationModel(kind(fitted.uid(), fitted.trees()[:rounds], fitted.treeWeights()[:rounds]))
    return cut.setFeaturesCol(model.getFeaturesCol())


def score(model: Model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction and prob_one; a projection per row, no shuffle."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias(PREDICTION),
        prob.alias(PROB_ONE),
    )
