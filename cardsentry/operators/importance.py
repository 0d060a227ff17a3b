"""Which features a fitted model relies on."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.draws import draw_bucket, seeded_draw
from cardsentry.operators.assembly import to_ml_vector
from cardsentry.operators.metrics import roc_auc
from cardsentry.operators.models import score
from cardsentry.operators.ranking import rank_within
from cardsentry.schema import DEFAULT_SEED, KEY, LABEL
from cardsentry.session import materialize


def shuffled_features(rows: DataFrame, width: int, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """``rows`` (with an array ``features``) plus ``shuffled``: every feature's values, dealt anew among the rows.

    The rows are put into one random order, and each feature moves along it by
    a random distance of its own, never by none unless there is one row.  The
    order comes from exact ranks, so no task holds all rows.
    """
    # The hash tells rows of one key apart.
    drawn = rows.withColumn("_draw", seeded_draw(F.concat_ws(":", key, F.xxhash64("features", LABEL)), seed, "shuffle")).withColumn("_all", F.lit(0))
    numbered = materialize(rank_within(drawn, ["_all"], [F.col("_draw"), F.col(key)], draw_bucket(F.col("_draw"), 16), "_place", "_rows").drop("_all", "_draw"))
    step = lambda i: F.pmod(seeded_draw(F.lit(str(i)), seed, "shuffle_step"), F.greatest(F.col("_rows") - 1, F.lit(1))) + 1
    moves = F.array(*[F.struct(F.lit(i).alias("feature"), (F.pmod(F.col("_place") + step(i), F.col("_rows")) + 1).alias("_place"), F.col("features")[i].alias("value")) for i in range(width)])
    moved = numbered.select(F.explode(moves).alias("m")).select("m.*").groupBy("_place").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("_dealt"))
    return numbered.join(moved, "_place").withColumn("shuffled", F.col("_dealt.value")).drop("_place", "_rows", "_dealt")


def permutation_importance(model: Model, rows: DataFrame, names: list[str], seed: int = DEFAULT_SEED, key: str = KEY, label: str = LABEL) -> DataFrame:
    """How much ROC AUC ``model`` loses on ``rows`` when one feature is shuffled: ``feature``, ``roc_auc``, ``auc_drop``, ``rank``.

    ``roc_auc`` is that of the unshuffled rows.  All variants of a row are
    scored in one pass.  Both values are null when the rows lack a class.
    """
    one = lambda i: F.transform("features", lambda x, at: F.when(at == i, F.col("shuffled")[i]).otherwise(x))
    variants = F.array(F.struct(F.lit(-1).alias("changed"), F.col("features")), *[F.struct(F.lit(i).alias("changed"), one(i).alias("features")) for i in range(len(names))])
    asked = shuffled_features(rows, len(names), seed, key).select(label, F.explode(variants).alias("v")).select(label, "v.*")
    found = materialize(roc_auc(score(model, to_ml_vector(asked), ["changed", label]), ["changed"], label).select("changed", "roc_auc"))
    whole = {r.changed: r.roc_auc for r in found.collect()}.get(-1)  # one number per feature
    features = rows.sparkSession.createDataFrame(list(enumerate(names)), "changed int, feature string")
    drops = features.join(found, "changed", "left").select("feature", F.lit(whole).cast("double").alias("roc_auc"), (F.lit(whole).cast("double") - F.col("roc_auc")).alias("auc_drop"))
    return drops.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("auc_drop"), "feature")))
