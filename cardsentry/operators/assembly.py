"""Feature assembly: column roles, skipped rows and the fitted feature builder.

A feature vector is the passthrough columns unchanged, in position order,
then the robust-scaled columns.  Rows with a null or NaN in any feature are
skipped (left out, not filled), since cleaning keeps rows with missing
components; +Infinity is a value and stays.

Vectors are ``array<double>`` columns built with ``F.array`` - a projection
inside whole-stage codegen.  :func:`to_ml_vector` converts them to MLlib
vectors for training.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import any_missing, count_where, is_missing
from cardsentry.operators.scaling import ScalerFit, robust_stats
from cardsentry.schema import KEY, LABEL, PASSTHROUGH, SCALED

FEATURES_COL = "features"


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns are the label, the key, passthrough and scaled features."""

    passthrough: tuple[str, ...] = tuple(PASSTHROUGH)
    scaled: tuple[str, ...] = tuple(SCALED)
    target: str = LABEL
    key: str = KEY

    @property
    def features(self) -> list[str]:
        return [*self.passthrough, *self.scaled]

    @classmethod
    def from_table(cls, roles: DataFrame) -> "ColumnRoles":
        """Reads a role table (column_name, role, position); it has one row per column.

        Features are ordered by position; scaled features always come last.
        """
        rows = roles.select("column_name", "role", "position").collect()

        def ordered(role: str) -> tuple[str, ...]:
            picked = [r for r in rows if r["role"] == role]
            picked.sort(key=lambda r: (r["position"] is None, r["position"], r["column_name"]))
            return tuple(r["column_name"] for r in picked)

        targets = ordered("target")
        keys = ordered("key")
        return cls(
            passthrough=ordered("passthrough"),
            scaled=ordered("scaled"),
            target=targets[0] if targets else LABEL,
            key=keys[0] if keys else KEY,
        )


def feature_ready(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null and no NaN among ``columns``."""
    return df.where(~any_missing(columns))


def skip_report(df: DataFrame, columns: Sequence[str], any_name: str = "ANY") -> DataFrame:
    """Rows that assembly skips, per feature column and overall, in one scan.

    Output: one row per column (``column_name``, ``skipped_rows``) in feature
    order, then the ``ANY`` row.
    """
    cols = list(columns)
    aggs = [count_where(is_missing(c)).alias(f"_s{i}") for i, c in enumerate(cols)]
    aggs.append(count_where(any_missing(cols)).alias("_any"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("skipped_rows"))
        for i, c in enumerate(cols)
    ]
    entries.append(F.struct(F.lit(any_name).alias("column_name"), F.col("_any").alias("skipped_rows")))
    return wide.select(F.inline(F.array(*entries)))


@dataclass(frozen=True)
class FeatureBuilder:
    """Fitted feature building: column roles plus one robust scaler per scaled column."""

    roles: ColumnRoles = field(default_factory=ColumnRoles)
    scalers: tuple[ScalerFit, ...] = ()
    fills: tuple[tuple[str, float], ...] = ()

    @classmethod
    def fit(cls, train: DataFrame, roles: ColumnRoles | None = None) -> "FeatureBuilder":
        """Fits the exact robust scaler of each scaled column on ``train``.

        The statistics use every training row whose value is not NaN - rows
        that assembly later drops for another missing feature included.
        """
        roles = roles or ColumnRoles()
        fits = tuple(ScalerFit.from_stats(robust_stats(train, c)) for c in roles.scaled)
        return cls(roles, fits)

    def feature_array(self) -> F.Column:
        """The feature vector as an ``array<double>`` expression."""
        parts = [F.col(c).cast("double") for c in self.roles.passthrough]
        parts += [s.expression() for s in self.scalers]
        return F.array(*parts)

    def with_fills(self, fills: dict[str, float]) -> "FeatureBuilder":
        """The same building, filling missing values of the given columns instead of skipping the row."""
        return FeatureBuilder(self.roles, self.scalers, tuple(sorted(fills.items())))

    def transform(self, df: DataFrame, out_col: str = FEATURES_COL) -> DataFrame:
        """Fills the configured columns, drops rows still missing a feature, adds ``out_col``.

        One projection and one filter, inside whole-stage code generation.
        """
        if self.fills:
            df = df.select(
                *[
                    F.when(is_missing(c), F.lit(dict(self.fills)[c])).otherwise(F.col(c)).alias(c)
                    if c in dict(self.fills)
                    else F.col(c)
                    for c in df.columns
                ]
            )
        return feature_ready(df, self.roles.features).withColumn(out_col, self.feature_array())

    def to_json(self) -> str:
        return json.dumps(
            {
                "passthrough": list(self.roles.passthrough),
                "scaled": list(self.roles.scaled),
                "target": self.roles.target,
                "key": self.roles.key,
                "scalers": [
                    {
                        "column": s.column,
                        "median": s.median,
                        "iqr": s.iqr,
                        "centre_only_on_zero_iqr": s.centre_only_on_zero_iqr,
                    }
                    for s in self.scalers
                ],
                "fills": [[c, v] for c, v in self.fills],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureBuilder":
        d = json.loads(text)
        roles = ColumnRoles(tuple(d["passthrough"]), tuple(d["scaled"]), d["target"], d["key"])
        scalers = tuple(
            ScalerFit(s["column"], s["median"], s["iqr"], s["centre_only_on_zero_iqr"]) for s in d["scalers"]
        )
        return cls(roles, scalers, tuple((c, v) for c, v in d.get("fills", [])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the fit as a one-line JSON table at ``path``, replacing an earlier save."""
        spark.createDataFrame([(self.to_json(),)], "fit string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureBuilder":
        row = spark.read.text(path).first()
        if row is None:
            raise FileNotFoundError(f"no saved feature building at {path}")
        return cls.from_json(row[0])


def median_fills(train: DataFrame, columns: list[str], accuracy: int = 10000) -> dict[str, float]:
    """Sketch medians of each column over its present, non-NaN values: one pass over ``train``.

    Columns with no value get 0.0.
    """
    row = train.agg(
        *[F.percentile_approx(F.when(~F.isnan(c), F.col(c)), 0.5, accuracy).alias(f"_m{i}") for i, c in enumerate(columns)]
    ).first()
    return {c: (float(row[f"_m{i}"]) if row[f"_m{i}"] is not None else 0.0) for i, c in enumerate(columns)}


def to_ml_vector(
    df: DataFrame, array_col: str = FEATURES_COL, out_col: str = FEATURES_COL, clamp_infinite: bool = True
) -> DataFrame:
    """Converts an ``array<double>`` column to an MLlib dense vector column.

    MLlib refuses infinite vector values, while an infinite amount is a valid
    feature value here.  With ``clamp_infinite`` (the default) +/-Infinity
    becomes +/-Double.MAX_VALUE, which keeps every value's order, so tree
    splits treat the row exactly as they would treat the infinite value.
    """
    from pyspark.ml.functions import array_to_vector

    arr = F.col(array_col)
    if clamp_infinite:
        big = 1.7976931348623157e308
        arr = F.transform(
            arr,
            lambda x: F.when(x == F.lit(float("inf")), F.lit(big))
            .when(x == F.lit(float("-inf")), F.lit(-big))
            .otherwise(x),
        )
    return df.withColumn(out_col, array_to_vector(arr))
