"""Shared model fitting helpers: logistic regression and per-buyer or per-item effects."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_as_zero
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize


def discretize(
    value: Column, step: float, min_value: float, max_value: float
) -> Column:
    """Clamp `value` to the range and round it to the nearest multiple of `step`. Null is treated as `min_value`."""
    return (
        F.rint(F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value)) / step)
        * step
    )


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return a log-odds expression that scores any DataFrame with the same columns.

    Features should be boolean or binned with `discretize`. Identical examples are first aggregated into weighted rows,
    so the data is read once and the solver iterates over a table whose size does not grow with the input.
    """
    values = F.array(*(feature.cast("double") for feature in features))
    examples = df.groupBy(
        label.cast("double").alias("label"), values.alias("values")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit finite when the data has only one class or is empty.
    prior = df.sparkSession.range(2, numPartitions=1).select(
        "id", F.lit([0.0] * len(features)), F.lit(0.5)
    )
    examples = materialize(
        examples.union(prior).sortWithinPartitions("label", "values")
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=50, tol=1e-5
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("values")))
    weights = map(float, model.coefficients)
    terms = (
        feature.cast("double") * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, start=F.lit(model.intercept))


def chance(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def adjust_scores(
    train_df: DataFrame,
    scoring_df: DataFrame,
    miss: Column,
    evidence: Column,
    cautions: Mapping[str, float],
) -> DataFrame:
    """Adjust `score` in `scoring_df` by the training residuals (`miss`) for the same key, one key column at a time.

    Effects with little `evidence` are shrunk toward 0. `cautions` maps each key column to its shrinkage strength: the
    total evidence at which an effect is shrunk by half. Null and unseen keys have no effect.
    """
    for step, (key, shrinkage) in enumerate(cautions.items(), start=1):
        effect = F.sum(miss) / (F.sum(evidence) + shrinkage)
        effects = materialize(
            train_df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(effect.alias("effect"))
        )
        scoring_df = _apply_key_effects(scoring_df, key, effects)
        if step < len(cautions):
            train_df = _apply_key_effects(train_df, key, effects)
    return scoring_df


def _apply_key_effects(df: DataFrame, key: str, effects: DataFrame) -> DataFrame:
    joined = salted_join(df, effects, key, "left")
    return joined.withColumn("score", F.col("score") + null_as_zero("effect")).drop(
        "effect"
    )
