"""Detect anomalous orders files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_number
from tillroll.functions.orders import (
    is_cancelled,
    has_invalid_amount,
    order_date,
    parse_rating,
)
from tillroll.functions.text import normalize_id
from tillroll.layout import ORDER_COLUMNS
from tillroll.operators.rows import empty_strings_to_null
from tillroll.scratch import materialize

# Files vary by more than sampling noise, so a file's effective sample size is capped at this many rows.
_MAX_EVIDENCE = 400
# Fraction of files trimmed from each tail when computing the baseline.
_TRIM_FRACTION = 0.02
# For a normal distribution, 90% of absolute deviations are smaller than this many standard deviations.
_NINTH_DECILE = 1.645


def detect_delivery_anomalies(orders: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one row per delivery, with an `alert` if any of its metrics is an outlier among all deliveries.

    The metrics are the row count, the typical order value, units and rating, and the fractions of rows that are
    cancelled, have an invalid id, date or total, or are missing each field. `anomaly_score` is the largest absolute
    robust z-score, adjusted for sampling noise in small files. `reasons` lists the metrics that exceed the threshold,
    most extreme first.
    """
    metrics = _compute_delivery_metrics(orders)
    scored = _with_z_scores(metrics).withColumn("size", F.abs("departure"))
    reason = F.concat(
        "measure", F.when(F.col("departure") > 0, "_high").otherwise("_low")
    )
    # The collected list is bounded because a delivery has one row per metric.
    flagged = F.collect_list(
        F.when(F.col("size") > threshold, F.struct("size", reason.alias("reason")))
    )
    return scored.groupBy("delivery_id", "received_at", "row_count").agg(
        F.round(F.max("size"), 3).alias("anomaly_score"),
        (F.max("size") > threshold).alias("alert"),
        F.array_join(F.sort_array(flagged, asc=False)["reason"], ",").alias("reasons"),
    )


def _compute_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Return one row per delivery and metric, with its `value`, sample size (`rows`) and per-row noise floor."""

    def build_metric(
        name: str,
        value: Column,
        sample_size: Column,
        min_stddev: float,
        is_proportion: bool = False,
    ) -> Column:
        parts = {
            "measure": name,
            "value": value,
            "rows": sample_size,
            "least_noise": min_stddev,
            "is_share": is_proportion,
        }
        return F.struct(*(F.lit(part).alias(field) for field, part in parts.items()))

    means = {
        "order_value": F.log1p(F.abs(to_number("order_total"))),
        "units": F.log1p(F.abs(to_number("order_count"))),
        "rating": parse_rating().cast("double"),
    }
    proportions = {
        "cancelled": is_cancelled(),
        "damaged_id": ~F.col("id").eqNullSafe(normalize_id("id")),
        "undated": order_date().isNull(),
        "unreadable_total": has_invalid_amount(),
        **{f"missing_{name}": F.col(name).isNull() for name in ORDER_COLUMNS},
    }
    row_count = F.count("*")
    metrics = F.array(
        build_metric("row_count", F.log(row_count), F.lit(1).cast("bigint"), 0.25),
        *(
            build_metric(name, F.avg(value), F.count(value), 0.1)
            for name, value in means.items()
        ),
        *(
            build_metric(
                name,
                F.count_if(condition) / row_count,
                row_count,
                1.0,
                is_proportion=True,
            )
            for name, condition in proportions.items()
        ),
    )
    deliveries = (
        empty_strings_to_null(orders)
        .groupBy("delivery_id")
        .agg(
            F.min("received_at").alias("received_at"),
            row_count.alias("row_count"),
            metrics.alias("measures"),
        )
    )
    exploded = deliveries.select(
        "delivery_id", "received_at", "row_count", F.inline("measures")
    )
    return materialize(exploded.where(F.col("rows") > 0))


def _with_z_scores(metrics: DataFrame) -> DataFrame:
    """Add `departure`, the robust z-score of each value relative to its metric's trimmed mean."""
    value = F.col("value")
    trim_bounds = _compute_baseline_stats(
        metrics, ends=F.percentile_approx(value, [_TRIM_FRACTION, 1 - _TRIM_FRACTION])
    )
    is_within_bounds = value.between(F.col("ends")[0], F.col("ends")[1])
    baselines = _compute_baseline_stats(
        metrics.join(trim_bounds, "measure"),
        usual=F.avg(F.when(is_within_bounds, value)),
    )

    def stabilize_variance(column: Column) -> Column:
        """Apply the arcsine transform to proportions, so the per-row variance is 1 regardless of the proportion."""
        return F.when(F.col("is_share"), 2 * F.asin(F.sqrt(column))).otherwise(column)

    deviation = (
        stabilize_variance(value) - stabilize_variance(F.col("usual"))
    ) / F.sqrt(1 / F.col("rows") + 1 / _MAX_EVIDENCE)
    deviations = metrics.join(baselines, "measure").withColumn("gap", deviation)
    stddevs = _compute_baseline_stats(
        deviations, noise=F.percentile_approx(F.abs("gap"), 0.9) / _NINTH_DECILE
    )
    return deviations.join(stddevs, "measure").withColumn(
        "departure", F.col("gap") / F.greatest("noise", "least_noise")
    )


def _compute_baseline_stats(metrics: DataFrame, **statistics: Column) -> DataFrame:
    """Aggregate statistics over all deliveries. The result has only one row per metric, so it is broadcast."""
    stats = metrics.groupBy("measure").agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )
    return F.broadcast(materialize(stats))
