"""Exact and approximate quantiles that avoid loading all of a group's values into one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.scratch import materialize

RankFunction = Callable[[Column], Column]

# Values are grouped into bands about 0.1% wide, so no group has more than about 100,000 bands.
_BANDS_PER_LOG = 1024
_SKETCH_POINTS = 2000
_SKETCH_ACCURACY = 10_000
# Sketches are large, so limit how many are merged in a single task.
_TASKS_PER_SKETCH = 1024


def quantile_rank(numerator: int, denominator: int) -> RankFunction:
    """Return a function that maps a group's size to the rank `ceil(size * numerator / denominator)`."""
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def values_at_ranks(
    df: DataFrame,
    key: str,
    value_col: str,
    ranks: Mapping[str, RankFunction],
    weight: Column | int = 1,
) -> DataFrame:
    """Return the values at the given 1-based ascending ranks for each non-null key, ignoring null values.

    Each rank is a function of the group's size, and each row counts `weight` times. A histogram of value bands
    locates the target ranks, so only the distinct values in the matching bands are sorted.
    """
    numeric_value = F.col(value_col).cast("double")
    band = (
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BANDS_PER_LOG
    ).cast("int")
    counts = df.groupBy(key, value_col).agg(F.sum(F.lit(weight)).alias("_rows"))
    counts = materialize(
        counts.where(F.col(value_col).isNotNull()).withColumn("_band", band)
    )

    key_window = Window.partitionBy(key)
    bands = counts.groupBy(key, "_band").agg(F.sum("_rows").alias("_band_rows"))
    bands = bands.withColumns(
        {
            "_below": F.sum("_band_rows").over(key_window.orderBy("_band"))
            - F.col("_band_rows"),
            "_size": F.sum("_band_rows").over(key_window),
        }
    )
    ranks_in_band = {
        name: rank_fn(F.col("_size")) - F.col("_below")
        for name, rank_fn in ranks.items()
    }
    bands = bands.where(
        reduce(
            or_,
            (rank.between(1, F.col("_band_rows")) for rank in ranks_in_band.values()),
        )
    )

    running_count = F.sum("_rows").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    )
    ranked = counts.join(bands, [key, "_band"]).withColumn("_reached", running_count)
    return ranked.groupBy(key).agg(
        *(
            F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
            for name, rank in ranks_in_band.items()
        )
    )


def weighted_percentiles(
    df: DataFrame, key: str, value_col: str, weight: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles weighted by the `weight` column, without replicating rows.

    Returns the key, `pct`, the exact `value_count` and a value from the group with a rank error of at most 0.06%.
    Rows with the same weight share a sketch. Each sketch is queried at evenly spaced ranks, and the points are merged.
    """
    quantiles = F.expr(
        f"array({', '.join(f'{point / _SKETCH_POINTS}d' for point in range(1, _SKETCH_POINTS + 1))})"
    )
    sketches = df.groupBy(
        key, weight, F.floor(F.spark_partition_id() / _TASKS_PER_SKETCH)
    ).agg(
        (F.count(value_col) * F.col(weight)).alias("_mass"),
        F.percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("_points"),
    )
    key_window = Window.partitionBy(key)
    points = sketches.select(
        key, "_mass", F.explode("_points").alias(value_col)
    ).withColumns(
        {
            "_reached": F.sum("_mass").over(key_window.orderBy(value_col)),
            "_all": F.sum("_mass").over(key_window),
        }
    )
    value_count = F.call_function("div", F.col("_all"), F.lit(_SKETCH_POINTS))
    return (
        points.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where(F.col("_reached") / F.col("_all") >= F.col("pct") / 100)
        .groupBy(key, "pct", value_count.alias("value_count"))
        .agg(F.min(value_col).alias(value_col))
    )
