"""Forecast daily order value."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket
from tillroll.functions.numbers import safe_divide
from tillroll.functions.orders import order_amount
from tillroll.operators.pairs import join_customer_orders_weighted
from tillroll.operators.report import sum_by_age_bucket
from tillroll.operators.rows import filter_dated_orders, drop_cancelled

# Both are whole weeks, so that the periods being compared cover the same weekdays.
_LEVEL_DAYS = 56
_YEAR_DAYS = 364
# The number of customer-order pairs at which last year's seasonal change is shrunk by half.
_SEASONAL_SHRINKAGE = 200


def forecast_by_age_bucket(
    customers: DataFrame, orders: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Forecast daily order value per age bucket for `days` days from `start`, alongside the actuals.

    The forecast is the product of a level, a weekday factor and a seasonal factor from the same weeks a year ago, all
    estimated from earlier days. The level is a median and the factors use order counts, so one huge order skews none.
    """
    if not 0 < days <= _YEAR_DAYS:
        raise ValueError(f"A forecast covers 1 to {_YEAR_DAYS} days.")
    day = F.col("day")
    bucket_window = Window.partitionBy("age_bucket")
    weekday_window = Window.partitionBy("age_bucket", F.pmod(day, F.lit(7)))

    def pairs_in_period(first_day: int, num_days: int) -> Column:
        return F.when(day.between(first_day, first_day + num_days - 1), F.col("pairs"))

    last_year_pairs = pairs_in_period(-_YEAR_DAYS, _YEAR_DAYS)
    weekday_factor = safe_divide(
        F.avg(last_year_pairs).over(weekday_window),
        F.avg(last_year_pairs).over(bucket_window),
    )
    series = _build_daily_series(customers, orders, start, days).withColumn(
        "weekday", weekday_factor
    )

    level = F.median(
        F.when(
            day.between(-_LEVEL_DAYS, -1), safe_divide(F.col("total"), F.col("weekday"))
        )
    ).over(bucket_window)
    baseline_pairs = pairs_in_period(-_YEAR_DAYS - _LEVEL_DAYS, _LEVEL_DAYS)
    seasonal_pairs = pairs_in_period(-_YEAR_DAYS, days)
    expected = F.avg(baseline_pairs).over(bucket_window) * days
    seasonal_change = (
        safe_divide(F.sum(seasonal_pairs).over(bucket_window), expected) - 1
    )
    seasonal_factor = 1 + F.coalesce(
        seasonal_change * expected / (expected + _SEASONAL_SHRINKAGE), F.lit(0)
    )
    forecast = F.greatest(level * F.col("weekday") * seasonal_factor, F.lit(0.0))
    return (
        series.withColumn("forecast_total", forecast)
        .where(day >= 0)
        .select(
            "age_bucket",
            F.date_add(F.lit(start), day).alias("order_date"),
            F.col("total").cast("double").alias("actual_total"),
            "forecast_total",
        )
    )


def _build_daily_series(
    customers: DataFrame, orders: DataFrame, start: date, days: int
) -> DataFrame:
    """Return pair counts and totals for every bucket and `day` (offset from `start`) in the lookback and horizon."""
    first_day = -_YEAR_DAYS - _LEVEL_DAYS
    orders_in_range = filter_dated_orders(drop_cancelled(orders)).withColumn(
        "day", F.datediff("order_date", F.lit(start))
    )
    orders_in_range = orders_in_range.where(F.col("day").between(first_day, days - 1))
    sales = join_customer_orders_weighted(
        customers,
        orders_in_range,
        [age_bucket().alias("age_bucket")],
        ["day", "order_total"],
    )
    daily_totals = sales.groupBy("day", "age_bucket").agg(
        F.sum("copies").alias("pairs"),
        F.sum(order_amount() * F.col("copies")).alias("total"),
    )
    calendar = orders.sparkSession.range(first_day, days, numPartitions=1).select(
        F.col("id").cast("int").alias("day")
    )
    return sum_by_age_bucket(
        daily_totals.unionByName(calendar, allowMissingColumns=True),
        ["pairs", "total"],
        per=["day"],
    )
