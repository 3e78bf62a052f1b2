"""Order value by customer demographics and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket_or_unknown, has_valid_coordinates
from tillroll.functions.dates import month_label
from tillroll.functions.numbers import null_as_zero, safe_divide, to_number, sum_amounts
from tillroll.functions.orders import is_cancelled, order_date
from tillroll.layout import UNKNOWN
from tillroll.operators.pairs import aggregate_buyer_totals
from tillroll.operators.rows import drop_cancelled
from tillroll.session import estimate_task_count

# Maps each cube dimension to the bit it sets in the `rolled_up` grouping ID when it is rolled up.
CUBE_DIMENSIONS = {"gender": 4, "age_bucket": 2, "order_month": 1}
# On-disk order bytes per task for the buyer sort. The data is many times larger in memory.
_ORDER_BYTES_PER_TASK = 4 << 20


def build_dashboard_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a gender, age bucket and month cube of non-cancelled pair counts, exact distinct buyers and order value.

    A distinct count would hold each buyer in memory once per cube row it belongs to. Instead, one representative row
    per buyer is counted in each cube row. This makes buyer counts additive, like customer-order pair counts, so all
    subtotals can be derived from the small set of base cells.
    """
    month = F.coalesce(month_label(order_date()), F.lit(UNKNOWN)).alias("order_month")
    buyer_totals = aggregate_buyer_totals(
        customers, drop_cancelled(orders), _segment_columns(), [month]
    )
    cells = _aggregate_cube_cells(
        buyer_totals.repartition(
            estimate_task_count(orders, _ORDER_BYTES_PER_TASK), "id"
        )
    )
    grouping_sets = cells.select(
        *CUBE_DIMENSIONS,
        "pairs",
        "total",
        F.posexplode("buyers").alias("rolled_up", "buyers"),
    )
    dimension_cols = (
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    )
    return grouping_sets.groupBy("rolled_up", *dimension_cols).agg(
        F.sum("pairs").alias("kept_pairs"),
        F.sum("buyers").alias("buyers"),
        sum_amounts("total").alias("order_total"),
    )


def cancellations_by_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the cancellation rate and cancelled value of customer-order pairs by gender and age bucket."""
    buyer_totals = aggregate_buyer_totals(
        customers, orders, _segment_columns(), [is_cancelled().alias("cancelled")]
    )
    cancelled_pairs = null_as_zero(F.sum(F.when(F.col("cancelled"), F.col("pairs"))))
    return buyer_totals.groupBy("gender", "age_bucket").agg(
        F.sum("pairs").alias("all_pairs"),
        cancelled_pairs.alias("cancelled_pairs"),
        safe_divide(cancelled_pairs, F.sum("pairs")).alias("cancellation_rate"),
        sum_amounts(F.when(F.col("cancelled"), F.col("total"))).alias(
            "cancelled_total"
        ),
    )


def total_by_location(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate buyers, non-cancelled customer-order pairs and order value by one-degree grid cell.

    Customers without valid coordinates are grouped into a single null cell.
    """
    grid_cols = {
        f"cell_{axis}": F.when(
            has_valid_coordinates(), F.floor(to_number(axis)).try_cast("int")
        )
        for axis in ("latitude", "longitude")
    }
    buyer_totals = aggregate_buyer_totals(
        customers,
        drop_cancelled(orders),
        [expr.alias(name) for name, expr in grid_cols.items()],
    )
    return buyer_totals.groupBy(*grid_cols).agg(
        F.count("*").alias("buyers"),
        F.sum("pairs").alias("kept_pairs"),
        sum_amounts("total").alias("order_total"),
    )


def _aggregate_cube_cells(buyer_totals: DataFrame) -> DataFrame:
    """Aggregate `pairs`, `total` and a `buyers` array indexed by `rolled_up` for each gender, age bucket and month.

    An id has the same months in all of its segments, so its first segment and first month can be chosen independently.
    """

    def is_first(order_cols: list[str], partition_cols: list[str]) -> Column:
        return (
            F.rank().over(
                Window.partitionBy("id", *partition_cols).orderBy(*order_cols)
            )
            == 1
        )

    # This ordering lets the first three windows share a single sort.
    first_row_flags = {
        "first_month": is_first(["order_month"], ["gender", "age_bucket"]),
        "first_age": is_first(["age_bucket"], ["gender"]),
        "first_segment": is_first(["gender", "age_bucket"], []),
        "first_gender": is_first(["gender"], ["age_bucket"]),
    }
    buyer_counts = (
        F.count_if(segment_flag & month_flag)
        for segment_flag in (
            F.lit(True),
            F.col("first_age"),
            F.col("first_gender"),
            F.col("first_segment"),
        )
        for month_flag in (F.lit(True), F.col("first_month"))
    )
    by_cell = buyer_totals.withColumns(first_row_flags).groupBy(*CUBE_DIMENSIONS)
    return by_cell.agg(
        F.sum("pairs").alias("pairs"),
        F.sum("total").alias("total"),
        F.array(*buyer_counts).alias("buyers"),
    )


def _segment_columns() -> list[Column]:
    return [F.col("gender"), age_bucket_or_unknown().alias("age_bucket")]
