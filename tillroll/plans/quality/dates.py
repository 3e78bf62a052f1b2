"""Repair suggestions for order dates that time-series reports would drop or assign to the wrong period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import LENIENT_DATE_FORMATS, to_date_lenient, to_utc_date
from tillroll.functions.orders import order_date
from tillroll.operators.rows import empty_strings_to_null


def suggest_date_repairs(orders: DataFrame) -> DataFrame:
    """Suggest a repair for each order date string that is unparseable or later than its received date.

    Returns one row per string and `received_day`, with the order count in `orders`. `repaired_date` comes from the
    first date format (`layout`) that parses to a date on or before the received date; both are null if none does.
    Each string is parsed once per received date rather than once per order.
    """
    date_counts = empty_strings_to_null(orders).groupBy(
        "order_datetime", to_utc_date("received_at").alias("received_day")
    )
    date_counts = date_counts.agg(F.count("*").alias("orders"))

    def is_plausible(parsed_date: Column) -> Column:
        return (parsed_date <= F.col("received_day")).eqNullSafe(True)

    def try_parse(date_format: str) -> Column:
        parsed_date = to_date_lenient("order_datetime", date_format)
        return F.when(
            is_plausible(parsed_date),
            F.struct(
                F.lit(date_format).alias("layout"), parsed_date.alias("repaired_date")
            ),
        )

    # Drop valid dates with explode, because a filter would be pushed down below the aggregation.
    repair = F.when(
        ~is_plausible(order_date()),
        F.array(F.coalesce(*map(try_parse, LENIENT_DATE_FORMATS))),
    )
    return date_counts.withColumn("repair", F.explode(repair)).select(
        *date_counts.columns, "repair.*"
    )
