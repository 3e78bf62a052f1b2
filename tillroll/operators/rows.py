"""Row filters and cleaning steps shared by most jobs.

Filters are applied to raw values, before any cleaning, to allow predicate pushdown.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import is_cancelled, order_date
from tillroll.functions.text import quoted


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.replace("", None)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty id, since they cannot be matched."""
    return df.where(F.col("id") != "")


def drop_cancelled(orders: DataFrame) -> DataFrame:
    """Drop orders whose status is exactly CANCELLED. Reports count all other orders."""
    return orders.where(~is_cancelled())


def drop_null_items(orders: DataFrame) -> DataFrame:
    """Drop orders with a null or empty item."""
    return orders.where(F.col("item") != "")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have a valid date, with the parsed date in `order_date`."""
    return with_expensive_column(orders, "order_date", order_date()).where(
        F.col("order_date").isNotNull()
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    After a plain `withColumn`, Spark inlines the expression into every filter on the column. Wrapping it in a
    generator acts as an optimizer barrier and prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def select_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by case-sensitive name and cast them to string. Missing columns are filled with null.

    Spark would resolve `Id` to `ID`, so columns are selected by position.
    """
    source_columns = df.columns
    positional_df = df.toDF(*(f"_{index}" for index in range(len(source_columns))))
    exprs = (
        (
            F.col(f"_{source_columns.index(name)}")
            if name in source_columns
            else F.lit(None)
        )
        for name in columns
    )
    return positional_df.select(
        *(
            expr.cast("string").alias(name)
            for expr, name in zip(exprs, columns, strict=True)
        )
    )


def from_header_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the standard header columns and rename them to internal column names."""
    return df.select(
        *(
            F.col(quoted(header_name)).alias(column)
            for header_name, column in column_mapping.items()
        )
    )


def to_header_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped string columns and rename them to their standard header names."""
    return df.select(
        *(
            F.col(column).alias(header_name)
            for header_name, column in column_mapping.items()
        )
    )
