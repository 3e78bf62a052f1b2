"""Data profiling for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_as_zero, to_number
from tillroll.operators.rows import empty_strings_to_null


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, numeric and exact distinct counts, maximum length and mode.

    All columns are counted in one scan and one shuffle, and each distinct value is parsed only once.
    """
    value, count = F.col("value"), F.col("count")
    unpivoted = empty_strings_to_null(df).select(
        F.posexplode(F.array(*columns)).alias("column", "value")
    )
    # Add a zero-count null placeholder per column, so every column appears in the result even if the input is empty.
    column_indices = df.sparkSession.range(len(columns), numPartitions=1)
    placeholders = column_indices.select(F.col("id").cast("int"), F.lit(None), F.lit(0))
    value_counts = unpivoted.groupBy("column", "value").count().union(placeholders)

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    profile = value_counts.groupBy("column").agg(
        F.sum(count).alias("row_count"),
        null_as_zero(F.sum(F.when(value.isNull(), count))).alias("null_rows"),
        null_as_zero(F.sum(F.when(to_number(value).isNotNull(), count))).alias(
            "number_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        null_as_zero(-most_frequent["rarity"]).alias("top_rows"),
    )
    return profile.select(
        F.get(F.lit(list(columns)), "column").alias("column_name"), *profile.columns[1:]
    )
