"""Data quality rules for counting violations and quarantining rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket, has_valid_coordinates
from tillroll.functions.dates import to_utc_date
from tillroll.functions.numbers import null_as_zero
from tillroll.functions.orders import (
    is_cancelled,
    is_whole_rating,
    has_invalid_amount,
    is_cancelled_lenient,
    order_date,
)
from tillroll.functions.text import is_email
from tillroll.layout import ORDER_COLUMNS
from tillroll.operators.pairs import count_customer_rows
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids
from tillroll.operators.skew import salted_join
from tillroll.sources.tables import Table, overwrite_tables


def order_rule_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the checked and failed row counts for each order rule."""
    row_rules = {
        "id_missing": F.col("id").isNull(),
        "date_invalid": order_date().isNull(),
        "date_in_future": order_date() > to_utc_date("received_at"),
        "status_missing": F.col("order_status").isNull(),
        "status_variant": is_cancelled_lenient() & ~is_cancelled(),
        "total_invalid": has_invalid_amount(),
        "rating_invalid": F.col("rating").isNotNull() & ~is_whole_rating(),
    }
    orphans = _count_rows_by(drop_null_ids(orders), "id").join(
        count_customer_rows(customers), "id", "left_anti"
    )
    return _count_rule_violations(
        orders, row_rules, {"id_unknown": orphans.select("rows")}
    )


def customer_rule_counts(customers: DataFrame) -> DataFrame:
    """Return the checked and failed row counts for each customer rule."""
    row_rules = {
        "id_missing": F.col("id").isNull(),
        "gender_missing": F.col("gender").isNull(),
        "age_invalid": age_bucket().isNull(),
        "location_invalid": F.coalesce("latitude", "longitude").isNotNull()
        & ~has_valid_coordinates(),
        "email_invalid": ~is_email("email_adress"),
    }
    group_rules = {
        "id_repeated": count_customer_rows(customers)
        .where(F.col("copies") > 1)
        .select("copies"),
        "gender_variant": _count_inconsistent_spellings(customers),
    }
    return _count_rule_violations(customers, row_rules, group_rules)


def with_quarantine_reasons(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a `reasons` column listing why reports would drop, zero out or double-count an order (empty if valid)."""
    joined = salted_join(
        empty_strings_to_null(orders), count_customer_rows(customers), "id", "left"
    )
    error_conditions = {
        "id_missing": F.col("id").isNull(),
        "id_unknown": F.col("id").isNotNull() & F.col("copies").isNull(),
        "id_ambiguous": F.col("copies") > 1,
        "date_invalid": order_date().isNull(),
        "total_invalid": has_invalid_amount(),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in error_conditions.items())
    )
    return joined.select(*orders.columns, reasons.alias("reasons"))


def split_orders(
    customers: DataFrame,
    orders: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
) -> None:
    """Overwrite `accepted_table` with the valid orders, and `quarantine_table` with the rest and their reasons."""
    validated = with_quarantine_reasons(
        customers, orders.select(*ORDER_COLUMNS, "delivery_id")
    )
    accepted_table.create(validated.drop("reasons").schema)
    overwrite_tables(
        validated,
        {accepted_table: F.col("reasons") == "", quarantine_table: F.lit(True)},
    )


def _count_rule_violations(
    df: DataFrame, row_rules: Mapping[str, Column], group_rules: Mapping[str, DataFrame]
) -> DataFrame:
    """Count violations per rule, evaluating all `row_rules` in one pass.

    Each value in `group_rules` is a single-column DataFrame of failed row counts to sum.
    """
    violation_counts = (
        F.count_if(condition).alias(name) for name, condition in row_rules.items()
    )
    counts = empty_strings_to_null(df).agg(
        F.count("*").alias("checked_rows"), *violation_counts
    )
    counts = counts.withColumns(
        {
            name: group_counts.agg(null_as_zero(F.sum(*group_counts.columns))).scalar()
            for name, group_counts in group_rules.items()
        }
    )
    unpivoted = counts.unpivot(
        "checked_rows", [*row_rules, *group_rules], "rule_name", "failed_rows"
    )
    return unpivoted.select("rule_name", "checked_rows", "failed_rows")


def _count_inconsistent_spellings(customers: DataFrame) -> DataFrame:
    """For each trimmed, lowercased gender, count the rows that do not use one of its most frequent spellings."""
    spelling_counts = _count_rows_by(customers.where(F.col("gender") != ""), "gender")
    ties = spelling_counts.groupBy(F.lower(F.trim("gender")).alias("form"), "rows").agg(
        F.sum("rows").alias("tied_rows")
    )
    return (
        ties.groupBy("form")
        .agg((F.sum("tied_rows") - F.max_by("tied_rows", "rows")).alias("rarer"))
        .select("rarer")
    )


def _count_rows_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("rows"))
