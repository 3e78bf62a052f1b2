"""Impact of orphan, duplicate and malformed join keys on the reported total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_as_zero, to_amount, sum_amounts
from tillroll.functions.orders import (
    is_cancelled,
    has_invalid_amount,
    is_cancelled_lenient,
    order_amount,
)
from tillroll.functions.text import folded, normalize_id, null_as_empty
from tillroll.layout import CUSTOMER_COLUMNS
from tillroll.operators.pairs import count_customer_rows
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids, drop_cancelled

# Gender abbreviations and amount formatting characters found in exports.
_GENDER_ABBREVIATIONS = {"f": "female", "m": "male"}
_AMOUNT_FORMATTING_CHARS = "$€,"


def find_orphan_keys(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find ids in non-cancelled orders that match no customer, with their order value and a suggested customer id."""
    orphans = _non_cancelled_totals_by_id(orders).join(
        count_customer_rows(customers), "id", "left_anti"
    )
    suggestions = customers.groupBy(normalize_id("id").alias("form")).agg(
        F.min("id").alias("suggested_id")
    )
    joined = orphans.withColumn("form", normalize_id("id")).join(
        suggestions, "form", "left"
    )
    return joined.select(
        "id",
        "kept_orders",
        F.col("total").cast("double").alias("order_total"),
        "suggested_id",
    )


def find_duplicate_keys(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find duplicate customer ids, how their rows differ, and how much the join fan-out overstates the total."""
    variants = (
        empty_strings_to_null(drop_null_ids(customers))
        .groupBy(*CUSTOMER_COLUMNS)
        .count()
    )
    gender = null_as_empty("gender")
    key_stats = variants.groupBy("id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("distinct_rows"),
        (F.min(gender) != F.max(gender)).alias("gender_conflict"),
    )
    duplicates = key_stats.where(F.col("copies") > 1).join(
        _non_cancelled_totals_by_id(orders), "id", "left"
    )
    return duplicates.select(
        *key_stats.columns,
        null_as_zero("kept_orders").alias("kept_orders"),
        (null_as_zero("total") * (F.col("copies") - 1))
        .cast("double")
        .alias("overstated_total"),
    )


def reconcile_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile all loaded orders with the reported total, returning one row per stage.

    loaded = cancelled + id_missing + id_unknown + matched, and reported = matched + multiplied.
    """
    measure_names = ("rows", "zeroed", "total")
    measures = dict(
        zip(
            measure_names,
            (F.lit(1), has_invalid_amount().cast("int"), order_amount()),
            strict=True,
        )
    )
    per_id = empty_strings_to_null(orders).groupBy(
        "id", is_cancelled().alias("cancelled")
    )
    per_id = per_id.agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    outcome = (
        F.when(F.col("cancelled"), "cancelled")
        .when(F.col("id").isNull(), "id_missing")
        .when(F.col("copies").isNull(), "id_unknown")
        .otherwise("matched")
    )
    per_outcome = per_id.join(count_customer_rows(customers), "id", "left").groupBy(
        outcome.alias("fate"), "copies"
    )
    per_outcome = per_outcome.agg(*(F.sum(name).alias(name) for name in measure_names))

    def weight_for(outcome_name: str, weight: Column | int = 1) -> Column:
        return F.when(F.col("fate") == outcome_name, weight)

    stage_weights = {
        "loaded": F.lit(1),
        **{
            stage: weight_for(stage)
            for stage in ("cancelled", "id_missing", "id_unknown", "matched")
        },
        "multiplied": weight_for("matched", F.col("copies") - 1),
        "reported": weight_for("matched", F.col("copies")),
    }
    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            null_as_zero(F.sum(F.col("rows") * weight)).alias("row_count"),
            null_as_zero(F.sum(F.col("zeroed") * weight)).alias("zeroed_rows"),
            sum_amounts(F.col("total") * weight).alias("order_total"),
        )
        for stage, weight in stage_weights.items()
    )
    return per_outcome.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def repaired_total_by_gender(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum order value by gender after fixing common export formatting issues in ids, statuses, amounts and genders.

    Customers are deduplicated by normalized id, so no order is double-counted.
    """
    normalized_customers = customers.select(
        normalize_id("id").alias("form"), folded("gender").alias("gender")
    )
    normalized_customers = normalized_customers.replace(
        _GENDER_ABBREVIATIONS, subset=["gender"]
    )
    buyers = normalized_customers.groupBy("form").agg(F.min("gender").alias("gender"))

    amount = to_amount(F.translate("order_total", _AMOUNT_FORMATTING_CHARS, ""))
    sales = orders.where(~is_cancelled_lenient()).groupBy(
        normalize_id("id").alias("form")
    )
    sales = sales.agg(F.count("*").alias("orders"), F.sum(amount).alias("total"))
    by_gender = sales.join(buyers, "form").groupBy("gender")
    return by_gender.agg(
        F.sum("orders").alias("kept_orders"), sum_amounts("total").alias("order_total")
    )


def _non_cancelled_totals_by_id(orders: DataFrame) -> DataFrame:
    per_id = drop_cancelled(drop_null_ids(orders)).groupBy("id")
    return per_id.agg(
        F.count("*").alias("kept_orders"), F.sum(order_amount()).alias("total")
    )
