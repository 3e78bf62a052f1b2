"""Report the total value of non-cancelled orders by gender, or by age bucket if no buyer has a gender.

The report is built in two steps. `aggregate_report_cells` runs the expensive aggregation, producing one cell per
gender and age bucket. Cells are additive, so streaming and backlog jobs share the second step, which converts cells
to chart bars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import ReportError
from tillroll.functions.customers import AGE_LABELS, age_bucket
from tillroll.functions.numbers import null_as_zero
from tillroll.functions.text import as_label, quoted
from tillroll.layout import JOIN_KEY_MARKER
from tillroll.operators.ordered import OrderedRows
from tillroll.operators.pairs import aggregate_buyer_totals, count_rows_per_id
from tillroll.operators.rows import drop_cancelled, select_exact
from tillroll.scratch import materialize_with_count

BY_GENDER = "gender"
BY_AGE_BUCKET = "age_bucket"

# Source columns required in addition to the join keys. A missing gender column is treated as all null.
REQUIRED_CUSTOMER_COLUMNS = ("Full_Name", "age")
REQUIRED_ORDER_COLUMNS = ("Order_Status", "Order_Total")

_NO_PAIRS_MESSAGE = "No order is left to report: none both matches a customer's id and is not cancelled."

# Gender is free text, so its cardinality is unbounded. Above this many cells, row numbering is split across tasks.
_MAX_CELLS_PER_TASK = 100_000


def detect_join_key(columns: Sequence[str]) -> str:
    """Return the first column name that contains 'Id' (case-sensitive)."""
    for name in columns:
        if JOIN_KEY_MARKER in name:
            return name
    raise ReportError(
        f"No join key: none of the columns {list(columns)} has '{JOIN_KEY_MARKER}' in its name."
    )


def select_report_inputs(
    customers: DataFrame,
    orders: DataFrame,
    customer_key: str | None = None,
    order_key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Select the report's input columns from both tables, renaming source headers to internal column names."""
    return (
        _select_report_columns(
            customers, customer_key, REQUIRED_CUSTOMER_COLUMNS, optional=["gender"]
        ),
        _select_report_columns(orders, order_key, REQUIRED_ORDER_COLUMNS),
    )


def aggregate_report_cells(
    customers: DataFrame, orders: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the count (`pairs`) and `total` of non-cancelled customer-order pairs by gender and age bucket.

    Either dimension may be null. `per` lists customer columns that group the cells into separate reports.
    """
    totals = aggregate_buyer_totals(
        customers,
        drop_cancelled(orders),
        [*per, "gender", age_bucket().alias("age_bucket")],
    )
    cells = totals.groupBy(*per, "gender", "age_bucket")
    return cells.agg(F.sum("pairs").alias("pairs"), F.sum("total").alias("total"))


def make_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the report's bars: dimension, position, label and order_total.

    Raises ReportError if no non-cancelled order matches a customer.
    """
    return report_from_cells(aggregate_report_cells(customers, orders))


def require_pairs(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Raise ReportError if no non-cancelled order matches a customer.

    Returns the `count_rows_per_id` result used for the check, which excludes cancelled orders.
    """
    id_counts = count_rows_per_id(customers, drop_cancelled(orders))
    if id_counts.where(F.least("left_rows", "right_rows") > 0).isEmpty():
        raise ReportError(_NO_PAIRS_MESSAGE)
    return id_counts


def materialize_cells(
    cells: DataFrame, may_be_empty: bool = False
) -> tuple[DataFrame, int]:
    """Return the materialized cells and their count. Empty input raises ReportError unless `may_be_empty` is set."""
    cells, cell_count = materialize_with_count(cells)
    if not cell_count and not may_be_empty:
        raise ReportError(_NO_PAIRS_MESSAGE)
    return cells, cell_count


def report_from_cells(
    cells: DataFrame,
    may_be_empty: bool = False,
    max_cells_per_task: int = _MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Build the bars for a single report. Empty input raises ReportError unless `may_be_empty` is set."""
    cells, cell_count = materialize_cells(cells, may_be_empty)
    if cell_count <= max(max_cells_per_task, len(AGE_LABELS) + 1):
        return report_bars(cells)
    totals = cells.groupBy(F.col("gender").isNull().alias("is_last"), "gender").agg(
        F.sum("total").alias("total")
    )
    numbered = (
        OrderedRows.in_slices(totals, [], ["is_last", "gender"])
        .with_running_sums(position=F.lit(1))
        .rows()
    )
    return numbered.select(
        *_bar_columns(
            F.lit(BY_GENDER),
            F.col("position"),
            as_label(F.col("gender")),
            F.col("total"),
        )
    )


def report_bars(cells: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the report bars for each `per` group. A group's distinct genders must fit in a single row.

    Genders are sorted by code point, nulls last. Age reports always include all five buckets, in age order.
    """
    gender_totals = cells.groupBy(*per, "gender").agg(
        F.sum("total").alias("total"),
        *(_sum_in_bucket("total", label).alias(label) for label in AGE_LABELS),
    )
    sorted_totals = F.sort_array(
        F.collect_list(F.struct(F.col("gender").isNull(), "gender", "total"))
    )
    by_gender = F.transform(
        sorted_totals,
        lambda bar: F.struct(as_label(bar.gender).alias("label"), bar.total),
    )
    by_age = F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.sum(quoted(label)).alias("total"))
            for label in AGE_LABELS
        )
    )
    has_gender = F.count("gender") > 0
    reports = gender_totals.groupBy(*per).agg(
        choose_dimension(F.count("*"), F.count("gender")).alias("dimension"),
        F.when(has_gender, by_gender).when(F.count("*") > 0, by_age).alias("bars"),
    )
    bars = reports.select(*per, "dimension", F.posexplode("bars").alias("index", "bar"))
    return bars.select(
        *per,
        *_bar_columns(
            F.col("dimension"),
            F.col("index") + 1,
            F.col("bar.label"),
            F.col("bar.total"),
        ),
    )


def age_bars(cells: DataFrame) -> DataFrame:
    """Build the five age bucket bars, whether or not gender is available."""
    buckets = sum_by_age_bucket(cells, ["total"])
    return buckets.select(
        *_bar_columns(
            F.lit(BY_AGE_BUCKET), F.col("position"), F.col("age_bucket"), F.col("total")
        )
    )


def choose_dimension(pair_count: Column, pairs_with_gender: Column) -> Column:
    """Return the report dimension: gender if any pair has one, otherwise age bucket, or null if there are no pairs."""
    return F.when(pairs_with_gender > 0, BY_GENDER).when(pair_count > 0, BY_AGE_BUCKET)


def sum_by_age_bucket(
    cells: DataFrame, measures: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures by age bucket for each `per` group, returning all five buckets with their `position`.

    Empty buckets default to 0, and cells with a null bucket are excluded.
    """
    buckets = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("age_bucket"),
            *(_sum_in_bucket(measure, label).alias(measure) for measure in measures),
        )
        for position, label in enumerate(AGE_LABELS, start=1)
    )
    return (
        cells.groupBy(*per)
        .agg(F.array(*buckets).alias("buckets"))
        .select(*per, F.inline("buckets"))
    )


def _sum_in_bucket(measure: str, label: str) -> Column:
    return null_as_zero(F.sum(F.when(F.col("age_bucket") == label, F.col(measure))))


def _bar_columns(
    dimension: Column, position: Column, label: Column, total: Column
) -> list[Column]:
    return [
        dimension.alias("dimension"),
        position.cast("int").alias("position"),
        label.alias("label"),
        total.cast("double").alias("order_total"),
    ]


def _select_report_columns(
    df: DataFrame,
    join_key: str | None,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    join_key = join_key or detect_join_key(df.columns)
    missing = [name for name in (join_key, *required) if name not in df.columns]
    if missing:
        raise ReportError(
            f"The report needs the columns {missing}, but the table has only {df.columns}."
        )
    columns = [*required, *optional]
    return select_exact(df, [join_key, *columns]).toDF("id", *map(str.lower, columns))
