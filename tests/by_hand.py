"""Pure-Python, row-by-row reference implementations of the library's core rules, used to compute expected results."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.odd_rows import BYTE_ORDER_MARK

AGE_BUCKETS = {
    "<18": range(18),
    "18-29": range(18, 30),
    "30-44": range(30, 45),
    "45-59": range(45, 60),
    "60+": range(60, 200),
}


def parse_number(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    value = Decimal(text)
    return (
        value.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if abs(value) < 10**22
        else None
    )


def amount(order: dict) -> Decimal:
    return parse_number(order["order_total"]) or Decimal(0)


def get_age_bucket(age: str | None) -> str | None:
    years = parse_number(age)
    return next(
        (
            label
            for label, ages in AGE_BUCKETS.items()
            if years is not None and int(years) in ages
        ),
        None,
    )


def order_date(order: dict) -> date | None:
    parts = re.fullmatch(
        r"(\d\d)/(\d\d)/(\d\d)", order["order_datetime"] or "", re.ASCII
    )
    try:
        return parts and date(2000 + int(parts[3]), int(parts[2]), int(parts[1]))
    except ValueError:
        return None


def group_rows(
    rows: Iterable[dict], key: str | Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def exclude_cancelled(orders: Iterable[dict]) -> list[dict]:
    return [order for order in orders if order["order_status"] != "CANCELLED"]


def kept_pairs(customers: Iterable[dict], orders: Iterable[dict]) -> list[dict]:
    """Inner join non-cancelled orders to customers on `id`, returning one merged row per match."""
    customers_by_id = group_rows(customers, "id")
    return [
        {**customer, **order}
        for order in exclude_cancelled(orders)
        if order["id"]
        for customer in customers_by_id.get(order["id"], ())
    ]


def build_report(joined_rows: list[dict]) -> list[tuple]:
    """Return a (dimension, position, label, total) tuple for each bar in the report."""
    rows_by_gender = group_rows(joined_rows, lambda row: row.get("gender") or None)
    if any(rows_by_gender):
        sorted_genders = sorted(
            rows_by_gender, key=lambda gender: (gender is None, gender)
        )
        bars = [
            ("gender", gender or "nan", rows_by_gender[gender])
            for gender in sorted_genders
        ]
    else:
        rows_by_bucket = group_rows(joined_rows, lambda row: get_age_bucket(row["age"]))
        bars = [
            ("age_bucket", label, rows_by_bucket.get(label, []))
            for label in AGE_BUCKETS
            if joined_rows
        ]
    return [
        (dimension, position, label, float(sum(map(amount, rows))))
        for position, (dimension, label, rows) in enumerate(bars, start=1)
    ]


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into its header and raw records."""
    lines = list(
        csv.reader(io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline=""))
    )
    return (
        (lines[0], [line for line in lines[1:] if line])
        if lines and lines[0]
        else ([], [])
    )


def load_records(text: str) -> list[list[str | None]]:
    """Return CSV records padded or truncated to the header length, with None for empty fields."""
    header, records = parse_csv(text)
    return [
        [value or None for value in (record + [""] * len(header))[: len(header)]]
        for record in records
    ]


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
