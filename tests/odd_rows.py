"""Small edge-case tables with nulls, malformed text, duplicates, ties and a hot key covering a third of the rows.

All names, addresses and data errors are synthetic. The seed is fixed, so the rows are deterministic.
"""

import random
from datetime import UTC, datetime, timedelta

from tillroll.layout import CUSTOMER_COLUMNS, CUSTOMER_FIELDS, ORDER_FIELDS

HOT_KEY_ID = "7"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_random = random.Random(2718)
_FIRST_DAY = datetime(2023, 12, 20, tzinfo=UTC)

_EDGE_CASE_IDS = [
    "010",
    "10 ",
    " 10",
    "10.0",
    "0",
    "0.0",
    "GUEST",
    "ｚ",
    "😀",
    "99999999999",
]
_NAMES = [
    "Ada Quill",
    " ada quill ",
    "Ada Quil",
    "Ada Qiull",
    "Quill, Ada",
    'Bo "B" Reed',
    "Bo Reed",
    "Жанна",
    "Жана",
]
_ADDRESSES = [
    "1 Mill Rd",
    "1 MILL RD ",
    "unknown",
    "NULL",
    "2, Dock\nSt",
    "3 Dock\r\nSt",
    "a\\",
    'Unit "B"',
    "x\ry",
]
_EMAILS = [
    "ada@example.com",
    " ADA@example.com",
    "none",
    "a@@example.com",
    "a b@example.com",
    "@",
    "bo@example.org",
]
_EDGE_CASE_AGES = [
    "n/a",
    "34 yrs",
    "17.9",
    "6e1",
    "-0.5",
    "-1",
    "200",
    "199.9",
    "1987",
    " 30 ",
    "17.9999999",
    "1e21",
]
_EDGE_CASE_GENDERS = [
    "female",
    "M",
    "f",
    "Male ",
    " ",
    "NULL",
    "nan",
    "Mâle",
    "ｚ",
    "😀",
]
_EDGE_CASE_COORDINATES = ["47,25", "-0.5", "90", "-90.000001", "180", "181", "north"]
_EDGE_CASE_DATES = [
    "31/02/24",
    "2024-03-05",
    "5/3/24",
    "03/25/24",
    "01/01/99",
    "29/02/24 ",
    "05/03/2024",
    "01/02/24 14:30",
]
_EDGE_CASE_STATUSES = ["cancelled", "CANCELLED ", "CANCELED", " Canceled"]
_EDGE_CASE_TOTALS = [
    "1,234",
    "$45",
    "45 €",
    "NaN",
    "inf",
    "1e3",
    ".5",
    "45.",
    "12d",
    "４５",
    "-20",
    " 8 ",
    "+3",
    "0",
    "1e22",
]
_ITEMS = [
    f"{line}'s {garment}"
    for line in ("Angler", "Baker")
    for garment in ("Cap (Red)", "Rain Coat (Sea Blue)")
]
_ITEMS += [
    f"Carter's Sock ({colour})" for colour in ("Ash", "Moss", "Rust", "Teal", "Plum")
]
_EDGE_CASE_ITEMS = [
    "angler's cap (red)",
    "Cap",
    'Cap, "big"\r\nnote',
    "A B (C) ",
    "A (B) (C)",
    "A B\n (C)",
    "x" * 5000,
]
_EDGE_CASE_RATINGS = ["0", "11", "7.5", "8/10", "10.0"]


def _maybe_edge_case(
    normal_value: object, edge_cases: list[str], probability: float = 0.25
) -> str | None:
    return (
        _random.choice([*edge_cases, "", None])
        if _random.random() < probability
        else str(normal_value)
    )


def _generate_id(max_id: int) -> str | None:
    return (
        HOT_KEY_ID
        if _random.random() < 1 / 3
        else _maybe_edge_case(_random.randint(1, max_id), _EDGE_CASE_IDS)
    )


def _generate_timestamp(num_days: int) -> datetime:
    """Return a random timestamp in the `num_days` days starting at `_FIRST_DAY`, often on a day boundary."""
    time_of_day = _random.choice(
        [timedelta(0), timedelta(hours=5), timedelta(days=1, microseconds=-1)]
    )
    return _FIRST_DAY + timedelta(days=_random.randrange(num_days)) + time_of_day


def _generate_customer(max_id: int = 50) -> dict:
    return {
        "id": _generate_id(max_id),
        "full_name": _maybe_edge_case(f"Buyer {_random.randrange(1000)}", _NAMES, 0.6),
        "address": _maybe_edge_case(f"{_random.randrange(30)} Low St", _ADDRESSES, 0.6),
        "age": _maybe_edge_case(
            _random.choice([0, 17, 18, 29, 30, 44, 45, 59, 60, 199]), _EDGE_CASE_AGES
        ),
        "gender": _maybe_edge_case(
            _random.choice(["Female", "Male"]), _EDGE_CASE_GENDERS
        ),
        "latitude": _maybe_edge_case(_random.randint(46, 48), _EDGE_CASE_COORDINATES),
        "longitude": _maybe_edge_case(_random.randint(-1, 1), _EDGE_CASE_COORDINATES),
        "email_adress": _maybe_edge_case(
            f"buyer{_random.randrange(400)}@example.com", _EMAILS
        ),
    }


def _maybe_modify_customer(customer: dict) -> dict:
    column = _random.choice(CUSTOMER_COLUMNS[1:])
    return (
        {**customer, column: _generate_customer()[column]}
        if _random.random() < 0.3
        else customer
    )


def _generate_order(delivery_id: int, received_at: datetime) -> dict:
    order_date = received_at - timedelta(
        days=_random.choice([-1, 0, 1, 1, 1, 7, 8, 31, 45])
    )
    return {
        "id": _generate_id(70),
        "order_datetime": _maybe_edge_case(
            f"{order_date:%d/%m/%y}", _EDGE_CASE_DATES, 0.15
        ),
        "order_status": _maybe_edge_case(
            _random.choice(["COMPLETE", "COMPLETE", "SHIPPED", "CANCELLED"]),
            _EDGE_CASE_STATUSES,
        ),
        "order_total": _maybe_edge_case(
            _random.choice([19.99, 20, 21, 24.5, 30, 900]), _EDGE_CASE_TOTALS
        ),
        "item": _maybe_edge_case(_random.choice(_ITEMS), _EDGE_CASE_ITEMS, 0.1),
        "total_sales": _maybe_edge_case(f"{_random.randrange(3000):,}", ["-"]),
        "order_count": _maybe_edge_case(
            _random.randint(1, 9), ["0", "-1", "2.0", "two"]
        ),
        "rating": _maybe_edge_case(_random.randint(1, 10), _EDGE_CASE_RATINGS),
        "average_rating": _maybe_edge_case(_random.randint(3, 7), ["#DIV/0!", "6.25"]),
        "delivery_id": delivery_id,
        "received_at": received_at,
    }


def _generate_orders() -> list[dict]:
    timestamps = {
        delivery_id: _generate_timestamp(385) for delivery_id in range(-2, 60)
    }
    rows = [
        _generate_order(delivery_id, timestamp)
        for delivery_id, timestamp in timestamps.items()
        for _ in range(_random.choice([1, 6, 25]))
    ]
    rows += _random.sample(rows, 25)
    rows += [_generate_order(5, _generate_timestamp(385)) for _ in range(3)]
    rows += [
        {**rows[0], "delivery_id": delivery_id, "received_at": timestamps[delivery_id]}
        for delivery_id in range(30, 60)
    ] * 4

    def redeliver(original_id: int, delivery_id: int, offset_days: int) -> list[dict]:
        received_at = timestamps[original_id] + timedelta(days=offset_days)
        original_rows = [row for row in rows if row["delivery_id"] == original_id]
        return [
            {**row, "delivery_id": delivery_id, "received_at": received_at}
            for row in original_rows
        ]

    rows += (
        redeliver(1, 101, 3)
        + redeliver(1, 102, 0)
        + redeliver(2, 103, -4)
        + redeliver(3, 104, 9)[::2]
        + redeliver(4, 105, 1) * 2
    )
    rows += [{**row, "order_total": "n/a"} for row in redeliver(6, 106, 2)]
    _random.shuffle(rows)
    return rows


def _generate_customer_updates(customers: list[dict]) -> list[dict]:
    rows = []
    timestamps = [_generate_timestamp(385) for _ in range(25)]
    for delivery_id in range(40):
        received_at = _random.choice(timestamps)
        for line_no in range(1, _random.randint(2, 8)):
            record = (
                _maybe_modify_customer(_random.choice(customers + rows))
                if _random.random() < 0.5
                else _generate_customer(65)
            )
            rows.append(
                {
                    **record,
                    "delivery_id": delivery_id,
                    "line_no": line_no,
                    "received_at": received_at,
                }
            )
    rows += _random.sample(rows, 15)
    _random.shuffle(rows)
    return rows


def _format_csv_field(value: str | None) -> str:
    needs_quotes = (
        any(character in (value or "") for character in ',"\r\n')
        or _random.random() < 0.1
    )
    return '"' + (value or "").replace('"', '""') + '"' if needs_quotes else value or ""


def _generate_header_with_drift(fields: dict[str, str]) -> list[tuple[str, str]]:
    """Return (header name, column) pairs: usually the standard header, sometimes one with schema drift."""
    standard = list(fields.items())
    incomplete_header = standard[:]
    incomplete_header.pop(_random.choice([1, 2, 3, 4, 4]))
    drifted_headers = [
        standard[::-1],
        incomplete_header,
        [*standard, ("Note, long", "id")],
        [*standard, ("", "id")],
        [*standard, standard[1]],
        [("id", "id"), *standard[1:]],
        [("ID", "age"), ("CustomerId", "id"), *standard[1:], ("Id", "age")],
    ]
    return _random.choice(drifted_headers) if _random.random() < 0.35 else standard


def _generate_csv_text(fields: dict[str, str], rows: list[dict]) -> str:
    header = _generate_header_with_drift(fields)
    lines = [",".join(_format_csv_field(name) for name, _ in header)]
    for row in rows:
        values = [_format_csv_field(row.get(column)) for _, column in header]
        lines.append(
            ",".join(
                _random.choice(
                    [values] * 8 + [values[:4], [*values, ""], [*values, "x", "y"]]
                )
            )
        )
        lines += _random.choice([[]] * 12 + [[""], ["  "], ['""']])
    line_endings = _random.choice([["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
    text = (
        "".join(line + _random.choice(line_endings) for line in lines[:-1])
        + lines[-1]
        + _random.choice(["", *line_endings])
    )
    return _random.choice(["", BYTE_ORDER_MARK]) + _random.choice(
        [text] * 25 + ["", lines[0], "\n" + text]
    )


def _generate_landing_files() -> list[dict]:
    standard_layouts = [
        ["Customers.csv", "Orders.csv"],
        ["Customers.csv", "Order.csv"],
    ] * 5
    edge_case_layouts = [
        ["Customers.csv", "Orders.csv", "Order.csv", "notes.txt"],
        ["customers.csv", "Orders.csv"],
        ["Customers.csv", "old/Orders.csv", "Orders.CSV", "Orders.csv "],
    ]
    files = []
    for folder_id in range(90):
        overrides = _random.choice(
            [{}] * 5 + [{"gender": None}, {"order_status": "CANCELLED"}]
        )
        for name in _random.choice(standard_layouts + edge_case_layouts):
            if "ustomers" in name:
                text = _generate_csv_text(
                    CUSTOMER_FIELDS,
                    [{**_generate_customer(8), **overrides} for _ in range(6)],
                )
            else:
                text = _generate_csv_text(
                    ORDER_FIELDS,
                    [{**_generate_order(0, _FIRST_DAY), **overrides} for _ in range(9)],
                )
            files.append(
                {
                    "folder_id": folder_id,
                    "file_name": name,
                    "modified_at": _generate_timestamp(20),
                    "file_text": text,
                }
            )
    _random.shuffle(files)
    return [{**file, "file_id": file_id} for file_id, file in enumerate(files)]


def _generate_tables() -> dict[str, list[dict]]:
    customers = [_generate_customer() for _ in range(90)]
    customers += _random.sample(customers, 8)
    return {
        "customer_rows": customers,
        "customer_refresh": [_maybe_modify_customer(row) for row in customers[10:]]
        + [_generate_customer(60) for _ in range(12)],
        "customer_updates": _generate_customer_updates(customers),
        "order_rows": _generate_orders(),
        "landing_files": _generate_landing_files(),
    }


EDGE_CASE_TABLES = _generate_tables()
