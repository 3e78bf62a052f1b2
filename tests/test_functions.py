"""Unit tests for the column functions on individual input values."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import create_df, parse_utc
from tillroll.functions import csv_text
from tillroll.functions.customers import age_bucket, parse_age
from tillroll.functions.dates import (
    start_of_utc_day,
    to_date,
    to_date_lenient,
    to_utc_date,
)
from tillroll.functions.numbers import to_amount, to_number
from tillroll.functions.orders import (
    is_cancelled,
    is_cancelled_lenient,
    extract_product_level,
)
from tillroll.functions.text import (
    as_label,
    empty_as_null,
    folded,
    is_email,
    normalize_id,
)
from tillroll.session import using_settings


def assert_column_results(spark, column, expected, input_col="text"):
    """Assert that the column expression maps each input string in `expected` to its expected value."""
    input_df = create_df(spark, f"{input_col} string", [(text,) for text in expected])
    assert dict(input_df.select(input_col, column).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_ascii_decimals_below_1e22(spark, ansi):
    valid = {
        "12": 12,
        " -3.5\t": Decimal("-3.5"),
        "+8": 8,
        ".5": Decimal("0.5"),
        "45.": 45,
        "1e3": 1000,
        "25E-1": Decimal("2.5"),
        "0.0000005": Decimal("0.000001"),
        "9" * 22: 10**22 - 1,
        "0" * 50 + "7": 7,
        "1e-99999999": 0,
        "0e99999999": 0,
    }
    invalid = [
        "1,234",
        "$5",
        "NaN",
        "inf",
        "12d",
        "４５",
        "0x1F",
        "1e22",
        "1e99999999",
        "1 2",
        "1e",
        ".",
        "-",
        "",
        None,
    ]
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_results(
            spark, to_number("text"), {**valid, **dict.fromkeys(invalid)}
        )


def test_unparseable_amount_defaults_to_zero(spark):
    assert_column_results(
        spark, to_amount("text"), {"7": 7, "10,816": 0, "": 0, None: 0}
    )


def test_parse_age_truncates_toward_zero_and_treats_minus_one_as_null(spark):
    assert_column_results(
        spark,
        parse_age("text"),
        {"17.9": 17, "-0.5": 0, "-1": None, "-1.5": None, "-2": -2, "1e19": None},
    )


def test_age_bucket_lower_bounds_are_inclusive(spark):
    valid = {
        "0": "<18",
        "-0.5": "<18",
        "17.9": "<18",
        "18": "18-29",
        "30": "30-44",
        "45": "45-59",
        "6e1": "60+",
    }
    invalid = ["-1", "-5", "200", "4294967314", "n/a", None]
    assert_column_results(
        spark, age_bucket("text"), {**valid, "199.9": "60+", **dict.fromkeys(invalid)}
    )


def test_age_bucket_supports_custom_edges(spark):
    bucket = age_bucket("text", edges=(16, 65, 100), labels=("working", "retired"))
    assert_column_results(
        spark, bucket, {"15": None, "16": "working", "65": "retired", "100": None}
    )


def test_to_date_requires_valid_date_in_exact_format(spark):
    valid = {
        "29/02/24": date(2024, 2, 29),
        "01/01/00": date(2000, 1, 1),
        "31/12/99": date(2099, 12, 31),
    }
    invalid = [
        "29/02/23",
        "00/00/00",
        "1/2/24",
        "01/02/2024",
        "01/02/24 ",
        "01/02/24\n",
        "12/13/24",
        "０１/02/24",
        None,
    ]
    assert_column_results(spark, to_date("text"), {**valid, **dict.fromkeys(invalid)})


def test_to_date_lenient_accepts_alternative_formats(spark):
    expected = date(2024, 3, 5)
    assert_column_results(
        spark,
        to_date_lenient("text", "day_first"),
        {"5/3/2024": expected, " 05/03/24 14:30": expected, "5/3": None},
    )
    assert_column_results(
        spark,
        to_date_lenient("text", "month_first"),
        {"3/5/24": expected, "13/5/24": None},
    )
    assert_column_results(
        spark,
        to_date_lenient("text", "year_first"),
        {"2024-03-05": expected, "2000-00-00": None},
    )


def test_utc_day_boundaries_ignore_session_time_zone(spark):
    timestamps = [
        (parse_utc("2024-02-29T23:59:59.999999"),),
        (parse_utc("2024-03-01"),),
        (parse_utc("1969-12-31T23:59:59.5"),),
    ]
    dates_df = create_df(spark, "at timestamp", timestamps).select(
        to_utc_date("at"), F.col("at") >= start_of_utc_day(date(2024, 3, 1))
    )
    assert dates_df.collect() == [
        (date(2024, 2, 29), False),
        (date(2024, 3, 1), True),
        (date(1969, 12, 31), False),
    ]


def test_empty_as_null_converts_only_empty_strings(spark):
    assert_column_results(
        spark,
        empty_as_null("text"),
        {"": None, " ": " ", "0": "0", "NULL": "NULL", None: None},
    )


def test_folded_lowercases_and_trims_only_spaces(spark):
    assert_column_results(
        spark, folded("text"), {" Ада  B ": "ада  b", "\tA": "\ta", "  ": None}
    )


def test_normalize_id_strips_export_artifacts(spark):
    expected = {
        " 0010.0 ": "10",
        "10.0.0": "10.0",
        "100": "100",
        "0.0": None,
        "000": None,
        "GUEST": "GUEST",
    }
    assert_column_results(spark, normalize_id("text"), expected)


def test_as_label_renders_null_as_nan(spark):
    assert_column_results(
        spark, as_label(F.col("text")), {"Male ": "Male ", None: "nan"}
    )


def test_is_email_requires_single_at_sign_between_local_part_and_domain(spark):
    assert_column_results(
        spark,
        is_email("text"),
        {" a@b ": True, "a@@b": False, "a b@c": False, "@b": False, None: None},
    )


def test_cancelled_status_requires_exact_match_unless_lenient(spark):
    statuses = {"CANCELLED": True, "CANCELLED ": False, "canceled": False, None: False}
    assert_column_results(spark, is_cancelled(), statuses, "order_status")
    assert_column_results(
        spark,
        is_cancelled_lenient(),
        {status: bool(status) for status in statuses},
        "order_status",
    )


def test_product_level_is_unknown_for_malformed_item_names(spark):
    garments = {
        "Baker's Rain Coat (Sea Blue)": "Rain Coat",
        "Cap (Red)": "unknown",
        "A B (C)\n": "unknown",
    }
    assert_column_results(
        spark, extract_product_level("garment"), {**garments, None: "unknown"}, "item"
    )


def test_csv_text_parsing_matches_python_csv(spark):
    choice = random.Random(1).choice
    fields = [
        "",
        "a",
        " ",
        "b\\",
        "é😀",
        '""',
        '"c,d"',
        '"e""f"',
        '"g\nh"',
        '"\r\n"',
        '""""',
        '"\n\n"',
    ]

    def make_line():
        return ",".join(choice(fields) for _ in range(choice([1, 1, 2, 4])))

    def make_csv_text():
        lines = "".join(
            make_line() + choice(["\n", "\r\n", "\r"]) for _ in range(choice([0, 1, 4]))
        )
        return choice(["", BYTE_ORDER_MARK]) + lines + make_line()

    header = csv_text.split_fields(csv_text.extract_header_line(F.col("text")))
    records = F.transform(
        csv_text.extract_record_lines(F.col("text")), csv_text.split_fields
    )
    texts = [make_csv_text() for _ in range(500)] + [
        "".join(choice('x,""\n\r') for _ in range(30)) for _ in range(500)
    ]
    assert_column_results(
        spark,
        F.struct(header, records),
        {text: by_hand.parse_csv(text) for text in texts},
    )


def test_field_with_many_escaped_quotes_does_not_overflow_stack(spark):
    first_field = csv_text.split_fields(
        csv_text.extract_record_lines(F.col("text"))[0]
    )[0]
    assert_column_results(
        spark, F.length(first_field), {'note\n"' + 'a""\n' * 200_000 + '"': 600_000}
    )
