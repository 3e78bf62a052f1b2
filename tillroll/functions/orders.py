"""Column expressions for parsing an order's status, amount, date, rating and product."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import to_date
from tillroll.functions.numbers import to_number_in_range, to_amount, to_number
from tillroll.functions.text import empty_as_null
from tillroll.layout import CANCELLED, UNKNOWN

# Product hierarchy levels in an item name such as "Angler's Cardigan (Rust)", from coarsest to finest.
PRODUCT_LEVELS = ("product_line", "garment", "colour")
_ITEM_NAME_PATTERN = r"\A([^ ()\r\n]+) ([^()\r\n]+) \(([^()\r\n]+)\)\z"

MIN_RATING = 1
MAX_RATING = 10


def is_cancelled() -> Column:
    """Check whether the status is exactly CANCELLED. A missing status yields false, not null."""
    return F.col("order_status").eqNullSafe(CANCELLED)


def is_cancelled_lenient() -> Column:
    """Check whether the status is 'cancelled' or 'canceled', ignoring case and surrounding spaces."""
    return F.col("order_status").rlike(r"(?i)\A *cancell?ed *\z").eqNullSafe(True)


def order_amount() -> Column:
    """Return the order amount, or 0 if it is missing or unparseable."""
    return to_amount("order_total")


def has_invalid_amount() -> Column:
    """Check whether the order amount is missing or unparseable, and therefore defaults to 0."""
    return to_number("order_total").isNull()


def order_date() -> Column:
    """Return the order date, or null if it is missing or unparseable."""
    return to_date("order_datetime")


def parse_rating(text: Column | str = "rating") -> Column:
    """Parse a rating, returning null if it is invalid or out of range. Fractional ratings are allowed."""
    return to_number_in_range(text, MIN_RATING, MAX_RATING)


def is_whole_rating() -> Column:
    """Check whether the rating is an integer in the valid range. A missing rating yields false, not null."""
    return to_number("rating").isin(*range(MIN_RATING, MAX_RATING + 1)).eqNullSafe(True)


def extract_product_level(level: str) -> Column:
    """Extract one of the `PRODUCT_LEVELS` from the item name, or 'unknown' if the name does not match the pattern."""
    part = F.regexp_extract("item", _ITEM_NAME_PATTERN, PRODUCT_LEVELS.index(level) + 1)
    return F.coalesce(empty_as_null(part), F.lit(UNKNOWN))
