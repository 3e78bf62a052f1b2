"""Column expressions for order and arrival dates, all independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 24 * 60 * 60

# Alternative source date formats, most likely first. Each has a regex and a replacement that yields year-month-day.
_TIME_PATTERN = r"(?:[ T]\d\d?:\d\d(?::\d\d)?)?"
_SLASH_DATE_PATTERN = rf"\A *(\d\d?)/(\d\d?)/(?:20)?(\d\d){_TIME_PATTERN} *\z"
LENIENT_DATE_FORMATS = {
    "day_first": (_SLASH_DATE_PATTERN, "20$3-$2-$1"),
    "year_first": (rf"\A *20(\d\d)-(\d\d)-(\d\d){_TIME_PATTERN} *\z", "20$1-$2-$3"),
    "month_first": (_SLASH_DATE_PATTERN, "20$3-$1-$2"),
}


def to_date(text: Column | str) -> Column:
    """Parse a strict dd/MM/yy date in the years 2000 to 2099, returning null for other formats and invalid dates."""
    day, month, year = (F.substring(text, start, 2) for start in (1, 4, 7))
    iso_date = F.concat(F.lit("20"), year, F.lit("-"), month, F.lit("-"), day)
    return F.when(
        F.rlike(text, F.lit(r"\A\d\d/\d\d/\d\d\z")), iso_date.try_cast("date")
    )


def to_date_lenient(text: Column | str, format_name: str) -> Column:
    """Parse a date using the named format from `LENIENT_DATE_FORMATS`, returning null on failure."""
    pattern, replacement = LENIENT_DATE_FORMATS[format_name]
    return F.when(
        F.rlike(text, F.lit(pattern)),
        F.regexp_replace(text, pattern, replacement).try_cast("date"),
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def start_of_utc_day(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown in comparisons."""
    return F.lit(datetime.combine(day, time.min, UTC))
