"""Parse numbers from strings.

Numbers are exact decimals with a scale of 6, so totals do not depend on how rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

_MANTISSA_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}\s*+\z"
_SCIENTIFIC_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}[eE][+-]?+\d++\s*+\z"


def to_number(text: Column | str) -> Column:
    """Parse an ASCII numeric string as a decimal, returning null if it is invalid or its magnitude is 1e22 or more.

    Signs, exponents and surrounding whitespace are allowed. '1,234', '$5', 'NaN' and 'inf' are invalid.
    """
    text = F.col(text) if isinstance(text, str) else text
    decimal_value = text.try_cast(NUMBER_TYPE)
    # A decimal such as 1e-99999999 takes minutes to rescale, so detect extreme exponents with a double cast first.
    magnitude = F.abs(text.try_cast("double"))
    bounded_value = F.when(magnitude < 1e-7, 0).when(magnitude <= 1e22, decimal_value)
    return F.when(text.rlike(_DECIMAL_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_PATTERN), bounded_value
    )


def null_as_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def to_amount(text: Column | str) -> Column:
    """Parse an order amount, defaulting to 0 if it is missing or unparseable so that the order is still counted."""
    return null_as_zero(to_number(text))


def to_whole_number(text: Column | str) -> Column:
    """Parse a number and truncate it toward zero, returning null if it is invalid or overflows 64 bits."""
    return to_number(text).try_cast("bigint")


def to_number_in_range(text: Column | str, min_value: int, max_value: int) -> Column:
    """Parse a number, returning null if it is invalid or outside the inclusive range."""
    number = to_number(text)
    return F.when(number.between(min_value, max_value), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_amounts(amount: Column | str) -> Column:
    """Compute a group's exact sum and cast it to double, returning 0 if there are no non-null values."""
    return null_as_zero(F.sum(amount)).cast("double")
