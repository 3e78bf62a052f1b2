"""Column expressions for parsing and bucketing customer ages and validating coordinates."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_number_in_range, to_whole_number
from tillroll.layout import UNKNOWN

# Age buckets for the report. Lower edges are inclusive and upper edges are exclusive.
AGE_EDGES = (0, 18, 30, 45, 60, 200)
AGE_LABELS = ("<18", "18-29", "30-44", "45-59", "60+")

# Sentinel value for a missing age.
MISSING_AGE = -1


def parse_age(age: Column | str = "age") -> Column:
    """Parse the age in whole years, returning null if it is unparseable or equals `MISSING_AGE`."""
    return F.nullif(to_whole_number(age), F.lit(MISSING_AGE))


def age_bucket(
    age: Column | str = "age",
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> Column:
    """Return the age bucket label, or null if no bucket matches.

    Uses a lookup array indexed by age, because chained comparisons would re-parse the string for every edge.
    """
    buckets = zip(labels, pairwise(edges), strict=True)
    label_by_age = F.concat(
        *(
            F.array_repeat(F.lit(label), upper - lower)
            for label, (lower, upper) in buckets
        )
    )
    return F.get(
        label_by_age,
        F.try_subtract(to_whole_number(age), F.lit(edges[0])).try_cast("int"),
    )


def age_bucket_or_unknown(age: Column | str = "age") -> Column:
    """Return the age bucket label or 'unknown', for reports that include buyers with no matching bucket."""
    return F.coalesce(age_bucket(age), F.lit(UNKNOWN))


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are both numeric and within their valid ranges."""
    return (
        to_number_in_range("latitude", -90, 90).isNotNull()
        & to_number_in_range("longitude", -180, 180).isNotNull()
    )
