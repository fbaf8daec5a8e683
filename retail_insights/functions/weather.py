"""Column expressions over weather-service replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_other

# Decimal type used to compare coordinates; replies are requested with 4 decimals.
COORD_TYPE = "decimal(9,4)"


def primary_condition(weather: Column) -> Column:
    """``main`` of the first listed condition; NULL for a NULL or empty list."""
    return F.get(weather, 0).getField("main")


def condition_label(weather: Column) -> Column:
    """The primary condition, with NULL or '' relabelled 'Other'."""
    return blank_to_other(primary_condition(weather))


def coordinate(text: Column) -> Column:
    """Coordinate text as a decimal, NULL if unreadable.

    Text forms of one place ('-3.1250', '-3.125') compare equal this way.
    """
    return F.trim(text).try_cast(COORD_TYPE)
