"""Column-level functions: lenient parsing, text cleaning and weather fields."""

from .parsing import (
    cents,
    customer_key,
    key_bigint,
    key_int,
    money,
    money_total,
    num,
    order_year_month,
    strict_date,
    trimmed,
    whole,
    year_month,
)
from .text import (
    OTHER,
    blank_to_other,
    fill_blanks,
    location_key,
    no_commas,
    normalize_timestamp,
    replace_commas,
)
from .weather import condition_label, coordinate, primary_condition

__all__ = [
    "OTHER",
    "blank_to_other",
    "cents",
    "condition_label",
    "coordinate",
    "customer_key",
    "fill_blanks",
    "key_bigint",
    "key_int",
    "location_key",
    "money",
    "money_total",
    "no_commas",
    "normalize_timestamp",
    "num",
    "order_year_month",
    "primary_condition",
    "replace_commas",
    "strict_date",
    "trimmed",
    "whole",
    "year_month",
]
