"""Column expressions: field splitting, strict number checks, week numbers, prices and replies."""

from fareweek.functions.fields import (
    double_field_ok,
    int_field_ok,
    observation_week,
    optional_field_ok,
    split_fields,
)
from fareweek.functions.prices import (
    conversion_url,
    price_from_json,
    price_text,
)

__all__ = [
    "conversion_url",
    "double_field_ok",
    "int_field_ok",
    "observation_week",
    "optional_field_ok",
    "price_from_json",
    "price_text",
    "split_fields",
]
