"""Column expressions shared by the operators."""

from fareclock.functions.timeparse import lead_days, minutes_between, strict_timestamp
from fareclock.functions.jsontypes import (
    is_decimal_text,
    is_json_object_text,
    json_field,
    json_type,
    is_integer_type,
    is_number_type,
)

__all__ = [
    "lead_days", "minutes_between", "strict_timestamp",
    "is_decimal_text", "is_json_object_text", "json_field", "json_type",
    "is_integer_type", "is_number_type",
]
