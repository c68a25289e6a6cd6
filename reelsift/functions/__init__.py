"""Scalar ``Column -> Column`` functions built only from Spark's built-in expressions."""

from reelsift.functions.convert import (
    conversion_check,
    epoch_to_timestamp,
    fill_null_zero,
    fill_zero_from,
    flag_to_boolean,
    parse_iso_date,
    strict_cast,
    to_number_or_zero,
)
from reelsift.functions.dates import extract_date_text, parse_mixed_date
from reelsift.functions.durations import duration_minutes, extract_duration_parts
from reelsift.functions.json_values import (
    flatten_text,
    is_json_null,
    json_string,
    json_type,
    json_value_text,
    parse_object,
    to_text_list,
)
from reelsift.functions.money import collapse_money_range, extract_money, parse_money, strip_citations
from reelsift.functions.text import extract_id, matches_pattern

__all__ = [
    "collapse_money_range", "conversion_check", "duration_minutes", "epoch_to_timestamp", "extract_date_text",
    "extract_duration_parts", "extract_id", "extract_money", "fill_null_zero", "fill_zero_from",
    "flag_to_boolean", "flatten_text", "is_json_null", "json_string", "json_type",
    "json_value_text", "matches_pattern", "parse_iso_date", "parse_mixed_date", "parse_money",
    "parse_object", "strict_cast", "strip_citations", "to_number_or_zero", "to_text_list",
]
