"""Parsing of free-text running times such as ``1 hour 30 minutes`` or ``102 min``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsift.functions.convert import to_number_or_zero

# Running-time pattern, case-sensitive: hours with optional minutes, or plain minutes.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
_FLAGS = "(?Ud)"


def extract_duration_parts(c: Column) -> Column:
    """Struct of the three captured texts (hours, trailing minutes, plain minutes); '' when absent."""
    pattern = _FLAGS + DURATION
    return F.struct(F.regexp_extract(c, pattern, 1).alias("hours"),
                    F.regexp_extract(c, pattern, 2).alias("minutes"),
                    F.regexp_extract(c, pattern, 3).alias("plain_minutes"))


def duration_minutes(parts: Column) -> Column:
    """Plain minutes when non-zero, else hours x 60 + minutes; text with no match gives 0."""
    hours = to_number_or_zero(parts["hours"])
    minutes = to_number_or_zero(parts["minutes"])
    plain = to_number_or_zero(parts["plain_minutes"])
    return F.when(plain == 0, hours * 60 + minutes).otherwise(plain)


def running_time_value(text: Column) -> Column:
    """Full running-time parse of one text, in minutes.

    In wide projections, project the token first and convert it separately.
    """
    return duration_minutes(extract_duration_parts(text))
