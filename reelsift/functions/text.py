"""Text matching helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_id(c: Column, pattern: str = "tt[0-9]{7}") -> Column:
    """Leftmost substring matching ``pattern`` (case-sensitive), else NULL.

    With the default pattern an eight-digit id is cut to its first seven digits.
    """
    return F.regexp_substr(c, F.lit(pattern))


def matches_pattern(c: Column, pattern: str, ignore_case: bool = True) -> Column:
    """Regex search anywhere in the text; Unicode-aware white space.

    ``(?U)`` makes ``\\s`` match no-break and other Unicode spaces, ``(?d)``
    treats only ``\\n`` as a line end (so ``.`` and ``$`` behave as in most
    scripting-language regex engines), and ``(?i)`` ignores case.
    """
    flags = "(?Udiu)" if ignore_case else "(?Ud)"
    return c.rlike(flags + pattern)
