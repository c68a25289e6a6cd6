"""Parsing of free-text release dates written in several forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]
_MONTH = "(?:" + "|".join(MONTHS) + ")"

# The four release-date forms, tried in this order at each position:
# "July 11, 1990"; "1990-07-11" with any separators; "July 1990"; "1990".
DATE_FORMS = [
    _MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    _MONTH + r"\s\d{4}",
    r"\d{4}",
]

_FLAGS = "(?Ud)"


def extract_date_text(c: Column) -> Column:
    """Leftmost date-like text in any of the four forms (case-sensitive), else NULL."""
    return F.regexp_substr(c, F.lit(_FLAGS + "(?:" + "|".join(DATE_FORMS) + ")"))


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(day.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mixed_date(token: Column) -> Column:
    """Turn an extracted date text into a date; impossible days give NULL.

    Month-day-year and year-month-day give that day, month-year the first of the
    month, a bare year January 1.
    """
    months = F.array(*[F.lit(m) for m in MONTHS])
    f1 = _FLAGS + "^(" + _MONTH[3:-1] + r")\s([123]\d),\s(\d{4})$"
    f2 = _FLAGS + r"^(\d{4}).([01]\d).([123]\d)$"
    f3 = _FLAGS + "^(" + _MONTH[3:-1] + r")\s(\d{4})$"
    f4 = _FLAGS + r"^(\d{4})$"

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(token, pattern, idx)

    return (F.when(token.rlike(f1), _date_from_parts(part(f1, 3), F.array_position(months, part(f1, 1)),
                                                      part(f1, 2)))
            .when(token.rlike(f2), _date_from_parts(part(f2, 1), part(f2, 2), part(f2, 3)))
            .when(token.rlike(f3), _date_from_parts(part(f3, 2), F.array_position(months, part(f3, 1)),
                                                     F.lit(1)))
            .when(token.rlike(f4), _date_from_parts(part(f4, 1), F.lit(1), F.lit(1))))


def release_date_value(text: Column) -> Column:
    """Full date parse of one text: extract the leftmost form, then convert it.

    In wide projections, project the token first and convert it separately.
    """
    return parse_mixed_date(extract_date_text(text))
