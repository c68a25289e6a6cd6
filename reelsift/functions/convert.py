"""Type conversions and reconciliation rules for catalog and ratings columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Casts also take "5d", "NaN", "Infinity" and hexadecimal numbers, which no source means as numbers.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_number(c: Column, data_type: str) -> Column:
    """Text in decimal notation as a number, anything else as NULL."""
    return F.when(c.rlike(DECIMAL), c.try_cast(data_type))


def to_number_or_zero(c: Column) -> Column:
    """Lenient numeric conversion: text that is not a number (or is empty) gives 0."""
    return F.coalesce(to_number(c, "double"), F.lit(0.0))


def flag_to_boolean(c: Column, true_text: str = "True") -> Column:
    """True only for the exact text ``True``; anything else, NULL included, is false."""
    return c.eqNullSafe(F.lit(true_text))


def strict_cast(c: Column, data_type: str, name: str, guard: Column | None = None) -> Column:
    """Cast text, failing the job on NULL or text that does not convert.

    ``guard`` limits the check to rows that are really kept: the optimizer may
    evaluate a projection before a later filter, so the condition that selects
    kept rows is repeated here and other rows give NULL instead of failing.
    """
    converted = to_number(c, data_type)
    checked = F.when(converted.isNull(),
                     F.raise_error(F.concat(F.lit(f"column {name}: not a {data_type}: "),
                                            F.coalesce(c, F.lit("NULL"))))
                     ).otherwise(converted)
    if guard is None:
        return checked
    return F.when(guard, checked)


def conversion_check(checks: dict[str, tuple[Column, str]], guard: Column | None = None) -> Column:
    """A condition that is true on every row, or fails the job on the first text that does not convert.

    ``checks`` maps a column name to ``(text column, target type)``; NULL text
    fails too.  Used as a row filter, the check survives column pruning, so the
    job fails whether or not the checked columns are selected later.  ``guard``
    limits the check to rows that are really kept, whatever order the
    optimizer gives the conditions.
    """
    out = F.lit(True)
    for name, (c, data_type) in reversed(list(checks.items())):
        bad = to_number(c, data_type).isNull()
        if guard is not None:
            bad = guard & bad
        out = F.when(bad, F.raise_error(F.concat(F.lit(f"column {name}: not a {data_type}: "),
                                                 F.coalesce(c, F.lit("NULL"))))).otherwise(out)
    return out


def parse_iso_date(c: Column) -> Column:
    """A date written ``YYYY-MM-DD``; NULL for NULL, other layouts or impossible days."""
    return F.try_to_date(c, "yyyy-MM-dd")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix seconds to a zone-less timestamp holding the UTC wall-clock time.

    Adding seconds to the zone-less epoch does not depend on the session time zone.
    """
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def fill_zero_from(primary: Column, fallback: Column) -> Column:
    """Use ``fallback`` only where ``primary`` is 0; a NULL primary stays NULL.

    This is not ``coalesce``: the catalog writes 0 for unknown amounts, and a
    zero with a NULL fallback becomes NULL.
    """
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_null_zero(c: Column) -> Column:
    """Replace NULL with 0."""
    return F.coalesce(c, F.lit(0))
