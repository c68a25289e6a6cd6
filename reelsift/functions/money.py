"""Parsing of free-text dollar amounts such as ``$21.4 million`` or ``$12,345,678``.

Steps, applied to one text per film: collapse a range to its last figure,
optionally strip footnote marks, extract the leftmost amount in word or
grouped-digit form, and convert it to a number of dollars.  Anything else
(other currencies, plain ``$500``, unparseable digit groups) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex flags: Unicode white space (no-break space included), only "\n" ends a
# line, and case-insensitive matching where a pattern says so.
_FLAGS = "(?Ud)"
_FLAGS_NOCASE = "(?Udiu)"

# The money patterns the film job uses, verbatim:
# a range is "$" through the last dash not followed by a lower-case letter;
# a footnote mark is a bracketed number with the white space after it;
# the word form is "$" digits "million"/"billion" (the "millon"/"billon" typos accepted);
# the grouped form is "$" and comma- or dot-separated groups of three digits,
# not followed by a space and "million"/"billion";
# the two plain forms are the first, narrower patterns used to measure coverage.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
CITATION = r"\[\d+\]\s*"
MONEY_WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
PLAIN_WORD = r"\$\d+\.?\d*\s*[mb]illion"
PLAIN_GROUPED = r"\$\d{1,3}(?:,\d{3})+"


def collapse_money_range(c: Column) -> Column:
    """Replace ``$`` through the last range dash with ``$`` (``$10–12 million`` -> ``$12 million``).

    The match is greedy and case-sensitive, so a later dash (as in a year range)
    can erase the amount, exactly as the stored rule does.
    """
    return F.regexp_replace(c, F.lit(_FLAGS + MONEY_RANGE), F.lit("\\$"))


def strip_citations(c: Column) -> Column:
    """Remove footnote marks such as ``[3]`` together with the white space after them."""
    return F.regexp_replace(c, F.lit(_FLAGS + CITATION), F.lit(""))


def extract_money(c: Column) -> Column:
    """Leftmost amount in word or grouped form (word form wins at one position), else NULL."""
    return F.regexp_substr(c, F.lit(f"{_FLAGS_NOCASE}(?:{MONEY_WORD}|{MONEY_GROUPED})"))


def parse_money(token: Column) -> Column:
    """Convert an extracted amount to dollars as a double.

    The amount is a figure and perhaps a unit: the figure, without its commas, times the
    unit's size.  A figure with two dots is no number and gives NULL.
    """
    figure = F.regexp_substr(token, F.lit(r"(?U)\d[\d,.]*"))
    unit = F.lower(F.regexp_extract(token, r"(?iu)([mb])illi?on", 1))
    size = F.when(unit == "m", F.lit(1e6)).when(unit == "b", F.lit(1e9)).otherwise(F.lit(1.0))
    return F.replace(figure, F.lit(","), F.lit("")).try_cast("double") * size


def money_value(text: Column, strip_footnotes: bool = False) -> Column:
    """Full money parse of one text: range collapse, optional footnote strip, extract, convert.

    Convenient for one column.  In wide projections, project the extracted
    token first and convert it in a second projection (as the infobox
    cleaning does), so the extraction is not repeated inside each use of the
    token.
    """
    t = collapse_money_range(text)
    if strip_footnotes:
        t = strip_citations(t)
    return parse_money(extract_money(t))
