"""Functions over semi-structured JSON values held as Spark ``VARIANT``.

Scraped records keep their own keys and mixed value shapes (a string here, a
list of strings there, JSON null elsewhere).  They are parsed once into
``map<string, variant>``; these helpers turn one variant value into the typed
forms the cleaning steps need.  A key holding JSON null is *present*: the map
has the key and the variant is a JSON null, which is not SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_single(text: Column) -> Column:
    """Parse JSON text that is exactly one value; NULL if anything stands before or behind it.

    The parser ignores what follows a value.  So the text is parsed as the first element of
    an array whose last one is the text's own digest, which only a single value leaves second.
    """
    digest = F.md5(text)
    parts = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))).try_cast("array<variant>")
    whole = F.filter(F.array(parts), lambda p: (F.size(p) == 2) & F.get(p, F.lit(1)).try_cast("string").eqNullSafe(digest))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_object(text: Column) -> Column:
    """Parse JSON text into ``map<string, variant>``; NULL unless the text is one JSON object.

    Truncated text, arrays and scalars give NULL, so callers can quarantine them.
    Duplicate keys keep their last value when the session allows duplicate keys
    (see ``reelsift.session.REQUIRED_CONF``).
    """
    return parse_single(text).try_cast("map<string,variant>")


def _schema(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True when the value is JSON null (the key is present but holds null)."""
    return F.is_variant_null(v)


def json_type(v: Column) -> Column:
    """JSON type name of a value: string, array, number, boolean, object or null."""
    s = _schema(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "VOID", F.lit("null"))
            .when(s == "STRING", F.lit("string"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not turned into text)."""
    return F.when(_schema(v) == "STRING", F.try_variant_get(v, "$", "string"))


def to_text_list(v: Column) -> Column:
    """A value as ``array<string>``: a string gives one element, a list its elements in order.

    Numbers, booleans and objects give one element holding their JSON text;
    list elements that are not strings become their JSON text.  Absent or JSON
    null gives NULL.
    """
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("array<string>"))
            .when(_schema(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
            .otherwise(F.array(v.cast("string"))))


def comparable_list(v: Column) -> Column:
    """A value as ``to_text_list`` gives it, but equal numbers have equal texts, however they are spelled."""
    def text(x: Column) -> Column:
        plain = x.cast("string")
        number = F.regexp_replace(plain.try_cast("decimal(38,15)").cast("string"), r"\.?0+$", "")
        return F.when(_schema(x).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.coalesce(number, plain.try_cast("double").cast("string"))).otherwise(plain)
    many = _schema(v).startswith("ARRAY")
    one = F.when(v.isNotNull() & ~F.is_variant_null(v), F.array(v))
    return F.transform(F.when(many, F.try_variant_get(v, "$", "array<variant>")).otherwise(one), text)


def flatten_text(v: Column) -> Column:
    """A value as one string: strings as they are, a list joined with single spaces.

    Absent or JSON null gives NULL.  Other scalars give their JSON text.
    """
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(_schema(v).startswith("ARRAY"),
                  F.array_join(F.try_variant_get(v, "$", "array<string>"), " "))
            .otherwise(v.cast("string")))


def json_value_text(v: Column) -> Column:
    """Readable text of any value for long-form listings.

    A string as is, an array of strings (or an empty array) joined with single
    spaces, numbers and booleans as JSON text, JSON null as NULL, and arrays of
    other values or objects as compact JSON text.
    """
    strings = F.forall(F.try_variant_get(v, "$", "array<variant>"), lambda x: F.coalesce(_schema(x), F.lit("VOID")) == "STRING")
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(_schema(v).startswith("ARRAY") & strings, F.array_join(F.try_variant_get(v, "$", "array<string>"), " "))
            .otherwise(v.cast("string")))
