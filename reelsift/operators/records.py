"""Operators over sparse records held as ``map<string, variant>``.

Records keep their own keys until the keys receive their final names; key
presence is meaningful (a key holding JSON null is present).  All operators are
single-pass map expressions except ``records_to_table``, whose output schema
depends on the data and needs one small job to discover the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.json_values import json_type, json_value_text, parse_object, to_text_list


def parse_records(df: DataFrame, text_col: str = "record", into: str = "rec") -> DataFrame:
    """Add ``into`` (the parsed JSON object) and ``valid`` (whether the text is one JSON object).

    The parse is wrapped in a one-element ``explode``: the optimizer pushes
    filters through plain projections by copying the aliased expression into
    the filter, which would re-parse the JSON once per key test.  Filters on a
    generator's output stay above it, so each record is parsed exactly once.
    """
    return (df.select("*", F.explode(F.array(parse_object(F.col(text_col)))).alias(into))
              .withColumn("valid", F.col(into).isNotNull()))


def has_key(rec: Column, key: str) -> Column:
    """True when the record holds ``key`` (exact text), whatever its value."""
    return F.map_contains_key(rec, F.lit(key))


def filter_by_keys(df: DataFrame, rec: str = "rec", any_of: Sequence[str] = (),
                   all_of: Sequence[str] = (), none_of: Sequence[str] = ()) -> DataFrame:
    """Keep records holding at least one key of ``any_of``, every key of ``all_of`` and none of ``none_of``."""
    m = F.col(rec)
    cond = F.lit(True)
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(m, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(m, k)
    for k in none_of:
        cond = cond & ~has_key(m, k)
    return df.filter(cond)


def _in_keys(k: Column, keys: Sequence[str]) -> Column:
    return k.isin(list(keys))


def folded_keys(rec: Column, keys: Sequence[str]) -> Column:
    """Map of the listed keys present in ``rec`` to their values as text lists; NULL when none."""
    picked = F.map_filter(rec, lambda k, v: _in_keys(k, keys))
    as_lists = F.transform_values(picked, lambda k, v: to_text_list(v))
    return F.when(F.size(picked) > 0, as_lists)


def fold_keys(df: DataFrame, keys: Sequence[str], into: str, rec: str = "rec") -> DataFrame:
    """Move the listed keys out of the record into one nested map column ``into``.

    The new column is NULL when the record holds none of the keys.
    """
    m = F.col(rec)
    return (df.withColumn(into, folded_keys(m, keys))
              .withColumn(rec, F.map_filter(m, lambda k, v: ~_in_keys(k, keys))))


def synonym_value(rec: Column, sources: Sequence[str]) -> tuple[Column, Column]:
    """(present, value) of the first present key in ``sources`` (strongest first)."""
    present = F.lit(False)
    value = F.lit(None).cast("variant")
    for k in reversed(sources):
        value = F.when(has_key(rec, k), F.try_element_at(rec, F.lit(k))).otherwise(value)
        present = present | has_key(rec, k)
    return present, value


def merge_synonym_keys(df: DataFrame, rules: dict[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Merge synonym keys onto canonical keys, the strongest present synonym winning.

    ``rules`` maps each canonical key to its sources, strongest first; the
    canonical key itself is the weakest source and is added when missing.  A
    present source holding JSON null wins as null.  The merged record has no
    source keys left, only the canonical ones.
    """
    return df.withColumn(rec, merged_record(F.col(rec), rules))


def merged_record(m: Column, rules: dict[str, Sequence[str]]) -> Column:
    """The record expression of ``merge_synonym_keys``, for reuse across frames."""
    all_sources = sorted({k for canon, srcs in rules.items() for k in [*srcs, canon]})
    entries = []
    for canon, srcs in rules.items():
        order = [s for s in srcs if s != canon] + [canon]
        present, value = synonym_value(m, order)
        entries.append(F.when(present, F.struct(F.lit(canon).alias("key"), value.alias("value"))))
    merged = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    rest = F.map_filter(m, lambda k, v: ~_in_keys(k, all_sources))
    return F.map_concat(rest, merged)


def explode_record(df: DataFrame, rec: str = "rec", keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per record and key, with the value's JSON type and readable text."""
    return (df.select(*keep, F.explode(F.col(rec)).alias("key", "value"))
              .select(*keep, "key", json_type(F.col("value")).alias("value_type"),
                      json_value_text(F.col("value")).alias("value_text")))


def key_type_profile(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Records holding each (key, JSON value type) pair; repeated records count each time."""
    return (df.select(F.explode(F.map_entries(F.col(rec))).alias("e"))
              .groupBy(F.col("e.key").alias("key"), json_type(F.col("e.value")).alias("value_type"))
              .agg(F.count(F.lit(1)).alias("records")))


def list_cell_profile(df: DataFrame, rec: str = "rec") -> DataFrame:
    """Per key with at least one list value: how many values are lists and how many are not."""
    kv = df.select(F.explode(F.col(rec)).alias("key", "value"))
    is_list = json_type(F.col("value")) == "array"
    return (kv.groupBy("key")
              .agg(F.count_if(is_list).alias("list_cells"), F.count_if(~is_list).alias("other_cells"))
              .filter(F.col("list_cells") > 0))


def non_string_cells(df: DataFrame, key: str, rec: str = "rec") -> DataFrame:
    """Records whose value under ``key`` is present, not JSON null, and not a plain string (lists, numbers...)."""
    v = F.try_element_at(F.col(rec), F.lit(key))
    return df.filter(v.isNotNull() & ~F.is_variant_null(v) & (F.schema_of_variant(v) != "STRING"))


def discover_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """Distinct keys of all records, sorted: one string per column of the widened table."""
    return [r.key for r in df.select(F.explode(F.map_keys(F.col(rec))).alias("key")).distinct().orderBy("key").collect()]


def unique_column_names(keys: Sequence[str], others: Sequence[str] = ()) -> list[str]:
    """Column names for keys, made distinct where keys differ only by letter case or equal one of ``others``.

    The first spelling keeps its name; later ones get the first free `` (n)``
    suffix, skipping names that other keys already hold.
    """
    taken = {k.lower() for k in keys}
    assigned = {c.lower() for c in others}
    names = []
    for k in keys:
        name, n = k, 1
        while name.lower() in assigned or (n > 1 and name.lower() in taken):
            n += 1
            name = f"{k} ({n})"
        assigned.add(name.lower())
        names.append(name)
    return names


def records_to_table(df: DataFrame, rec: str = "rec", keys: Sequence[str] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Widen records to one column per key; absent keys and JSON null become NULL.

    Strings keep their text; every other value becomes compact JSON text.  A key
    that equals a column of ``keep`` gets a numbered name, as in ``ordinal (2)``.  Pass
    ``keys`` to skip the discovery job.
    """
    keys = list(keys) if keys is not None else discover_keys(df, rec)
    m = F.col(rec)
    cols = []
    for key, name in zip(keys, unique_column_names(keys, keep)):
        v = F.try_element_at(m, F.lit(key))
        text = (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
                 .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
                 .otherwise(v.cast("string")))
        cols.append(text.alias(name))
    return df.select(*keep, *cols)
