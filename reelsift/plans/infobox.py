"""Cleaning of scraped film infoboxes: parse, filter, merge keys, identify, dedupe, parse fields.

Raw rows are ``(ordinal, source_file, record)`` with the record as JSON text.
Records are parsed once into ``map<string, variant>`` and stay maps until
their keys have final names, so clashing spellings (``Release Date`` and
``Release date``) never meet Spark's case-insensitive column resolution.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.dates import extract_date_text, parse_mixed_date
from reelsift.functions.durations import duration_minutes, extract_duration_parts
from reelsift.functions.json_values import flatten_text, json_string, parse_single, to_text_list
from reelsift.functions.money import collapse_money_range, extract_money, parse_money, strip_citations
from reelsift.functions.text import extract_id
from reelsift.operators.cleaning import dedupe_keep_first
from reelsift.operators.records import filter_by_keys, fold_keys, folded_keys, merged_record, parse_records
from reelsift.plans import film_config as cfg
from reelsift.session import apply_required_conf


def parsed_records(raw: DataFrame) -> DataFrame:
    """Raw rows with ``rec`` (the parsed object, NULL when invalid) and ``valid``."""
    apply_required_conf(raw.sparkSession)
    return parse_records(raw, "record", "rec")


def valid_records(raw: DataFrame) -> DataFrame:
    """``(ordinal, source_file, record, rec)`` for rows whose text is one JSON object."""
    return parsed_records(raw).filter("valid").drop("valid")


def invalid_records(raw: DataFrame) -> DataFrame:
    """Rows whose text is not one JSON object, to be set aside: ``(ordinal, source_file, record)``."""
    return parsed_records(raw).filter(~F.col("valid")).select("ordinal", "source_file", "record")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Rows that are not one JSON object, with why: ``not_json`` (truncated or malformed), ``array`` or ``scalar``.

    Each text is parsed once (inside a one-element ``explode``, so the filter
    on the reason cannot copy the parse); valid objects give no row.
    """
    apply_required_conf(raw.sparkSession)
    parsed = raw.select("ordinal", "source_file", "record",
                        F.explode(F.array(parse_single(F.col("record")))).alias("v"))
    v = F.col("v")
    reason = (F.when(v.isNull(), F.lit("not_json"))
               .when(v.try_cast("map<string,variant>").isNotNull(), F.lit(None).cast("string"))
               .when(F.schema_of_variant(v).startswith("ARRAY"), F.lit("array"))
               .otherwise(F.lit("scalar")))
    return (parsed.select("ordinal", "source_file", reason.alias("reason"), "record")
                  .filter(F.col("reason").isNotNull()))


def film_records(valid: DataFrame) -> DataFrame:
    """Records that describe a film: a director key, a film-database link, no episode count."""
    return filter_by_keys(valid, "rec", any_of=cfg.DIRECTOR_KEYS, all_of=cfg.REQUIRED_KEYS,
                          none_of=cfg.EXCLUDED_KEYS)


def imdb_id_of(rec: Column) -> Column:
    """Film-database id from the record's link: first ``tt`` plus seven digits of a string link."""
    return extract_id(json_string(F.try_element_at(rec, F.lit("imdb_link"))), r"tt\d{7}")


def with_imdb_id(df: DataFrame) -> DataFrame:
    """Add ``imdb_id`` from the record's link."""
    return df.withColumn("imdb_id", imdb_id_of(F.col("rec")))


@functools.cache
def _canonical_rec() -> Column:
    return merged_record(F.col("rec"), cfg.SYNONYMS)


def canonical_records(df: DataFrame) -> DataFrame:
    """Records with synonym keys merged onto their canonical keys."""
    return df.withColumn("rec", _canonical_rec())


def first_per_film(films: DataFrame) -> DataFrame:
    """One record per ``imdb_id`` (NULL ids form one group): the one with the smallest ordinal."""
    return dedupe_keep_first(films, ["imdb_id"], "ordinal")


def deduped_films(raw: DataFrame) -> DataFrame:
    """Deduplicated film records with merged keys: ``(imdb_id, ordinal, rec)``."""
    films = with_imdb_id(film_records(valid_records(raw))).select("imdb_id", "ordinal", "rec")
    return canonical_records(first_per_film(films))


def field_text(rec: Column, key: str) -> Column:
    """Text of a present, non-null field: a string, or a list joined with single spaces."""
    return flatten_text(F.try_element_at(rec, F.lit(key)))


# Each free-text field is parsed in three projections -- text, extracted token,
# value -- so every expression reads a plain column.  Nesting them would
# repeat the whole extraction inside every use of the token and blow up the
# generated code; the optimizer keeps such projections apart.
def _money_token(strip_footnotes: bool):
    def token(text: Column) -> Column:
        t = collapse_money_range(text)
        return extract_money(strip_citations(t) if strip_footnotes else t)
    return token


PARSERS = {
    "box_office": (cfg.BOX_OFFICE_KEY, _money_token(False), parse_money),
    "budget": (cfg.BUDGET_KEY, _money_token(True), parse_money),
    "release_date": (cfg.RELEASE_DATE_KEY, extract_date_text, parse_mixed_date),
    "running_time": (cfg.RUNNING_TIME_KEY, extract_duration_parts, duration_minutes),
}


def field_values(deduped: DataFrame, field: str) -> DataFrame:
    """``(ordinal, text, value)`` for records whose field is present and not JSON null."""
    key, token_fn, value_fn = PARSERS[field]
    texts = (deduped.select("ordinal", field_text(F.col("rec"), key).alias("text"))
                    .filter(F.col("text").isNotNull()))
    tokens = texts.select("ordinal", "text", token_fn(F.col("text")).alias("token"))
    return tokens.select("ordinal", "text", value_fn(F.col("token")).alias("value"))


def field_texts(deduped: DataFrame, field: str) -> DataFrame:
    """``(ordinal, text)`` for records whose field is present and not JSON null."""
    key = PARSERS[field][0]
    return (deduped.select("ordinal", field_text(F.col("rec"), key).alias("text"))
                   .filter(F.col("text").isNotNull()))


def box_office_values(deduped: DataFrame) -> DataFrame:
    return field_values(deduped, "box_office")


def budget_values(deduped: DataFrame) -> DataFrame:
    return field_values(deduped, "budget")


def release_date_values(deduped: DataFrame) -> DataFrame:
    return field_values(deduped, "release_date")


def running_time_values(deduped: DataFrame) -> DataFrame:
    return field_values(deduped, "running_time")


def alt_titles_of(rec: Column) -> Column:
    """Map of alternate-title keys present in the record to their values as text lists."""
    return folded_keys(rec, cfg.ALT_TITLE_KEYS)


SCALAR_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}


def clean_infoboxes(raw: DataFrame) -> DataFrame:
    """One typed row per scraped film.

    Film records are deduplicated by ``imdb_id`` (first in input order), their
    keys merged, list fields turned into ``array<string>``, alternate titles
    folded into one map, and money, dates and running times parsed.
    """
    films = with_imdb_id(film_records(valid_records(raw))).select("imdb_id", "ordinal", "rec")
    return clean_fields(first_per_film(films))


def clean_fields(films: DataFrame) -> DataFrame:
    """Typed columns of film records ``(imdb_id, ordinal, rec)``, one row each.

    All the work is per row, staged as: merge keys, pull each raw value out of
    the record once, extract tokens, convert them.
    """
    picked_cols, token_cols, value_cols = _clean_columns()
    picked = canonical_records(films).select(*picked_cols)
    tokens = picked.select(*token_cols)
    return tokens.select(*value_cols)


@functools.cache
def _clean_columns() -> tuple[list, list, list]:
    """The three projections of ``clean_infoboxes``, built once per process and reused."""
    rec = F.col("rec")
    picked = [
        "ordinal", "imdb_id",
        *[F.try_element_at(rec, F.lit(k)).alias(f"_v_{n}") for n, k in SCALAR_FIELDS.items()],
        *[F.try_element_at(rec, F.lit(k)).alias(f"_v_{n}") for n, k in cfg.LIST_COLUMNS.items()],
        *[field_text(rec, key).alias(f"_t_{n}") for n, (key, _t, _v) in PARSERS.items()],
        alt_titles_of(rec).alias("alt_titles")]
    tokens = [
        "ordinal", "imdb_id",
        *[json_string(F.col(f"_v_{n}")).alias(n) for n in SCALAR_FIELDS],
        *[to_text_list(F.col(f"_v_{n}")).alias(n) for n in cfg.LIST_COLUMNS],
        "alt_titles",
        *[tok(F.col(f"_t_{n}")).alias(f"_k_{n}") for n, (_key, tok, _v) in PARSERS.items()]]
    values = [
        "ordinal", "imdb_id", *SCALAR_FIELDS, *cfg.LIST_COLUMNS, "alt_titles",
        *[val(F.col(f"_k_{n}")).alias(n) for n, (_key, _t, val) in PARSERS.items()]]
    return picked, tokens, values


def sparse_key_records(raw: DataFrame) -> DataFrame:
    """Deduplicated, merged film records with the alternate-title keys replaced by one ``alt_titles`` key.

    A record's own ``alt_titles`` key counts as that key too.
    """
    d = fold_keys(deduped_films(raw), cfg.ALT_TITLE_KEYS, "alt_titles", "rec")
    marker = F.create_map(F.lit("alt_titles"), F.parse_json(F.lit("{}")))
    return d.withColumn("rec", F.when(F.col("alt_titles").isNotNull(), F.map_concat(F.map_filter("rec", lambda k, v: k != "alt_titles"), marker))
                                 .otherwise(F.col("rec")))


MONEY_FIELDS = ("box_office", "budget")


def money_parse_audit(deduped: DataFrame) -> DataFrame:
    """Per money field: texts present, texts parsed to a value, texts giving null, and zero values.

    Both fields are parsed in one pass over the deduplicated records and
    counted in one aggregate (partial per task), which is then turned into
    one row per field.
    """
    texts = deduped.select(*[field_text(F.col("rec"), PARSERS[f][0]).alias(f"{f}_text") for f in MONEY_FIELDS])
    tokens = texts.select(*[c for f in MONEY_FIELDS
                            for c in (F.col(f"{f}_text"), PARSERS[f][1](F.col(f"{f}_text")).alias(f"{f}_token"))])
    values = tokens.select(*[c for f in MONEY_FIELDS
                             for c in (F.col(f"{f}_text"), PARSERS[f][2](F.col(f"{f}_token")).alias(f"{f}_value"))])
    counts = []
    for f in MONEY_FIELDS:
        present = F.col(f"{f}_text").isNotNull()
        value = F.col(f"{f}_value")
        counts += [F.count_if(present).alias(f"{f}_texts"),
                   F.count_if(present & value.isNotNull()).alias(f"{f}_parsed"),
                   F.count_if(present & value.isNull()).alias(f"{f}_unparsed"),
                   F.count_if(present & (value == 0)).alias(f"{f}_zero")]
    totals = values.agg(*counts)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), *[F.col(f"{f}_{m}").alias(m) for m in ("texts", "parsed", "unparsed", "zero")])
        for f in MONEY_FIELDS]))
    return totals.select(per_field.alias("r")).select("r.*")
