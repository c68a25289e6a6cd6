"""Jobs over scraped infobox records: parsing checks, filters, key profiles, field parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.dates import DATE_FORMS
from reelsift.functions.money import MONEY_GROUPED, MONEY_WORD, PLAIN_GROUPED, PLAIN_WORD, collapse_money_range, strip_citations
from reelsift.functions.text import matches_pattern
from reelsift.operators import records as rec_ops
from reelsift.operators.cleaning import key_fill_profile, prune_sparse_columns, repeated_key_profile
from reelsift.operators.records import fold_keys
from reelsift.operators.predicates import unmatched_patterns
from reelsift.operators.profiling import pattern_coverage
from reelsift.operators.rows import rows_at_positions
from reelsift.plans import film_config as cfg
from reelsift.plans import infobox as ib
from reelsift.plans.change_history import change_history
from reelsift.session import apply_required_conf, run_folder
from reelsift.sources.readers import read_infobox_table
from reelsift.sources.sinks import write_table_append


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_infobox_table(spark, data_dir)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.valid_records(_raw(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.deduped_films(_raw(spark, data_dir))


def infobox_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scraped records, parseable or not."""
    return _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("records"))


def infobox_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five records first in input order."""
    return rows_at_positions(_raw(spark, data_dir), "ordinal", 0, 5)


def infobox_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five records last in input order."""
    return rows_at_positions(_raw(spark, data_dir), "ordinal", 0, 5, descending=True)


def infobox_middle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at positions 3600 to 3604 (from 0) in input order."""
    return rows_at_positions(_raw(spark, data_dir), "ordinal", 3600, 3605)


def infobox_parse_records(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Which rows hold one JSON object, and how many distinct keys each has.

    Invalid rows are first appended to a quarantine table (``quarantine``, or a
    new folder under the shared folder) with their original text.
    """
    raw = _raw(spark, data_dir)
    write_table_append(ib.invalid_records(raw), quarantine or run_folder(spark, "quarantine/infobox"))
    return ib.parsed_records(raw).select("ordinal", "source_file", "valid",
                                         F.when(F.col("valid"), F.size("rec")).alias("key_count"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped rows set aside because they are not one JSON object, with their source file and why.

    Reasons: ``not_json`` (truncated or malformed text), ``array`` or
    ``scalar``.  These are the rows the loads write to the quarantine table.
    """
    return ib.quarantine_reasons(_raw(spark, data_dir))


def infobox_film_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that describe a film, with their text."""
    return ib.film_records(_valid(spark, data_dir)).select("ordinal", "record")


def infobox_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-database id of every parseable record (NULL when its link has none)."""
    return _valid(spark, data_dir).select("ordinal", ib.imdb_id_of(F.col("rec")).alias("imdb_id"))


def infobox_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate-title keys of every parseable record folded into one map."""
    return _valid(spark, data_dir).select("ordinal", ib.alt_titles_of(F.col("rec")).alias("alt_titles"))


def infobox_canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten canonical keys of every parseable record after synonym merging, as text lists."""
    from reelsift.functions.json_values import to_text_list
    merged = ib.canonical_records(_valid(spark, data_dir))
    return merged.select("ordinal", *[to_text_list(F.try_element_at("rec", F.lit(k))).alias(name)
                                      for k, name in cfg.CANONICAL_OUTPUT.items()])


def infobox_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving ordinal per film id after keep-first deduplication."""
    films = ib.with_imdb_id(ib.film_records(ib.valid_records(_raw(spark, data_dir))))
    return films.groupBy("imdb_id").agg(F.min("ordinal").alias("ordinal"))  # the records stay where they are


def infobox_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: raw, parseable, film records, distinct films after dedupe; one pass.

    Rows are counted per film id first (non-films form one group, films
    without an id another), so the distinct count needs no row expansion and
    repeated films combine map-side.
    """
    parsed = ib.parsed_records(_raw(spark, data_dir))
    rec = F.col("rec")
    is_film = F.coalesce(
        (rec_ops.has_key(rec, "Director") | rec_ops.has_key(rec, "Directed by"))
        & rec_ops.has_key(rec, "imdb_link") & ~rec_ops.has_key(rec, "No. of episodes"), F.lit(False))
    film_id = F.when(is_film, ib.imdb_id_of(rec))
    per_film = (parsed.select("valid", is_film.alias("is_film"), film_id.alias("film_id"))
                      .groupBy("is_film", "film_id")
                      .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("valid")).alias("valid_rows")))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_film.agg(
        total(F.col("rows")).alias("raw_records"),
        total(F.col("valid_rows")).alias("parsed_records"),
        total(F.when(F.col("is_film"), F.col("rows"))).alias("film_records"),
        F.count_if(F.col("is_film")).cast("bigint").alias("distinct_films"))


def infobox_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later scrape of a film changed, with its old and new content."""
    apply_required_conf(spark)
    return change_history(read_infobox_table(spark, data_dir))


def infobox_repeated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids claimed by two or more film records, with the survivor and the number of distinct texts."""
    films = (ib.with_imdb_id(ib.film_records(_valid(spark, data_dir))).filter(F.col("imdb_id").isNotNull())
                .select("imdb_id", "ordinal", "record"))
    return repeated_key_profile(films, "imdb_id", [F.col("record")]).select(
        "imdb_id", "records", F.col("first_ordinal").alias("kept_ordinal"), F.col("distinct_values").alias("distinct_texts"))


def infobox_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of parseable records with the JSON types of their values and how many records hold each."""
    return rec_ops.key_type_profile(_valid(spark, data_dir))


def infobox_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that hold a list in some record, with list and non-list value counts."""
    return rec_ops.list_cell_profile(_valid(spark, data_dir))


def infobox_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in long form: one row per record and key, with value type and text."""
    return rec_ops.explode_record(_valid(spark, data_dir), keep=["ordinal"])


def infobox_sparse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the deduplicated film records, how many records fill each, and whether it is kept."""
    return key_fill_profile(ib.sparse_key_records(_raw(spark, data_dir)), "rec", cfg.MAX_NULL_FRACTION)


def infobox_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parseable records widened to one text column per key, absent keys NULL."""
    return rec_ops.records_to_table(_valid(spark, data_dir), keep=["ordinal"])


def infobox_dense_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated film records widened to one column per key, keeping only keys that are dense enough.

    Alternate titles are folded into ``alt_titles`` first; a key is kept when
    fewer than 90% of the films miss it, so the table carries the fields worth
    cleaning and drops the long tail of rare keys.
    """
    d = fold_keys(_deduped(spark, data_dir), cfg.ALT_TITLE_KEYS, "alt_titles", "rec")
    wide = rec_ops.records_to_table(d, keep=["imdb_id", "ordinal", "alt_titles"])
    return prune_sparse_columns(wide, cfg.MAX_NULL_FRACTION, always_keep=["imdb_id", "ordinal"])


def box_office_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated films whose box office is not a plain string (a list, a number), with its JSON text."""
    d = rec_ops.non_string_cells(_deduped(spark, data_dir), cfg.BOX_OFFICE_KEY)
    return d.select("ordinal", F.try_element_at("rec", F.lit(cfg.BOX_OFFICE_KEY)).cast("string").alias("value"))


def box_office_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office text of each deduplicated film and its value in dollars."""
    return ib.box_office_values(_deduped(spark, data_dir))


def budget_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget text of each deduplicated film and its value in dollars (footnotes removed first)."""
    return ib.budget_values(_deduped(spark, data_dir))


def money_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the box office and budget texts parse: texts, parsed, unparsed and zero counts per field."""
    return ib.money_parse_audit(_deduped(spark, data_dir))


def release_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-date text of each deduplicated film and the date parsed from it."""
    return ib.release_date_values(_deduped(spark, data_dir))


def running_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time text of each deduplicated film and its length in minutes."""
    return ib.running_time_values(_deduped(spark, data_dir))


def _texts(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return ib.field_texts(_deduped(spark, data_dir), field)


def box_office_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many box office texts the two plain dollar forms cover."""
    t = F.col("text")
    return pattern_coverage(_texts(spark, data_dir, "box_office"), t,
                            {"word": matches_pattern(t, PLAIN_WORD), "grouped": matches_pattern(t, PLAIN_GROUPED)},
                            neither="neither")


def box_office_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office texts neither plain dollar form matches."""
    return unmatched_patterns(_texts(spark, data_dir, "box_office"), "text", [PLAIN_WORD, PLAIN_GROUPED])


def _collapsed_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _texts(spark, data_dir, "budget").select("ordinal", collapse_money_range(F.col("text")).alias("text"))


def budget_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many range-collapsed budget texts the stored word and grouped forms cover."""
    t = F.col("text")
    return pattern_coverage(_collapsed_budgets(spark, data_dir), t,
                            {"word": matches_pattern(t, MONEY_WORD), "grouped": matches_pattern(t, MONEY_GROUPED)},
                            neither="neither")


def budget_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-collapsed budget texts neither stored form matches, shown without footnote marks."""
    return (unmatched_patterns(_collapsed_budgets(spark, data_dir), "text", [MONEY_WORD, MONEY_GROUPED])
            .select("ordinal", strip_citations(F.col("text")).alias("text")))


def release_date_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many release-date texts contain each date form, ignoring case."""
    t = F.col("text")
    forms = {f"form_{i + 1}": matches_pattern(t, p) for i, p in enumerate(DATE_FORMS)}
    return pattern_coverage(_texts(spark, data_dir, "release_date"), t, forms, either=None)


def release_date_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-date texts that contain none of the date forms, ignoring case."""
    return unmatched_patterns(_texts(spark, data_dir, "release_date"), "text", DATE_FORMS)


# Running-time coverage patterns: the whole text is minutes, or it starts with a number and "m".
PLAIN_MINUTES = r"^\d*\s*minutes$"
STARTS_WITH_M = r"^\d*\s*m"


def running_time_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many running-time texts are plain minutes, or at least start with a number and m."""
    t = F.col("text")
    starts = matches_pattern(t, STARTS_WITH_M)
    return pattern_coverage(_texts(spark, data_dir, "running_time"), t,
                            {"plain_minutes": matches_pattern(t, PLAIN_MINUTES), "starts_with_m": starts},
                            either=None, neither="other")


def running_time_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that do not start with a number followed by m."""
    return unmatched_patterns(_texts(spark, data_dir, "running_time"), "text", [STARTS_WITH_M])


def clean_infoboxes(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One typed row per scraped film; rows that are not JSON objects go to a quarantine table first."""
    raw = _raw(spark, data_dir)
    write_table_append(ib.invalid_records(raw), quarantine or run_folder(spark, "quarantine/infobox"))
    return ib.clean_infoboxes(raw)
