"""Jobs over the reconciled films: the join, its checks, source agreement and the movies table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.predicates import column_mismatches, date_conflicts, filter_below, missing_values
from reelsift.operators.profiling import agreement_grid, constant_columns, null_profile, source_agreement, value_counts_nested
from reelsift.plans import audiences
from reelsift.plans import film_config as cfg
from reelsift.plans import movies as mv
from reelsift.plans import ratings as rp
from reelsift.plans.catalog import clean_catalog
from reelsift.plans.film_identities import film_identities as identities
from reelsift.plans.infobox import clean_infoboxes
from reelsift.plans.revenue import estimate_missing_revenue as revenue_estimates
from reelsift.plans.title_links import link_by_title
from reelsift.sources.readers import read_catalog_table, read_infobox_table, read_ratings_table

logger = logging.getLogger(__name__)


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (clean_infoboxes(read_infobox_table(spark, data_dir)),
            clean_catalog(read_catalog_table(spark, data_dir)))


def _join(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.wiki_catalog_join(*_sources(spark, data_dir))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.reconcile_movies(*_sources(spark, data_dir))


def wiki_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped and catalog films paired by film-database id, competing values side by side."""
    return _join(spark, data_dir)


def missing_scraped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose scrape gives no usable release date, with the catalog's date."""
    return _join(spark, data_dir).filter(F.col("release_date_wiki").isNull()).select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle", "release_date_kaggle")


def reconcile_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column movies table: joined, bad matches dropped, zeros back-filled."""
    return _movies(spark, data_dir)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table with one zero-filled count column per rating value."""
    return rp.movies_with_ratings(_movies(spark, data_dir), read_ratings_table(spark, data_dir))


def source_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped films with and without a catalog match, and catalog rows no scraped film matches.

    Both sides are counted per id first, then full-outer-joined on the id, so
    the whole overlap is one join of per-id rows and one final aggregate.
    """
    infoboxes, catalog = _sources(spark, data_dir)
    i = infoboxes.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("i_rows"))
    c = catalog.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("c_rows"))
    j = i.join(c, i["imdb_id"] == c["imdb_id"], "full_outer")
    matched = i["imdb_id"].isNotNull() & c["c_rows"].isNotNull()
    return j.agg(
        F.coalesce(F.sum("i_rows"), F.lit(0)).cast("bigint").alias("films_scraped"),
        F.coalesce(F.sum(F.when(matched, F.col("i_rows"))), F.lit(0)).cast("bigint").alias("scraped_matched"),
        F.coalesce(F.sum(F.when(~matched, F.col("i_rows"))), F.lit(0)).cast("bigint").alias("scraped_unmatched"),
        F.coalesce(F.sum(F.when(F.col("i_rows").isNull(), F.col("c_rows"))), F.lit(0)).cast("bigint")
        .alias("catalog_unmatched"))


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose two titles differ, a missing title counting as a difference."""
    return column_mismatches(_join(spark, data_dir), "title_wiki", "title_kaggle").select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle")


def missing_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose catalog title is NULL or empty."""
    return missing_values(_join(spark, data_dir), "title_kaggle").select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle")


def release_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad matches: scraped date after 1996-01-01 while the catalog date is before 1965-01-01."""
    return date_conflicts(_join(spark, data_dir), "release_date_wiki", cfg.CONFLICT_AFTER,
                          "release_date_kaggle", cfg.CONFLICT_BEFORE).select(
        "imdb_id", "ordinal", "kaggle_id", "release_date_wiki", "release_date_kaggle")


def runtime_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per combination of scraped and catalog running time (NULL read as 0)."""
    return source_agreement(_join(spark, data_dir), "running_time", "runtime")


def budget_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per combination of scraped and catalog budget (NULL read as 0)."""
    j = _join(spark, data_dir).withColumn("budget_kaggle", F.col("budget_kaggle").cast("double"))
    return source_agreement(j, "budget_wiki", "budget_kaggle").select(
        F.col("budget_wiki").cast("double").alias("budget_wiki"),
        F.col("budget_kaggle").cast("double").alias("budget_kaggle"), "pairs")


def revenue_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per combination of scraped box office and catalog revenue (NULL read as 0)."""
    return source_agreement(_join(spark, data_dir), "box_office", "revenue")


def revenue_agreement_below_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box office and revenue comparison over box office values below one billion."""
    j = filter_below(_join(spark, data_dir), "box_office", cfg.OUTLIER_BOX_OFFICE)
    return source_agreement(j, "box_office", "revenue")


def release_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per combination of scraped and catalog release date (NULL a value of its own)."""
    return source_agreement(_join(spark, data_dir), "release_date_wiki", "release_date_kaggle",
                            nulls_as_zero=False)


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the scraped language list among kept matches, NULL a value of its own."""
    pairs = mv.reconciled_pairs(*_sources(spark, data_dir))
    return value_counts_nested(pairs, "language", "films")


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each catalog original language among the movies, NULL included."""
    return value_counts_nested(_movies(spark, data_dir), "original_language", "films")


def movies_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and non-NULL counts for each column of the movies table."""
    return null_profile(_movies(spark, data_dir))


def movies_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies columns holding a single value across all rows (NULL counting as a value)."""
    return constant_columns(_movies(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose catalog id no rating (with a user and a value) refers to."""
    r = read_ratings_table(spark, data_dir)
    rated = (r.filter(F.col("rating").isNotNull() & F.col("userId").isNotNull() & F.col("movieId").isNotNull())
              .select("movieId").distinct())
    m = _movies(spark, data_dir)
    return m.join(rated, m["kaggle_id"] == rated["movieId"], "left_anti").select("imdb_id", "kaggle_id", "title")


def people_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How audiences rate the films of each director, actor, writer and other crew member."""
    return audiences.people_ratings(_movies(spark, data_dir), rp.latest_ratings(read_ratings_table(spark, data_dir)))


def link_films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films both sources know under different ids or none, found by title and release year."""
    return link_by_title(read_infobox_table(spark, data_dir), clean_catalog(read_catalog_table(spark, data_dir)))


def film_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key per film for all its scraped records and catalog entries."""
    return identities(read_infobox_table(spark, data_dir), clean_catalog(read_catalog_table(spark, data_dir)))


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue of films without a known one; logs the error of the estimates beside that of the mean."""
    found, errors = revenue_estimates(_movies(spark, data_dir))
    logger.info("root mean square error on the logarithm of held-out revenues: %s", errors)
    return found


def production_companies_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped and catalog production companies of each reconciled pair, side by side."""
    return mv.reconciled_pairs(*_sources(spark, data_dir)).select(
        "imdb_id", "ordinal", "kaggle_id", "production_companies_wiki", "production_companies_kaggle")


def source_agreement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely scrape and catalog agree per field: pair counts on a ten by ten grid of value ranges."""
    value = lambda name: F.coalesce(F.col(name), F.lit(0))
    revenue = value("box_office"), value("revenue")
    pairs = _join(spark, data_dir)
    grid = agreement_grid(pairs, {
        "running_time": (value("running_time"), value("runtime")), "budget": (value("budget_wiki"), value("budget_kaggle")), "revenue": revenue,
        "release_date": (F.unix_date("release_date_wiki"), F.unix_date("release_date_kaggle"))})
    below = agreement_grid(pairs.where("box_office < 1000000000"), {"revenue_below_billion": revenue})
    return grid.unionByName(below).select("field", F.col("a_bin").alias("scraped_bin"), F.col("b_bin").alias("catalog_bin"),
                                          F.col("a_lower").alias("scraped_lower"), F.col("b_lower").alias("catalog_lower"), "pairs")
