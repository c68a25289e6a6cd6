"""Reconciliation of scraped infoboxes with the catalog into the ``movies`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.convert import fill_zero_from
from reelsift.operators.joins import join_with_suffixes
from reelsift.operators.predicates import date_conflict, drop_rows_where
from reelsift.plans import film_config as cfg


def matched_pairs(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pair of a clean infobox row and a clean catalog row with the same non-NULL ``imdb_id``.

    Columns both sources carry get ``_wiki`` and ``_kaggle`` suffixes; the
    catalog ``id`` becomes ``kaggle_id``.  Repeated catalog rows give repeated
    pairs.  The join is an equi-join the optimizer may broadcast or sort-merge.
    """
    cat = catalog.withColumnRenamed("id", "kaggle_id")
    return join_with_suffixes(infoboxes, cat, "imdb_id", ("_wiki", "_kaggle"))


def wiki_catalog_join(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The matched pairs with both sources' competing values side by side."""
    return matched_pairs(infoboxes, catalog).select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle", "budget_wiki", "budget_kaggle",
        "release_date_wiki", "release_date_kaggle", "running_time", "runtime", "box_office", "revenue")


def release_conflict():
    """A scraped date after 1996-01-01 with a catalog date before 1965-01-01: a bad match."""
    return date_conflict("release_date_wiki", cfg.CONFLICT_AFTER, "release_date_kaggle", cfg.CONFLICT_BEFORE)


def reconciled_pairs(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched pairs without bad matches; a NULL date never drops a pair."""
    return drop_rows_where(matched_pairs(infoboxes, catalog), release_conflict())


def movies_from_pairs(pairs: DataFrame) -> DataFrame:
    """Project reconciled pairs onto the 31 ``movies`` columns.

    Catalog runtime, budget and revenue win; where the catalog says 0 the
    scraped running time, budget and box office fill in.
    """
    c = F.col
    return pairs.select(
        "imdb_id", "kaggle_id", c("title_kaggle").alias("title"), "original_title", "tagline",
        "belongs_to_collection", c("url").alias("wikipedia_url"), "imdb_link",
        fill_zero_from(c("runtime"), c("running_time")).cast("double").alias("runtime"),
        fill_zero_from(c("budget_kaggle"), c("budget_wiki")).cast("double").alias("budget"),
        fill_zero_from(c("revenue"), c("box_office")).cast("double").alias("revenue"),
        c("release_date_kaggle").alias("release_date"), "popularity", "vote_average", "vote_count",
        "genres", "original_language", "overview", "spoken_languages", "country",
        c("production_companies_kaggle").alias("production_companies"), "production_countries",
        "distributor", "producers", "director", "starring", "cinematography", "editors", "writers",
        "composers", "based_on",
    )


def reconcile_movies(infoboxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ``movies`` table: matched, conflict-free, back-filled and projected."""
    return movies_from_pairs(reconciled_pairs(infoboxes, catalog))
