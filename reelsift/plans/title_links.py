"""Link films that the join by film-database id loses: by title and release year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.plans.infobox import clean_fields, film_records, first_per_film, valid_records, with_imdb_id

# A closing part in parentheses, such as "(film)"; it may hold further ones.
_CLOSING_PART = r"(?U)\s*\((?:[^()]|\([^()]*+\))*+\)\s*\z"


def title_key(title: Column) -> Column:
    """A title without outer white space, runs of inner white space as one space, in lower case."""
    return F.lower(F.trim(F.regexp_replace(title, r"(?U)[\s\x1C-\x1F]+", " ")))


def unmatched_scrapes(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(ordinal, title, release_date)`` of scraped films without a catalog row of the same id.

    Of several records with one id the first counts; records without an id count each.
    """
    films = with_imdb_id(film_records(valid_records(raw))).select("imdb_id", "ordinal", "rec")
    known = catalog.select("imdb_id").where("imdb_id IS NOT NULL").distinct()
    left = first_per_film(films.where("imdb_id IS NOT NULL")).join(known, "imdb_id", "left_anti")
    return clean_fields(films.where("imdb_id IS NULL").unionByName(left)).select("ordinal", "title", "release_date")


def link_by_title(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of scraped records and catalog films that no id matches but title and release year do.

    Titles agree whatever their case and white space, and also once the scraped one has lost a
    closing part in parentheses.  All candidates appear, one row per ``ordinal`` and ``kaggle_id``.
    """
    title, year = F.col("title"), F.year("release_date").alias("release_year")
    # Year and key come out of one explode: conditions on them then can't be copied into the parsing of the date.
    keys = F.transform(F.array_distinct(F.array(title_key(title), title_key(F.regexp_replace(title, _CLOSING_PART, "")))),
                       lambda key: F.struct(key.alias("key"), year))
    scraped = unmatched_scrapes(raw, catalog).select("ordinal", "title", F.explode(keys).alias("by")).select("ordinal", "title", "by.*")
    ids = with_imdb_id(film_records(valid_records(raw))).select("imdb_id").where("imdb_id IS NOT NULL").distinct()
    films = catalog.join(ids, "imdb_id", "left_anti").select(F.col("id").alias("kaggle_id"), year, title_key(title).alias("key"))
    pairs = scraped.where("key != ''").join(films.distinct(), ["key", "release_year"])
    return pairs.select("ordinal", "kaggle_id", "title", "release_year").distinct()
