"""Cleaning of the film catalog, whose every field arrives as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.convert import conversion_check, flag_to_boolean, parse_iso_date, to_number

# Catalog rows flagged with exactly this text are kept; adult films, null flags
# and corrupt rows whose fields slid into the wrong columns all fall away.
KEEP_ADULT_TEXT = "False"


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Typed, non-adult catalog rows; repeated rows and repeated ids stay.

    ``id`` and ``budget`` must be whole numbers and ``popularity`` a number on
    every kept row, or the job fails.  The check is a row filter (so selecting
    other columns cannot prune it away) guarded by the same condition as the
    keep filter (so no reordering can apply it to a corrupt row the filter
    removes).
    """
    kept = F.col("adult") == F.lit(KEEP_ADULT_TEXT)
    c = F.col
    check = conversion_check({"id": (c("id"), "bigint"), "budget": (c("budget"), "bigint"),
                              "popularity": (c("popularity"), "double")}, guard=kept)
    return raw.filter(kept).filter(check).select(
        to_number(c("id"), "bigint").alias("id"),
        c("belongs_to_collection"),
        to_number(c("budget"), "bigint").alias("budget"),
        c("genres"), c("homepage"), c("imdb_id"), c("original_language"), c("original_title"),
        c("overview"),
        to_number(c("popularity"), "double").alias("popularity"),
        c("poster_path"), c("production_companies"), c("production_countries"),
        parse_iso_date(c("release_date")).alias("release_date"),
        to_number(c("revenue"), "double").alias("revenue"),
        to_number(c("runtime"), "double").alias("runtime"),
        c("spoken_languages"), c("status"), c("tagline"), c("title"),
        flag_to_boolean(c("video")).alias("video"),
        to_number(c("vote_average"), "double").alias("vote_average"),
        to_number(c("vote_count"), "bigint").alias("vote_count"),
    )


def known_catalog_ids(raw: DataFrame) -> DataFrame:
    """Distinct numeric ids of catalog rows whose id text is an unsigned decimal integer.

    Rows count whatever their other values (corrupt and adult rows included).
    """
    ids = F.col("id")
    return (raw.filter(ids.rlike(r"^[0-9]+\z")).select(ids.try_cast("bigint").alias("movieId"))
               .filter(F.col("movieId").isNotNull()).distinct())
