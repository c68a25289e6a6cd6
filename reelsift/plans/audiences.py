"""What audiences think of genres and people: ratings carried over from films.

Ratings are summed per film before they meet genres or people, so a film that draws a
tenth of all ratings is one row in every join here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.convert import epoch_to_timestamp

ROLES = ["director", "producers", "writers", "composers", "cinematography", "editors", "starring"]

# A name stands in single quotes, or in double quotes if it holds an apostrophe.
_QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_GENRE = r"\{\s*'id'\s*:\s*-?\d+\s*,\s*'name'\s*:\s*(" + _QUOTED + r")\s*\}"
_GENRE_LIST = r"^\s*\[\s*(?:" + _GENRE + r"\s*(?:,\s*" + _GENRE + r"\s*)*+)?\]\s*\z"


def genre_names(text: Column) -> Column:
    """Names in a list literal such as ``[{'id': 18, 'name': 'Drama'}]``; text that is no such list gives none."""
    names = F.regexp_extract_all(F.when(text.rlike(_GENRE_LIST), text), F.lit(_GENRE), F.lit(1))
    plain = F.transform(names, lambda n: F.regexp_replace(n.substr(F.lit(2), F.length(n) - 2), r"""\\(['"\\])""", "$1"))
    return F.coalesce(plain, F.array().cast("array<string>"))


def genre_ratings_by_year(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films rated, ratings and mean rating per genre and UTC year; a film counts in each of its genres.

    ``catalog`` is the clean catalog, ``ratings`` has one row per user and film.  Ratings
    without a time and films without genres count nowhere.
    """
    genres = catalog.select(F.col("id").alias("movieId"), F.explode(genre_names(F.col("genres"))).alias("genre")).distinct()
    year = F.year(epoch_to_timestamp(F.col("timestamp"))).alias("year")
    films = ratings.where("timestamp IS NOT NULL").groupBy("movieId", year).agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    return films.join(genres, "movieId").groupBy("genre", "year").agg(
        F.count("*").alias("films"), F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def people_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, ratings and mean rating per role and person of the movies table.

    A film counts once per role and person, however often it or the name is repeated.
    Films nobody rated count too; a person with none else has no mean rating.
    """
    crew = movies.select(F.col("kaggle_id").alias("movieId"), F.explode(F.array(*(
        F.struct(F.lit(role).alias("role"), F.col(role).alias("people")) for role in ROLES))).alias("r"))
    crew = crew.select("movieId", "r.role", F.explode("r.people").alias("person")).where("person IS NOT NULL").distinct()
    films = ratings.groupBy("movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    n = F.coalesce(F.sum("n"), F.lit(0).cast("bigint"))
    return crew.join(films, "movieId", "left").groupBy("role", "person").agg(
        F.count("*").alias("films"), n.alias("ratings"), F.when(n > 0, F.sum("total") / n).alias("mean_rating"))
