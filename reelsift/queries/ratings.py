"""Jobs over the ratings table: counts, distributions, per-film statistics and sketches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelsift.functions.convert import epoch_to_timestamp
from reelsift.operators import approx
from reelsift.operators.profiling import describe_numeric, histogram, null_profile
from reelsift.operators.rows import first_rows_in_file_order
from reelsift.plans import audiences, fair_scores, film_similarity
from reelsift.plans import ratings as rp
from reelsift.plans.catalog import clean_catalog, known_catalog_ids
from reelsift.plans.recommendations import recommend_films as recommended
from reelsift.sources.readers import read_catalog_table, read_ratings_table

logger = logging.getLogger(__name__)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings_table(spark, data_dir)


def ratings_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five ratings rows in file order."""
    return first_rows_in_file_order(_ratings(spark, data_dir), 5)


def ratings_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and non-NULL counts for each ratings column."""
    return null_profile(_ratings(spark, data_dir))


def ratings_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their Unix-seconds timestamp as a zone-less UTC timestamp."""
    return rp.ratings_with_times(_ratings(spark, data_dir))


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each film: what is left after re-ratings and repeated loads."""
    return rp.latest_ratings(_ratings(spark, data_dir))


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rated, ratings and mean rating per genre and year."""
    catalog = clean_catalog(read_catalog_table(spark, data_dir))
    return audiences.genre_ratings_by_year(catalog, latest_user_ratings(spark, data_dir))


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for each user to watch next; logs the error of the predictions beside that of the mean."""
    found, errors = recommended(latest_user_ratings(spark, data_dir))
    logger.info("root mean square error on held-out ratings: %s", errors)
    return found


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films most alike to each film in who rated them and how."""
    return film_similarity.similar_films(latest_user_ratings(spark, data_dir))


def fair_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film scores that allow for harsh and generous raters and for few ratings."""
    return fair_scores.fair_film_scores(latest_user_ratings(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per film and rating value, in long form."""
    return rp.rating_value_counts(_ratings(spark, data_dir))


def rating_scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each rating value: the columns a pivot by rating creates."""
    r = _ratings(spark, data_dir)
    return r.filter(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of the ratings."""
    return describe_numeric(_ratings(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the ratings with their counts."""
    return histogram(spark, _ratings(spark, data_dir), "rating", 10)


def rating_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, one count column per observed rating value (``rating_0.5`` ...), zero where none.

    Counts non-NULL users per film and value, like the enriched movies table,
    but for every rated film id whether or not the catalog knows it.
    """
    counts = rp.rating_count_table(_ratings(spark, data_dir))
    return counts.select("movieId", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c)
                                      for c in counts.columns if c != "movieId"])


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: ratings, mean rating, distinct raters, first and last rating time.

    Aggregated in two levels, per film and user and then per film, instead of
    a distinct count beside plain aggregates (which Spark plans by doubling
    every row); both levels combine map-side, and the first shuffle spreads a
    heavily rated film over its users.
    """
    r = _ratings(spark, data_dir).filter(F.col("movieId").isNotNull())
    per_user = r.groupBy("movieId", "userId").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    n = F.sum("n")
    return per_user.groupBy("movieId").agg(
        n.alias("ratings"), F.when(n > 0, F.sum("total") / n).alias("mean_rating"),
        F.count("userId").alias("raters"),
        epoch_to_timestamp(F.min("first")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("last")).alias("last_rated_at"))


def most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films with the most ratings, ranked (ties by the smaller film id)."""
    r = _ratings(spark, data_dir).filter(F.col("movieId").isNotNull())
    counts = r.groupBy("movieId").agg(F.count("rating").alias("ratings"))
    top = counts.orderBy(F.col("ratings").desc(), "movieId").limit(10)
    w = Window.orderBy(F.col("ratings").desc(), "movieId")
    return top.select(F.row_number().over(w).alias("rank"), "movieId", "ratings")


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per UTC calendar year of the rating time."""
    r = _ratings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    year = F.year(epoch_to_timestamp(F.col("timestamp")))
    return r.groupBy(year.alias("year")).agg(F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"))


def ratings_without_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids of ratings that match no numeric catalog id, with their number of ratings.

    Ratings are counted per film first (map-side combine), so the anti-join
    sees one row per film id, never the hot film's raw rows.
    """
    r = _ratings(spark, data_dir).filter(F.col("movieId").isNotNull())
    per_film = r.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    known = known_catalog_ids(read_catalog_table(spark, data_dir))
    return per_film.join(known, "movieId", "left_anti")


def repeated_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows that occur more than once (NULLs equal), with their number of copies."""
    r = _ratings(spark, data_dir)
    return (r.groupBy("userId", "movieId", "rating", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
             .filter(F.col("copies") > 1))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of how many distinct users rated anything."""
    return approx.approx_distinct(_ratings(spark, data_dir), "userId", 0.01, "users_estimate")


def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, a HyperLogLog estimate of its distinct raters."""
    return approx.approx_distinct_per_group(_ratings(spark, data_dir), "movieId", "userId", "raters_estimate")


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating quartiles from one pass, rank error at most 1/10000."""
    return approx.approx_quantiles(_ratings(spark, data_dir), "rating", [0.25, 0.5, 0.75], 10_000)


def approx_ratings_per_film_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 1% of all ratings, found with a frequent-items sketch.

    Films whose estimated share reaches 0.75% are reported: with the sketch
    error far below 0.25%, every film at 1% or more is reported and none below
    0.5% is.
    """
    r = _ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    return approx.approx_heavy_hitters(r, "movieId", 0.01, 0.0075, 10_000)
