"""Declared schemas of the raw inputs, so no reader infers types."""

from pyspark.sql import types as T

# Scraped infobox records: one JSON object text per row, in scrape order.
INFOBOX_SCHEMA = T.StructType([
    T.StructField("ordinal", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("record", T.StringType(), False),
])

# Catalog columns in file order; every field is read as text and typed later.
CATALOG_COLUMNS = [
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOG_COLUMNS])

# User ratings: numeric columns, timestamp in Unix seconds.
RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType(), True),
    T.StructField("movieId", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])
