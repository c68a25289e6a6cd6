"""Rebuild the movie tables as a new version and publish it once it is proved complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelsift.plans.catalog import clean_catalog
from reelsift.plans.etl import quarantine_invalid_infoboxes
from reelsift.plans.infobox import clean_infoboxes
from reelsift.plans.movies import reconcile_movies
from reelsift.plans.ratings import movies_with_ratings
from reelsift.sources.versions import publish_version, stored_digest, write_with_digest


def publish(spark: SparkSession, infobox_raw: DataFrame, catalog_raw: DataFrame, ratings: DataFrame, folder: str) -> DataFrame:
    """Write ``movies``, ``ratings`` and ``movies_with_ratings`` anew, read them back and publish them together.

    Returns per table the rows and the digest that were to be written and those found,
    and whether readers now get the new version (see ``reelsift.sources.versions``).
    Only if all three tables agree do they.
    """
    version = uuid.uuid4().hex
    found = []

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{version}/{name}"
        expected = write_with_digest(df, path)
        table = spark.read.schema(df.schema).parquet(path)
        found.append((name, expected, stored_digest(table)))
        return table

    movies = write("movies", reconcile_movies(clean_infoboxes(infobox_raw), clean_catalog(catalog_raw)))
    write("movies_with_ratings", movies_with_ratings(movies, write("ratings", ratings)))
    quarantine_invalid_infoboxes(infobox_raw, f"{folder}/{version}/quarantine")
    complete = all(expected == stored for _, expected, stored in found)
    if complete:
        publish_version(spark, folder, version)
    return spark.createDataFrame(
        [(name, expected[0], stored[0], expected[1], stored[1], complete) for name, expected, stored in found],
        "table_name string, rows_expected bigint, rows_found bigint, digest_expected string, digest_found string, published boolean")
