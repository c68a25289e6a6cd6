"""One key per film for all its scraped records and catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.operators.components import connected_components
from reelsift.plans.infobox import film_records, valid_records, with_imdb_id
from reelsift.plans.title_links import link_by_title
from reelsift.session import written


def film_identities(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(source, source_id, film_key)`` per scraped film record and per id of the clean catalog.

    Entries are the same film if they share a film-database id, or if title and year link a record
    to exactly one catalog film, over any number of steps.  The key names the film's smallest
    catalog id (``catalog:2``), or its smallest ordinal if the catalog lacks it (``scrape:17``).
    """
    by_id = F.concat(F.lit("id:"), "imdb_id")
    # Records with one film-database id are one node, so the graph grows with the catalog only.
    scraped = written(with_imdb_id(film_records(valid_records(raw))).select(
        F.lit("scrape").alias("source"), F.col("ordinal").alias("source_id"), F.coalesce(by_id, F.concat(F.lit("scrape:"), "ordinal")).alias("node")), "film-records")
    entry = F.concat(F.lit("catalog:"), "id")
    listed = catalog.select(F.lit("catalog").alias("source"), F.col("id").alias("source_id"), entry.alias("node")).distinct()
    shared = catalog.where(F.col("imdb_id").rlike(r"(?U)\S")).select(entry.alias("a"), by_id.alias("b"))
    linked = link_by_title(raw, catalog).groupBy(F.col("ordinal").alias("source_id")).agg(
        F.min("kaggle_id").alias("id"), F.max("kaggle_id").alias("last")).where("id = last")
    linked = linked.join(scraped, "source_id").select(entry.alias("a"), F.col("node").alias("b"))

    films = scraped.unionByName(listed).join(connected_components(shared.unionAll(linked)), "node", "left").select(
        "source", "source_id", F.coalesce("component", "node").alias("component"))
    films = written(films, "film-entries")
    first = lambda source: F.min(F.when(F.col("source") == source, F.col("source_id")))
    keys = films.groupBy("component").agg(F.coalesce(
        F.concat(F.lit("catalog:"), first("catalog")), F.concat(F.lit("scrape:"), first("scrape"))).alias("film_key"))
    return films.join(keys, "component").select("source", "source_id", "film_key")
