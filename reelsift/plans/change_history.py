"""What later scrapes of a film changed, value by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelsift.functions.json_values import comparable_list, to_text_list
from reelsift.plans.infobox import canonical_records, film_records, valid_records, with_imdb_id
from reelsift.session import written

#: Ordinals are compared within stretches of so many first, so that a film with very many records is no single task.
STRETCH = 1 << 20


def previous_records(films: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(ordinal, earlier)``: each record of a film with the record of the same film before it."""
    part = F.floor(F.col("ordinal") / stretch).alias("part")
    ids = films.select("imdb_id", "ordinal", part)
    before = Window.partitionBy("imdb_id").orderBy("part")
    ends = ids.groupBy("imdb_id", "part").agg(F.max("ordinal").alias("last")).select(
        "imdb_id", "part", F.lag("last").over(before).alias("last_before"))
    within = F.lag("ordinal").over(Window.partitionBy("imdb_id", "part").orderBy("ordinal"))
    return (ids.withColumn("within", within).join(ends, ["imdb_id", "part"])
               .select("ordinal", F.coalesce("within", "last_before").alias("earlier")).where("earlier IS NOT NULL"))


def _differs(old: Column, new: Column) -> Column:
    return ~to_text_list(old).eqNullSafe(to_text_list(new)) & ~comparable_list(old).eqNullSafe(comparable_list(new))


def change_history(raw: DataFrame) -> DataFrame:
    """``(imdb_id, ordinal, key, old_value, new_value)`` per value in which a record differs from its film's record before.

    Film records without a film-database id are left out.  Synonym keys count as their canonical
    key.  An absent value equals JSON null, and numbers compare by value.
    """
    films = written(with_imdb_id(film_records(valid_records(raw))).where("imdb_id IS NOT NULL").select("imdb_id", "ordinal"), "film-records")
    steps = written(previous_records(films), "record-steps")
    # Few films are scraped twice, so only their records are fetched and parsed again.
    needed = steps.select("ordinal").unionAll(steps.select(F.col("earlier").alias("ordinal"))).distinct()
    records = canonical_records(with_imdb_id(valid_records(raw.join(needed, "ordinal", "left_semi")))).select("imdb_id", "ordinal", "rec")
    earlier = records.select(F.col("ordinal").alias("earlier"), F.col("rec").alias("old"))
    pairs = records.join(steps, "ordinal").join(earlier, "earlier")
    keys = F.explode(F.array_union(F.map_keys("old"), F.map_keys("rec"))).alias("key")
    values = pairs.select("imdb_id", "ordinal", "old", "rec", keys).select(
        "imdb_id", "ordinal", "key", F.try_element_at("old", F.col("key")).alias("old"), F.try_element_at("rec", F.col("key")).alias("new"))
    return values.where(_differs(F.col("old"), F.col("new"))).select(
        "imdb_id", "ordinal", "key", to_text_list(F.col("old")).alias("old_value"), to_text_list(F.col("new")).alias("new_value"))
