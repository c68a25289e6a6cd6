"""Streaming keep-first deduplication of scraped film records into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsift.plans import infobox as ib
from reelsift.sources.schemas import INFOBOX_SCHEMA
from reelsift.streaming.batch_tables import COMPACT_EVERY, merged_per_key, read_batches, upsert_batch, write_batch
from reelsift.streaming.sources import table_stream

KEPT_SCHEMA = "imdb_id string, ordinal bigint, record string"


def _first_records(rows: DataFrame) -> DataFrame:
    return merged_per_key(rows, ["imdb_id"], F.min_by(F.struct("ordinal", "record", "batch_id"), "ordinal"))


def infobox_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Scraped record files arriving in ``source_dir`` read as a stream."""
    return table_stream(spark, INFOBOX_SCHEMA, source_dir, file_glob, max_files_per_trigger)


def start_infobox_dedupe(stream: DataFrame, target: str, quarantine: str, checkpoint: str,
                         available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Upsert, per film id, the film record earliest in input order; quarantine non-objects.

    Each micro-batch keeps its own earliest record per id and writes it as that
    batch's upserts; because "earliest ordinal wins" is commutative, the table
    read with ``current_first_records`` equals a keep-first dedupe of all rows
    seen, in whatever order and batching they arrived.  A record arriving later
    with a smaller ordinal therefore replaces the kept one.  Every ``compact_every``
    batches the upserts so far are folded into one base.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = ib.parsed_records(batch).persist()
        try:
            write_batch(parsed.filter(~F.col("valid")).select("ordinal", "source_file", "record"),
                        quarantine, batch_id)
            films = ib.with_imdb_id(ib.film_records(parsed.filter("valid")))
            kept = ib.first_per_film(films.select("imdb_id", "ordinal", "record"))
            upsert_batch(kept, target, batch_id, KEPT_SCHEMA, _first_records, compact_every)
        finally:
            parsed.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_first_records(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table as it stands: per film id, the record with the smallest ordinal."""
    return _first_records(read_batches(spark, target, KEPT_SCHEMA)).drop("batch_id")
