"""Readers for the three raw inputs, in their original formats and as Parquet tables.

Scraped records always come out as ``(ordinal, source_file, record)`` with the
record as JSON text, whatever the source format, so the cleaning steps do not
depend on how records were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelsift.session import apply_required_conf, table_path
from reelsift.sources.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, INFOBOX_SCHEMA, RATINGS_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``; with ``schema``, columns are read as declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_infobox_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped records stored as a Parquet table ``infobox_raw``."""
    return read_table(spark, data_dir, "infobox_raw", INFOBOX_SCHEMA)


def read_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog stored as a Parquet table ``catalog_raw`` (all text)."""
    return read_table(spark, data_dir, "catalog_raw", CATALOG_SCHEMA)


def read_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings stored as a Parquet table ``ratings`` with the declared numeric schema."""
    return read_table(spark, data_dir, "ratings", RATINGS_SCHEMA)


#: Text of a CSV line that can't be read, in readers asked to keep such lines.
BAD_LINE = "bad_line"


def _numbered(rows: DataFrame, *place: str) -> DataFrame:
    """Add ``number``: the rank of the row's ``place`` (a file, or a block of one) among all places."""
    places = rows.select(*place).distinct()
    return rows.join(places.withColumn("number", F.row_number().over(Window.orderBy(*place)).cast("bigint") - 1), [*place])


def read_json_records(spark: SparkSession, path: str, lines: bool = False,
                      order_field: str | None = None) -> DataFrame:
    """Read scraped records from JSON files as ``(ordinal, source_file, record)``.

    A file holding one JSON array is read whole by one task (an array cannot be
    split), then exploded.  A file that does not parse as one array, or is too
    large to, fails the read.  For large inputs prefer JSON Lines
    (``lines=True``), which splits across tasks.  Ordinals follow the order of
    file names and of the records in each file, with gaps.

    If JSON Lines arrive in no order, ``order_field`` may name a numeric field of
    each record that gives it.  Lines without that field are then kept behind
    all others, ordered by their text.  Malformed lines are returned like all
    others, so that later steps can set them aside.
    """
    apply_required_conf(spark)
    if lines:
        raw = spark.read.text(path).select(F.col("value").alias("record"), F.col("_metadata.file_path").alias("source_file"),
                                           F.col("_metadata.file_block_start").alias("block"),
                                           F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
        if not order_field:  # rows of a block are read in order by one task
            ordinal = F.col("number") * (1 << 33) + F.col("place")
            return _numbered(raw, "source_file", "block").select(ordinal.alias("ordinal"), "source_file", "record")
        order = F.try_variant_get(F.try_parse_json("record"), f"$.{order_field}", "bigint")
        behind = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("record"), 2)
        return raw.select(F.coalesce(order, behind).alias("ordinal"), "source_file", "record")
    whole = spark.read.text(path, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_path").alias("source_file"))
    arr = F.coalesce(F.try_parse_json("value").try_cast("array<variant>"), F.raise_error(F.concat(
        F.lit("not one JSON array, or too large for one (use JSON Lines): "), "source_file")).cast("array<variant>"))
    exploded = _numbered(whole, "source_file").select("source_file", "number", F.posexplode(arr).alias("pos", "item"))
    return exploded.select(
        (F.col("number") * F.lit(1 << 32) + F.col("pos")).alias("ordinal"),
        F.regexp_extract("source_file", r"([^/]*)$", 1).alias("source_file"),
        F.to_json(F.col("item")).alias("record"))


def _csv(spark: SparkSession, path: str, schema: T.StructType, keep_bad_lines: bool, **options) -> DataFrame:
    if keep_bad_lines:
        schema = T.StructType([*schema.fields, T.StructField(BAD_LINE, T.StringType())])
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE}
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
                 .options(columnPruning=False, **options).csv(path))


def read_csv_raw(spark: SparkSession, path: str, columns: list[str] | None = None, keep_bad_lines: bool = False) -> DataFrame:
    """Read a headed CSV whose fields may hold mixed or corrupt values, every column as text.

    Columns are taken by header name, so extra or reordered columns in the
    file do no harm and a missing one fails the read; the list defaults to the
    catalog's.  An empty field is NULL.  A line with more or fewer fields than the
    header fails the read, or with ``keep_bad_lines`` comes back with its text in
    ``bad_line``.  Quoted fields may span lines, so each file is read by one task.
    """
    cols = columns or CATALOG_COLUMNS
    quoted = {"multiLine": True, "escape": '"', "lineSep": "\n"}
    header = spark.read.option("header", True).options(**quoted).csv(path).columns
    raw = _csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]), keep_bad_lines, **quoted)
    return raw.select(*(F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in cols), *[BAD_LINE] * keep_bad_lines)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = RATINGS_SCHEMA, keep_bad_lines: bool = False) -> DataFrame:
    """Read a large numeric CSV with a declared schema; plain CSV splits across many tasks.

    The header must name the schema's columns in order, which is checked
    instead of silently reading columns by position.  An empty field is NULL.  A
    line with a field too many or too few, or one that does not fit its type, fails
    the read, or with ``keep_bad_lines`` comes back with its text in ``bad_line``.
    """
    return _csv(spark, path, schema, keep_bad_lines)


def split_bad_lines(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows read with ``keep_bad_lines``: the good ones, and the texts of the others with the fields that could be read."""
    fields = F.array(*(F.col(c).cast("string") for c in rows.columns if c != BAD_LINE)).alias("fields")
    return rows.where(F.col(BAD_LINE).isNull()).drop(BAD_LINE), rows.where(F.col(BAD_LINE).isNotNull()).select(BAD_LINE, fields)
