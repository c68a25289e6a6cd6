"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw inputs as Parquet tables ``infobox_raw``,
``catalog_raw`` and ``ratings``.  Jobs that write (loads, quarantines,
streams) write under the session's shared folder (``spark.checkpoint.dir``),
in a new folder per run, and return what they wrote read back from there.
"""
