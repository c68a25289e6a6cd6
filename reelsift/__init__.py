"""reelsift: Spark-native cleaning, profiling, reconciliation and loading of messy film data.

The package turns three raw inputs -- scraped infobox records (JSON objects with
irregular keys), a film catalog whose every field arrives as text, and a large
table of user ratings -- into clean analytical tables.  Every operator is a plain
``Column -> Column`` or ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and code-generate the whole
plan.

Layout:

* ``functions``  -- scalar column functions (money, dates, durations, flags, JSON values)
* ``operators``  -- DataFrame operators (record reshaping, dedupe, profiling, joins, rows)
* ``sources``    -- readers for the raw formats and table sinks with load auditing
* ``plans``      -- the film job composed from the operators
* ``streaming``  -- incremental, restartable versions of the loads
* ``queries``    -- ready-to-run jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
