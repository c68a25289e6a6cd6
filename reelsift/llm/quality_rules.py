"""Quality rules whose limits follow the corpus: outlier fences from mergeable quantile sketches.

A fixed cutoff that suits one language or source rejects good texts of another.  Here
each text is measured once, the measures of each language and source go into KLL
quantile sketches, and a text is rejected if a measure lies far outside the quartiles
of its own group.  Sketches of small groups are merged into their language's, and those
of small languages into the whole corpus's.  Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.stored import stored, text_or_empty

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts a group needs for limits of its own.
MIN_GROUP = 200
#: A fence lies this many spreads outside the quartiles.
REACH = 4.0
#: The least spread of each measure, so that a group of nearly equal texts rejects no text for a trifle.
LEAST_SPREAD = {
    "symbols_per_word": 0.05,
    "capital_share": 0.02,
    "word_length": 0.6,
    "repeated_line_share": 0.1,
    "repeated_word_share": 0.1,
}
#: Measures for which a low value is an outlier as well.
TWO_SIDED = {"word_length"}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window which occurs twice or more."""
    def of_windows(s: Column) -> Column:
        same = F.transform(s, lambda x, i: F.when(
            (x.h == F.get(s, i + 1).h) | (x.h == F.get(s, i - 1).h), x.i))
        return _with(F.sort_array(F.filter(same, F.isnotnull)), covered)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    windows = _with(words, lambda w: F.transform(
        F.slice(w, F.lit(3), F.size(w)),
        lambda third, i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), third).alias("h"), i.alias("i"))))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_with(F.sort_array(windows), of_windows))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per text: words, their characters, symbols, capitals, repeated lines and repeated words."""
    text = text_or_empty()
    removed = lambda keep: F.length(F.regexp_replace(text, keep, ""))
    pieces = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _with(pieces, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = _with(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select("doc_id", "lang", "source", counts.alias("of_words"), line_counts.alias("of_lines"),
                        removed(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
                        removed("[^A-Z]+").cast("long").alias("n_capitals"))
            .select("doc_id", "lang", "source", "of_words.*", "of_lines.*", "n_symbols", "n_capitals"))


def _rates() -> dict[str, Column]:
    words, chars = F.col("n_words").cast("double"), F.col("word_chars").cast("double")
    return {
        "symbols_per_word": F.try_divide("n_symbols", words),
        "capital_share": F.try_divide("n_capitals", chars),
        "word_length": F.try_divide(chars, words),
        "repeated_line_share": F.try_divide("n_dup_lines", F.col("n_lines").cast("double")),
        "repeated_word_share": F.try_divide("n_repeat_words", words),
    }


def _fences(sketches: DataFrame, keys: list[str], level: str) -> DataFrame:
    """Lowest and highest accepted value of each measure, from the merged sketches of each key."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(m).alias(m) for m in LEAST_SPREAD])
    limits = []
    for name, least in LEAST_SPREAD.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - reach).alias("low") if name in TWO_SIDED else F.lit(None).cast("double").alias("low"),
                               (high + reach).alias("high")).alias(name))
    return merged.where(F.col("texts") >= (MIN_GROUP if keys else 1)).select(*keys, F.struct(*limits).alias(level))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every text and say whether it is kept.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Returns one row per row: ``doc_id``, the counts, ``base_failed`` (fewer than 50 words,
    or more than half of them in repeated three-word windows), ``kept``, and ``reasons``,
    the measures outside their group's fences.  A null text counts as empty and fails.
    A null language or source is a group like any other.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    key = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    measured = stored(text_measures(docs).withColumns(
        {"base_failed": failed, "lang": key("lang"), "source": key("source")} | _rates()), "text-measures")
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(m).alias(m) for m in LEAST_SPREAD])
    sketches = stored(sketches, "quality-sketches")
    judged = (measured.join(_fences(sketches, ["lang", "source"], "own"), ["lang", "source"], "left")
              .join(_fences(sketches, ["lang"], "wider"), "lang", "left")
              .join(F.broadcast(_fences(sketches, [], "widest")), how="left"))
    fence = F.coalesce("own", "wider", "widest")
    outside = [F.when((F.col(m) > fence[m]["high"]) | F.coalesce(F.col(m) < fence[m]["low"], F.lit(False)), F.lit(m))
               for m in LEAST_SPREAD]
    return (judged.withColumn("reasons", F.array_compact(F.array(*outside)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons"))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns.

    A row with a null ``doc_id`` cannot be named as rejected and stays.
    """
    rejected = judge_quality(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
