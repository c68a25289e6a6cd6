"""Quality classifier: a text's own evidence combined with what is known of its site.

Words, beginnings and endings of words, and simple traits of style are evidence, weighted
by how much more often they occur in rejected than in accepted labelled texts.  A site's
rate of rejected texts is an empirical Bayes estimate: the path's rate shrinks toward the
host's, and the host's toward the corpus's, the more so the fewer texts they have and the
less the rates of such sites differ in the data.  Labelled texts count as labelled in these
rates, all others by their own evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import distinct, slices, text_bytes, word_hashes, word_spans
from reelsift.llm.stored import stored

#: Labelled texts that the evidence is learned from, about; their choice follows from doc_id.
LEARNED_TEXTS = 20_000
#: Evidence must be found in so many of them and stand out by so many standard deviations.  The
#: table of evidence is sent to all tasks; its size is bounded by that of the learned texts.
LEAST_TEXTS, LEAST_SIGMA = 5, 4.0
#: Only features that speak for rejection, at these log odds or more, are used: the many that speak
#: weakly against it go together, and their sum would outweigh a few telling words.
LEAST_WEIGHT = 2.0
#: Log odds of a text without any such feature, relative to all texts.
NO_EVIDENCE = -2.0
#: Related features (a word, its beginning and its ending) count as one together.
EVIDENCE_SHARE = 0.5
#: Texts that a site's parent counts for in the site's rate, at the least and at the most.
LEAST_SHRINKAGE, MOST_SHRINKAGE = 1.0, 1e9


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its features."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first]: offsets[last]]
        starts, ends, at = word_spans(part, offsets[first: last + 1] - offsets[first])
        words = word_hashes(part, starts, ends)
        heads = word_hashes(part, starts, np.minimum(ends, starts + 6)) ^ np.uint64(0x1111)
        tails = word_hashes(part, np.maximum(starts, ends - 2), ends) ^ np.uint64(0x2222)
        capitals = np.concatenate([[0], np.cumsum((part >= 65) & (part <= 90))])
        for i, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            own = distinct(words[low:high])
            begin, end = (int(x - offsets[first]) for x in offsets[first + i: first + i + 2])
            share = (capitals[end] - capitals[begin]) / max(end - begin, 1)
            # Variety falls with length, so it is told apart by length.
            traits = [10 * min(high - low, 1023).bit_length() + int(9 * len(own) / max(high - low, 1)), 200 + int(10 * share)]
            yield distinct(np.concatenate([own, heads[low:high], tails[low:high], np.array(traits, np.uint64)]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rejected = batch.column("rejected").to_numpy(zero_copy_only=False)
        found = list(_features(batch.column("text")))
        flat = np.concatenate([np.zeros(0, np.uint64), *found])
        keys, place = np.unique(flat, return_inverse=True)
        bad = np.repeat(rejected, [len(f) for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(np.bincount(place, minlength=len(keys))),
             pa.array(np.bincount(place, weights=bad, minlength=len(keys)).astype(np.int64))], ["feature", "texts", "rejected"])


def _learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights, and the log odds of rejection among the labelled texts."""
    total = max(labels.count(), 1)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, LEARNED_TEXTS / total))
    sample = docs.select("doc_id", "text").join(labels.where(part), "doc_id")
    n, bad = labels.where(part).agg(F.count("*"), F.count_if(F.col("rejected"))).first()
    good = n - bad
    rate = (F.col("rejected") + 0.5) / (bad + 1.0)
    other = (F.col("texts") - F.col("rejected") + 0.5) / (good + 1.0)
    expected = F.col("texts") * (bad / max(n, 1))
    sigma = F.abs(F.col("rejected") - expected) / F.sqrt(expected * (good / max(n, 1)) + 0.5)
    top = (sample.select("text", "rejected").mapInArrow(_count, "feature long, texts long, rejected long")
           .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("rejected").alias("rejected"))
           .where(F.col("texts") >= LEAST_TEXTS).select("feature", F.log(rate / other).alias("weight"), sigma.alias("sigma"))
           .where((F.col("sigma") >= LEAST_SIGMA) & (F.col("weight") >= LEAST_WEIGHT)).toPandas())
    keys = top["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top["weight"].to_numpy(float)[order], float(np.log((bad + 1.0) / (good + 1.0)))


def _weigh(keys: np.ndarray, weights: np.ndarray) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = []
            for features in _features(batch.column("text")):
                at = np.minimum(np.searchsorted(keys, features), max(len(keys) - 1, 0))
                evidence.append(NO_EVIDENCE + EVIDENCE_SHARE * float(weights[at[keys[at] == features]].sum() if len(keys) else 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), batch.column("path"), pa.array(evidence, pa.float64())],
                ["doc_id", "host", "path", "evidence"])
    return weigh


def _shrinkage(n: str, bad: str, parent_rate: Column) -> Column:
    """Aggregate over sites: how many texts a site's parent is worth, so that the spread of their rates is explained.

    If rates are beta-distributed around their parents', the squared distances of the sites'
    observed rates exceed those of chance by a part that gives the prior's weight (method of moments).
    """
    size, chance = F.col(n), parent_rate * (1 - parent_rate)
    apart = F.sum(size * (F.col(bad) / size - parent_rate) ** 2)
    # For a weight M, the expected sum is that of chance * (M + n) / (M + 1).
    weight = F.try_divide(F.sum(chance * size) - apart, apart - F.sum(chance))
    return F.when(apart <= F.sum(chance), MOST_SHRINKAGE).otherwise(
        F.least(F.greatest(weight, F.lit(LEAST_SHRINKAGE)), F.lit(MOST_SHRINKAGE)))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Estimate for every text how likely it is to be rejected, and keep it below even odds.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``host`` and ``path``, which
    place it; ``labels`` has ``doc_id`` and ``rejected`` (boolean), rows with a null in either
    are ignored.  Returns one row per row of ``docs``: ``doc_id``, ``evidence`` (log odds from
    the text), ``site_rate`` (the site's share of rejected texts) and ``rejected``, the
    probability, and ``kept``.  Null texts are empty ones; null sites are sites like others.
    """
    labels = labels.where("doc_id is not null and rejected is not null").select("doc_id", "rejected")
    keys, weights, prior = _learn(docs, labels)
    placed = docs.select(F.col("doc_id").cast("long"), "text", *[
        F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(name) for c, name in ((host, "host"), (path, "path"))])
    found = stored(placed.mapInArrow(_weigh(keys, weights), "doc_id long, host string, path string, evidence double"), "text-evidence")
    logistic = lambda x: 1.0 / (1.0 + F.exp(-x))
    # Texts with contradicting labels count by the share of each.
    known = labels.groupBy("doc_id").agg(F.avg(F.col("rejected").cast("double")).alias("label"))
    likely = found.join(known, "doc_id", "left").withColumn("p", F.coalesce("label", logistic(F.col("evidence") + prior)))
    paths = stored(likely.groupBy("host", "path").agg(F.sum("p").alias("path_p"), F.count("*").alias("path_n")), "path-rates")
    hosts = paths.groupBy("host").agg(F.sum("path_p").alias("host_p"), F.sum("path_n").alias("host_n"))
    corpus = hosts.agg(F.try_divide(F.sum("host_p"), F.sum("host_n")).alias("rate"))
    hosts = hosts.join(F.broadcast(corpus))
    hosts = hosts.join(F.broadcast(hosts.agg(_shrinkage("host_n", "host_p", F.col("rate")).alias("host_weight")))).withColumn(
        "host_rate", (F.col("host_p") + F.col("host_weight") * F.col("rate")) / (F.col("host_n") + F.col("host_weight")))
    rates = paths.join(hosts, "host")
    rates = rates.join(F.broadcast(rates.agg(_shrinkage("path_n", "path_p", F.col("host_rate")).alias("path_weight")))).select(
        "host", "path", ((F.col("path_p") + F.col("path_weight") * F.col("host_rate")) / (F.col("path_n") + F.col("path_weight"))).alias("site_rate"))
    odds = F.log(F.col("site_rate") / (1 - F.col("site_rate")))
    return found.join(rates, ["host", "path"]).withColumn("rejected", logistic(F.col("evidence") + odds)).select(
        "doc_id", "evidence", "site_rate", "rejected", (F.col("rejected") < 0.5).alias("kept"))
