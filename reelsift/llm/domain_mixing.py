"""Mix a corpus to target domain weights, with soft domain membership.

A naive Bayes classifier learns domains from the rows that carry a label and gives
every text a posterior over all domains.  Each text then gets a nonnegative rate, the
expected number of its copies in the mixture, such that the expected tokens of each
domain match the targets: projected-gradient least squares over all texts, where each
step is one distributed sum and the state is a short list of step vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import slices, text_bytes, word_hashes, word_spans
from reelsift.llm.stored import stored

BUCKETS = 1 << 13
#: The classifier's tables hold BUCKETS numbers for each domain and are sent to all tasks.
MAX_DOMAINS = 1000
#: Words of one text depend on each other: together they count as so many independent ones at most.
INDEPENDENT_WORDS = 8.0
#: Target shares are today's shares to this power, unless given: scarce domains gain.
FLATTENING = 0.7
MAX_STEPS = 50


def _bucketed(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts, the bucket of each word, and where each text's words start."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first]: offsets[last]]
        starts, ends, at = word_spans(part, offsets[first: last + 1] - offsets[first])
        yield (word_hashes(part, starts, ends) >> np.uint64(64 - 13)).astype(np.int64), at


class DomainModel:
    """Log-likelihood of word buckets by domain, and how rates follow from posteriors."""

    def __init__(self, domains: list[str], counts: np.ndarray, texts: np.ndarray, least: float = 0.0) -> None:
        self.domains = domains
        self.word_scores = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).T
        self.prior = np.log(texts / texts.sum())
        self.least = least
        self.steps: list[np.ndarray] = []

    def posteriors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and domain posteriors of each text."""
        words, found = [], []
        for buckets, at in _bucketed(column):
            n = np.diff(at)
            scores = np.zeros((len(n), len(self.domains)))
            if len(buckets):
                full = np.flatnonzero(n)
                scores[full] = np.add.reduceat(self.word_scores[buckets], at[full], axis=0) / n[full, None]
            scores = self.prior + scores * np.minimum(n, INDEPENDENT_WORDS)[:, None]
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            words.append(n)
            found.append(scores / scores.sum(axis=1, keepdims=True))
        if not words:
            return np.zeros(0, np.int64), np.zeros((0, len(self.domains)))
        return np.concatenate(words), np.concatenate(found)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.full(len(posteriors), max(1.0, self.least))
        for step in self.steps:
            rate = np.maximum(self.least, rate + posteriors @ step)
        return rate


def _count(domains: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((len(domains), BUCKETS), np.int64), np.zeros(len(domains), np.int64)
        place = {d: i for i, d in enumerate(domains)}
        for batch in batches:
            own = np.array([place[d] for d in batch.column("domain").to_pylist()], np.int64)
            texts += np.bincount(own, minlength=len(domains))
            done = 0
            for buckets, at in _bucketed(batch.column("text")):
                rows = np.repeat(own[done: done + len(at) - 1], np.diff(at))
                counts += np.bincount(rows * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
                done += len(at) - 1
        flat = np.concatenate([counts.ravel(), texts])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "n"])
    return count


def _learn(docs: DataFrame, least: float) -> DomainModel:
    """Word counts by domain over all labelled texts."""
    labelled = docs.where("domain is not null")
    domains = sorted(r[0] for r in labelled.select("domain").distinct().limit(MAX_DOMAINS + 1).collect())
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"more than {MAX_DOMAINS} domains")
    size = len(domains)
    cells = (labelled.select("text", "domain").mapInArrow(_count(domains), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    flat = np.zeros(size * BUCKETS + size)
    flat[cells["cell"].to_numpy(np.int64)] = cells["n"]
    return DomainModel(domains, flat[: size * BUCKETS].reshape(size, BUCKETS), flat[size * BUCKETS:], least)


def _sums(model: DomainModel) -> Callable:
    """Expected tokens of each domain at today's rates, and how they respond to a step."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.domains)
        total = np.zeros(size + size * size)
        least = model.least if model.steps else -1.0  # at first, every rate can move
        for batch in batches:
            p = batch.column("posteriors").flatten().to_numpy().reshape(-1, size)
            n, rate = batch.column("n_words").to_numpy(), model.rates(p)
            weighted = p * n[:, None]
            total += np.concatenate([rate @ weighted, (weighted[rate > least].T @ p[rate > least]).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])
    return add


def _fit(model: DomainModel, members: DataFrame, shares: Mapping[str, float] | None) -> None:
    """Add steps to ``model`` until the expected domain totals match the targets, or come no closer."""
    size, target, before = len(model.domains), None, np.inf
    for _ in range(MAX_STEPS):
        cells = members.mapInArrow(_sums(model), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        found = np.zeros(size + size * size)
        for cell, value in cells.collect():
            found[cell] = value
        tokens, response = found[:size], found[size:].reshape(size, size)
        if target is None:
            share = np.array([shares.get(d, 0.0) for d in model.domains]) if shares else tokens ** FLATTENING
            share = share / max(share.sum(), 1e-300)
            # So many tokens that no wanted domain has to shrink.
            target = share * np.max(np.divide(tokens, share, out=np.zeros(size), where=share > 0), initial=0.0)
        apart = np.abs(target - tokens).max(initial=0.0)
        if apart > before:
            model.steps.pop()  # the last step led away from the targets
        if apart <= 1e-6 * max(target.sum(), 1.0) or apart > 0.9 * before:
            return
        before = apart
        # Scaled by the inverse response, a gradient step solves the part without zero rates at once.
        model.steps.append(np.linalg.lstsq(response, target - tokens, rcond=1e-9)[0])


def fit_domain_mix(docs: DataFrame, domain: str = "lang", shares: Mapping[str, float] | None = None,
                   least: float = 0.0) -> tuple[DomainModel | None, DataFrame | None]:
    """Learn domains from the rows of ``docs`` whose column ``domain`` is set, and fit rates for all rows.

    ``shares`` gives the wanted share of tokens by domain; domains left out get none.
    ``least`` is the lowest rate that a row may get.
    Without any labelled row there is no model.  Returns it with the table of memberships.
    """
    texts = docs.select(F.col("doc_id"), "text", F.col(domain).cast("string").alias("domain"))
    model = _learn(texts, least)
    if not model.domains:
        return None, None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, p = shared.value.posteriors(batch.column("text"))
            ends = np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array(p.ravel()))],
                ["doc_id", "n_words", "posteriors"])

    table = stored(texts.select("doc_id", "text").mapInArrow(members, "doc_id long, n_words long, posteriors array<double>"), "memberships")
    _fit(model, table, shares)
    return model, table


def document_rates(docs: DataFrame, domain: str = "lang", shares: Mapping[str, float] | None = None) -> DataFrame:
    """The rate of each text: ``doc_id``, ``n_words``, ``domain`` (the likeliest), ``membership``, ``rate``.

    Texts without words, null ones included, belong to the domains in the share of the
    labelled texts.  If no row is labelled, every rate is 1 and there is no membership.
    """
    model, table = fit_domain_mix(docs, domain, shares)
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("n_words"), F.lit(None).cast("string").alias("domain"),
                           F.lit(None).cast("double").alias("membership"), F.lit(1.0).alias("rate"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("posteriors").flatten().to_numpy().reshape(-1, len(model.domains))
            names = pa.array([model.domains[i] for i in p.argmax(axis=1)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), names, pa.array(p.max(axis=1)), pa.array(model.rates(p))],
                ["doc_id", "n_words", "domain", "membership", "rate"])

    model.word_scores = None  # rates follow from the memberships alone
    return table.mapInArrow(rate, "doc_id long, n_words long, domain string, membership double, rate double")


def mixed(docs: DataFrame, domain: str = "lang", shares: Mapping[str, float] | None = None, least: float = 0.0) -> DataFrame:
    """``docs`` with each row repeated by its rate: its whole part, and once more by chance of the rest.

    The chance is drawn from ``doc_id``, so a lost task repeats the same rows.
    """
    model, _ = fit_domain_mix(docs, domain, shares, least)
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    count = "_copies"
    while count in docs.columns:
        count += "_"

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = shared.value.rates(shared.value.posteriors(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, count])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    rated = docs.mapInArrow(copies, f"{schema}, {count} double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    whole = F.floor(F.col(count) + chance).cast("int")
    return rated.withColumn(count, whole).where(F.col(count) > 0).withColumn(
        count, F.explode(F.array_repeat(F.lit(0), F.col(count)))).select(docs.columns)
