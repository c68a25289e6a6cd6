"""Near-duplicate texts by exact Jaccard similarity of their word shingles: a grouped prefix join.

Every text is the set of its word shingles.  If two sets of sizes n <= m reach the
similarity t, then, with all sets sorted alike, they share one of the first
``n - ceil(t n) + 1`` shingles of each (their prefixes).  So:

1. Texts with equal sets collapse into one class, and classes with equal prefixes
   and sizes into one group.
2. Shingles that many texts share sort last, which keeps them out of most prefixes.
   The order changes only the amount of work, never the result.
3. The members of all groups that hold a prefix shingle meet under the smallest group
   holding it.  A pair of members there is dropped if sizes or parity sketches rule it
   out; this never drops a similar pair.
4. The full shingle sets of the members that remain are compared exactly.  Near copies share
   many shingles, so the same members often remain of several meetings; these count once.

A meeting of more than ``BLOCK`` members is split into blocks, and each pair of blocks
is a unit of work of its own, so no task holds an unbounded group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import distinct, mix, shingles
from reelsift.llm.components import Forest, components
from reelsift.llm.stored import stored
from reelsift.llm.units import by_unit, whole_units, work_units

BLOCK = 512
#: The most frequent shingles that are told to all tasks: one MB of hashes at most.
FREQUENT = 1 << 17
_COUNTED_TEXTS = 4096
#: Slots for telling the texts that must be compared in full: 1 MB of bits, in groups as Spark's bitmaps have them.
SLOTS, _BITS = 1 << 23, 1 << 15

_SIGNATURE = ("doc_id long, n_shingles long, set_key binary, prefix_key binary, prefix array<long>, sketch binary")


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of the shingles that most texts hold, counted over all texts.

    A task hands on, for every few thousand texts, the shingles that at least one in a
    thousand of them holds; the largest sums win.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingles(batch.column("text"), width)
            for size in _chunks(batch.num_rows, _COUNTED_TEXTS):
                held = np.sort(np.concatenate([distinct(next(sets)) for _ in range(size)]))
                first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])) if len(held) else np.empty(0, int)
                times = np.diff(np.append(first, len(held)))
                often = times >= max(2, size / 1000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held[first[often]].view(np.int64)), pa.array(times[often])], ["shingle", "texts"])

    counted = docs.select("text").mapInArrow(count, "shingle long, texts long")
    top = (counted.groupBy("shingle").agg(F.sum("texts").alias("texts")).where("texts > 4")
           .orderBy(F.desc("texts"), "shingle").limit(FREQUENT).select("shingle").toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _chunks(total: int, size: int) -> Iterator[int]:
    for done in range(0, total, size):
        yield min(size, total - done)


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def size_bands(size: Column, percent: int) -> Column:
    """Two neighbouring bands of sizes; sets that can be similar share one at least."""
    own = F.floor(F.log(size) / (math.log(100 / percent) * (1 + 1e-9))).cast("int")
    return F.array(own, own + 1)


def parity_sketch(values: np.ndarray) -> bytes:
    """One bit per slot, set if an odd number of the values fall in it.

    Two sets differ in at least as many values as their sketches differ in bits.  The
    width is the next power of two from the set's size; XOR of a sketch's halves is the
    sketch of half the width.
    """
    width = 1 << max(8, (len(values) - 1).bit_length())
    slots = np.bincount((values & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(slots.astype(np.uint8)).tobytes()


def _signatures(width: int, percent: int, marked: np.ndarray) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for values in shingles(batch.column("text"), width, marked):
                values = distinct(values)
                prefix = values[: _prefix_length(len(values), percent) if len(values) else 0]
                size = len(values).to_bytes(8, "little")
                for column, value in zip(rows, (
                    len(values), blake2b(values.tobytes(), digest_size=16).digest(),
                    blake2b(size + prefix.tobytes(), digest_size=16).digest(), prefix.view(np.int64),
                    parity_sketch(values)), strict=True):
                    column.append(value)
            lengths = np.cumsum([0, *map(len, rows[3])]).astype(np.int32)
            flat = np.concatenate(rows[3]) if rows[3] else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.binary()),
                 pa.array(rows[2], pa.binary()), pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat)),
                 pa.array(rows[4], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "prefix_key", "prefix", "sketch"])
    return sign


def _close_pairs(unit: np.ndarray, size: np.ndarray, sketch: list[bytes], percent: int) -> Iterator[tuple]:
    """Positions of pairs within a unit that sizes and sketches do not rule out.

    Rows are sorted by unit and size.  Each step compares every row with the one
    ``step`` places on, for all units at once.
    """
    level = np.array([len(s).bit_length() for s in sketch])
    folded = {}
    for low in np.unique(level).tolist():
        rows = np.flatnonzero((level >= low) & (level <= low + 2))
        at = np.full(len(level), -1)
        at[rows] = np.arange(len(rows))
        table = np.empty((len(rows), 1 << (low - 1)), dtype=np.uint8)
        for own in np.unique(level[rows]).tolist():
            mine = rows[level[rows] == own]
            bits = np.frombuffer(b"".join([sketch[i] for i in mine.tolist()]), np.uint8).reshape(len(mine), -1)
            for _ in range(own - low):
                half = bits.shape[1] // 2
                bits = bits[:, :half] ^ bits[:, half:]
            table[at[mine]] = bits
        folded[low] = at, table.view(np.uint64)
    left, step = np.arange(len(unit)), 0
    while len(left):
        step += 1
        left = left[left + step < len(unit)]
        right = left + step
        left = left[(unit[left] == unit[right]) & (100 * size[left] >= percent * size[right])]
        right = left + step
        # |A xor B| is at most (1 - t) / (1 + t) of |A| + |B| for similar sets.
        most = (100 - percent) * (size[left] + size[right]) // (100 + percent)
        for low in np.unique(level[left]).tolist():
            at, table = folded[low]
            pick = np.flatnonzero((level[left] == low) & (level[right] <= low + 2))
            for some in np.array_split(pick, len(pick) * table.shape[1] // (1 << 20) + 1):
                apart = np.bitwise_count(table[at[left[some]]] ^ table[at[right[some]]]).sum(axis=1, dtype=np.int64)
                some = some[apart <= most[some]]
                yield left[some], right[some]
        far = level[right] > level[left] + 2
        yield left[far], right[far]


def _near_some(percent: int) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The members of each unit that may be similar to another; units left with the same members get the same number."""
        for table in whole_units(batches):
            near = np.zeros(table.num_rows, dtype=bool)
            sketch = table.column("sketch").to_pylist()
            for a, b in _close_pairs(table.column("unit").to_numpy(), table.column("n_shingles").to_numpy(), sketch, percent):
                near[a] = near[b] = True
            unit, ids = table.column("unit").to_numpy()[near], table.column("doc_id").to_numpy()[near]
            if len(unit):
                starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
                members = np.add.reduceat(mix(ids.astype(np.int64).view(np.uint64) + np.uint64(1)), starts)
                unit = np.repeat(members.view(np.int64), np.diff(np.append(starts, len(unit))))
            yield pa.RecordBatch.from_arrays([pa.array(unit, pa.int64()), pa.array(ids, pa.int64())], ["unit", "doc_id"])
    return keep


def _links(percent: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            ids = table.column("doc_id").to_pylist()
            sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
            size = table.column("n_shingles").to_numpy()
            joined = Forest()
            for a, b in _close_pairs(table.column("unit").to_numpy(), size, table.column("sketch").to_pylist(), percent):
                for i, j in zip(a.tolist(), b.tolist(), strict=True):
                    x, y = joined.root(ids[i]), joined.root(ids[j])
                    if x != y:  # else already linked through others
                        both = np.concatenate([sets[i], sets[j]])
                        both.sort()
                        shared = int(np.count_nonzero(both[1:] == both[:-1]))
                        if 100 * shared >= percent * (len(both) - shared):
                            joined.join([x], [y])
            found = [(x, joined.root(x)) for x in list(joined.up) if joined.root(x) != x]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return verify


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1


def _slots_of(near: DataFrame) -> np.ndarray:
    """A bit per slot: whether some row's ``doc_id`` falls in it.  The size doesn't depend on the rows."""
    bits = np.zeros((SLOTS // _BITS, _BITS // 8), np.uint8)
    found = near.groupBy(F.bitmap_bucket_number(_slot()).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_slot())).alias("bits"))
    for row in found.collect():
        bits[row.n - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _unit_shingles(width: int, wanted: Broadcast) -> Callable:
    """The shingles of the texts in wanted slots: all that are needed and few others, so that texts need no shuffle."""
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            sets = [distinct(x).tobytes() for x in shingles(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
    return hold


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles)
    and ``component_id``, the smallest ``doc_id`` that can be reached over links.  Null,
    empty and blank texts have no shingles and stand alone.  A row with a null ``doc_id``
    is returned with a null ``component_id`` unless an equal text has an id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = spark.sparkContext.broadcast(frequent_shingles(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _signatures(width, percent, marked.value)(batches)

    signed = stored(docs.mapInArrow(sign, _SIGNATURE), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("prefix_key").alias("prefix_key")), "classes")
    groups = classes.groupBy("prefix_key").agg(F.min("class_id").alias("group_id"), F.count("*").alias("members"))
    held = stored(signed.select(F.col("doc_id").alias("group_id"), "n_shingles", "prefix").join(groups.drop("prefix_key"), "group_id"), "prefixes")
    postings = held.select("group_id", "members", "n_shingles", F.explode("prefix").alias("shingle"))
    shared = stored(postings.groupBy("shingle").agg(F.sum("members").alias("n")).where("n > 1").select("shingle"), "shared-shingles")
    shared = stored(postings.join(shared, "shingle").select("*", F.explode(size_bands(F.col("n_shingles"), percent)).alias("band")), "postings")
    hosts = shared.groupBy("shingle", "band").agg(F.min("group_id").alias("host"), F.sum("members").alias("n")).where("n > 1").drop("n")
    pairs = shared.join(hosts, ["shingle", "band"]).select(F.xxhash64("host", "band").alias("host"), "group_id").distinct()
    members = classes.join(groups, "prefix_key").select("group_id", F.col("class_id").alias("doc_id"))
    meetings = stored(pairs.join(members, "group_id").select("host", "doc_id"), "meetings")
    units = work_units(meetings, "host", "doc_id", BLOCK).select("unit", "doc_id")
    sized = signed.select("doc_id", "n_shingles", "sketch")
    near = stored(by_unit(units.join(sized, "doc_id"), "n_shingles").mapInArrow(_near_some(percent), "unit long, doc_id long").distinct(), "near")

    wanted = spark.sparkContext.broadcast(_slots_of(near))
    sets = docs.withColumn("slot", _slot()).mapInArrow(_unit_shingles(width, wanted), "doc_id long, shingles binary")
    full = near.join(sized, "doc_id").join(sets, "doc_id")
    links = by_unit(full, "n_shingles").mapInArrow(_links(percent), "a long, b long")
    linked = components(links).withColumnRenamed("node", "class_id")
    labels = classes.join(linked, "class_id", "left").select("set_key", F.coalesce("component_id", "class_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are linked, directly or not, to a smaller ``doc_id``."""
    repeated = similar_texts(docs, width, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
