"""Remove passages that an earlier document already holds, byte for byte, with suffix arrays.

A byte goes if a ``LENGTH``-byte string over it also starts in a document with a smaller
id.  Every such string (a window) is anchored at the smallest hash of its ``GRAM``-byte
grams, so equal windows have equal anchors, wherever they stand:

1. Anchors that occur in one document only are set aside; so is most text.
2. The stretches of text around the other anchors meet by anchor.  Each task sorts their
   suffixes in two stages: only suffixes smaller than their successors are sorted
   directly, and bucket scans induce the order of the rest.  Neighbours with a common
   prefix of ``LENGTH`` bytes are equal windows, and the smallest document id among them
   decides.
3. The answers return to the documents, which drop what was found.

Documents are handled in blocks, and equal stretches of a block travel once, so the inside
of a passage that a third of all documents share costs one stretch for each block.  At its
edges stretches reach into each document's own text and all differ.  Anchors with more than
``LARGEST_ANCHOR`` stretches are therefore divided: each of their windows meets its equals
by its own hash, so no task gets all stretches of such an anchor.

Texts and stretches are compressed before they travel, as together they take more disk than
anything else here.  Stretches that are the same wherever their anchor stands need no sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import EXACT_VALUE, mix, slices, text_bytes, word_hashes
from reelsift.llm.stored import partitions_of, stored, text_or_empty

LENGTH, GRAM = 50, 16
_SPREAD = LENGTH - GRAM + 1  # grams in a window, and so windows of one stretch at most
_SORTED_BYTES = 1 << 21
#: Anchors with more distinct stretches are divided into their windows.
LARGEST_ANCHOR = 1 << 14
#: Bytes of text that a task deals to blocks at a time: enough to compress well.
_DEALT_BYTES = 1 << 24
_ZSTD = pa.Codec("zstd")


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first and last window start, and the anchor's hash.

    ``bounds`` are the offsets of the texts within ``data``; windows stay within a text.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    grams = mix(words[: -8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= _SPREAD:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: count], least[_SPREAD - reach: _SPREAD - reach + count])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(count, dtype=bool)
    for end in bounds[1:-1].tolist():
        inside[max(0, end - LENGTH + 1): end] = False
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]]) & inside
    last = np.concatenate([(anchor[1:] != anchor[:-1]) | ~inside[1:], [True]]) & inside
    starts, ends = np.flatnonzero(new), np.flatnonzero(last)
    return np.searchsorted(bounds, starts, side="right") - 1, starts, ends, grams[anchor[starts]]


def _divided(text: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches, those of ``large`` anchors cut into single windows, and which ones were cut."""
    if not len(large):
        return text, start, end, key, np.zeros(len(key), bool)
    cut = np.isin(key | np.uint64(1), large)
    n = np.where(cut, end - start + 1, 1)
    at = np.repeat(np.arange(len(n)), n)
    start = start[at] + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
    return text[at], start, np.where(cut[at], start, end[at]), key[at], cut[at]


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of the column: first and last row, bytes, and offsets of the texts in them."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block, compressed, from a few batches at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.nbytes for b in kept) >= _DEALT_BYTES:
            yield _by_block(kept)
            kept = []
    if kept:
        yield _by_block(kept)


def _by_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    block = table.column("block").to_numpy()
    order = np.argsort(block, kind="stable")
    present, cuts = np.unique(block[order], return_index=True)
    pieces = []
    for rows in np.split(order, cuts[1:]) if len(present) else []:
        piece = pa.BufferOutputStream()
        with pa.ipc.new_stream(piece, table.schema, options=pa.ipc.IpcWriteOptions(compression=_ZSTD)) as out:
            out.write_table(table.take(pa.array(rows)))
        pieces.append(piece.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), pa.array(pieces, pa.binary())], ["block", "rows"])


def _rows(dealt: pa.Table) -> pa.Table:
    """The rows of one block again."""
    return pa.concat_tables([pa.ipc.open_stream(piece.as_buffer()).read_all() for piece in dealt.column("rows").combine_chunks()])


def _compressed(table: pa.Table, *columns: str) -> pa.Table:
    """The table with the values of binary columns compressed, each behind its length."""
    for name in columns:
        values = [len(x).to_bytes(8, "little") + _ZSTD.compress(x, asbytes=True) for x in table.column(name).to_pylist()]
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return table


def _expanded(value: bytes) -> bytes:
    return _ZSTD.decompress(memoryview(value)[8:], int.from_bytes(value[:8], "little"), asbytes=True)


def _anchors(buckets: int) -> Callable:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors of each block of documents, packed by bucket; the lowest bit tells that two documents have it.

        ``stretches`` adds up to the number of distinct stretches that a batch has at an anchor.
        """
        for batch in batches:
            own_block = batch.column("block").to_numpy()
            rows, keys, contents = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for first, _, data, bounds in _texts(batch.column("text")):
                text, start, end, key = _stretches(data, bounds)
                rows.append(text + first)
                keys.append(key | np.uint64(1))
                contents.append(word_hashes(data, start, end + LENGTH, EXACT_VALUE))
            row, key = np.concatenate(rows), np.concatenate(keys)
            _, one = np.unique(np.concatenate(contents), return_index=True)
            _, distinct = np.unique(key[one], return_counts=True)
            order = np.lexsort((row, key, own_block[row]))
            row, key = row[order], key[order]
            block = own_block[row]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])]) if len(key) else np.zeros(0, bool)
            at = np.flatnonzero(new)
            several = np.maximum.reduceat(row, at) != np.minimum.reduceat(row, at) if len(at) else np.zeros(0, bool)
            stretches = np.zeros(len(at), np.int32)
            stretches[np.unique(key[at], return_index=True)[1]] = distinct
            block, key = block[at], key[at] - (~several).astype(np.uint64)
            bucket = _bucket(key, buckets)
            order = np.argsort(bucket, kind="stable")  # by block within a bucket
            present, cuts = np.unique(bucket[order], return_index=True)
            pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], cuts[1:])] if len(present) else [], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int64()), pack(block.astype(np.int32)), pack(key), pack(stretches)],
                ["bucket", "blocks", "keys", "stretches"])
    return anchors


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % buckets


def _numbers(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a binary column, and the row that each comes from."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    sizes = [len(p) for p in parts]
    return np.concatenate([np.zeros(0, kind), *parts]), np.repeat(np.arange(len(parts)), sizes)


def _shared(table: pa.Table, largest: int) -> pa.Table:
    """Of a bucket's anchors, those that two documents have, for each block that has them, and the large ones among them."""
    keys, blocks, stretches = (
        _numbers(table.column(c), k)[0] for c, k in (("keys", np.uint64), ("blocks", np.int32), ("stretches", np.int32)))
    _, place, times = np.unique(keys | np.uint64(1), return_inverse=True, return_counts=True)
    several = times > 1
    several[place[(keys & np.uint64(1)) == 1]] = True
    keep = several[place]
    large = (np.bincount(place, weights=stretches, minlength=len(times)) > largest)[place][keep]
    keys, block = keys[keep] | np.uint64(1), blocks[keep]
    order = np.argsort(block, kind="stable")
    blocks, cuts = np.unique(block[order], return_index=True)
    parts, marks = (np.split(x[order], cuts[1:]) if len(blocks) else [] for x in (keys, large))
    return pa.table({"block": pa.array(blocks, pa.int64()), "keys": pa.array([x.tobytes() for x in parts], pa.binary()),
                     "large": pa.array([x[m].tobytes() for x, m in zip(parts, marks, strict=True)], pa.binary())})


def _gathered(buckets: int) -> Callable:
    def gathered(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """The distinct stretches of a block at shared anchors, with the smallest document id that has each."""
        wanted, large = (np.unique(_numbers(shared.column(c), np.uint64)[0]) for c in ("keys", "large"))
        ids = texts.column("doc_id").to_numpy()
        found: list[tuple] = []
        for first, _, data, bounds in _texts(texts.column("text").combine_chunks()) if len(wanted) else ():
            text, start, end, key = _stretches(data, bounds)
            key |= np.uint64(1)
            some = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
            text, start, end, key, cut = _divided(text[some], start[some], end[some], key[some], large)
            end = end + LENGTH
            content = word_hashes(data, start, end, EXACT_VALUE)
            key = np.where(cut, content | np.uint64(1), key)
            raw = data.tobytes()
            found.append((content, ids[first + text], key, end - start,
                          np.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], object)))
        if not found:
            return _STRETCHES.empty_table()
        content, owner, key, size, string = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((owner, content))
        order = order[np.concatenate([[True], content[order][1:] != content[order][:-1]])] if len(order) else order
        order = order[np.argsort(owner[order], kind="stable")]  # neighbours alike compress better
        bucket = _bucket(key[order], buckets)
        order = order[np.argsort(bucket, kind="stable")]
        bucket = np.sort(bucket)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = [(b, order[cuts[b]: cuts[b + 1]]) for b in range(buckets) if cuts[b] < cuts[b + 1]]
        pack = lambda x, kind: pa.array([x[o].astype(kind).tobytes() for _, o in rows], pa.binary())
        return pa.table([
            pa.array([b for b, _ in rows], pa.int64()), pa.array([texts.column("block")[0].as_py()] * len(rows), pa.int64()),
            pack(owner, np.int64), pack(key, np.uint32), pack(size, np.uint8),
            pa.array([b"".join(string[o]) for _, o in rows], pa.binary())], schema=_STRETCHES)
    return gathered


#: Half of an anchor's hash is enough here: strings of two anchors may be sorted together.
_STRETCHES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *[(n, pa.binary()) for n in ("owner", "anchor", "size", "strings")]])


def _contents(text: np.ndarray, begins: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the strings that make up ``text``."""
    found = [np.zeros(0, np.uint64)]
    for first, last in slices(np.append(begins, len(text))):
        start, end = begins[first], begins[last - 1] + size[last - 1]
        own = begins[first:last] - start
        found.append(word_hashes(text[start:end], own, own + size[first:last], EXACT_VALUE))
    return np.concatenate(found)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first LENGTH bytes at least, by two-stage sorting."""
    count, depth = len(text), 56
    if not count:
        return np.zeros(0, np.int64)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))  # the last suffix is larger than the empty one
    change = np.flatnonzero(step)
    rising = step[change[np.searchsorted(change, np.arange(count))]] > 0
    direct = np.flatnonzero(rising)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]

    # Suffixes with one first byte form a bucket: first the induced ones, then those sorted directly.
    first = text[direct]
    cuts = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Place the predecessors of scanned suffixes; those in the bucket at hand are returned."""
        before = scanned[scanned > 0] - 1
        before = before[~rising[before]]
        if not len(before):
            return before
        heads = text[before]
        sort = np.argsort(heads, kind="stable")
        before, heads = before[sort], heads[sort]
        present, at = np.unique(heads, return_index=True)
        here = before[:0]
        for value, part in zip(present.tolist(), np.split(before, at[1:]), strict=True):
            if value == byte:
                here = part
            else:
                waiting[value].append(part)
        return here

    waiting[text[-1]].append(np.array([count - 1]))
    for byte in range(256):
        scanned = np.concatenate([direct[:0], *waiting[byte]])
        while len(scanned):
            order.append(scanned)
            scanned = induce(scanned, byte)
        own = direct[cuts[byte]: cuts[byte + 1]]
        order.append(own)
        induce(own, byte)
    return np.concatenate(order)


def _first_owners(text: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window of the stretches that make up ``text``, in order, the smallest owner of an equal window."""
    windows = size - LENGTH + 1
    ends = np.cumsum(windows)
    shift = np.cumsum(size) - size - (ends - windows)
    start = np.arange(ends[-1]) + np.repeat(shift, windows)
    place = np.full(len(text), -1)
    place[start] = np.arange(len(start))
    order = place[suffix_order(text)]
    order = order[order >= 0]
    at = start[order]
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):  # the common prefix of neighbours reaches LENGTH bytes
        part = words[at + offset]
        new[1:] |= part[1:] != part[:-1]
    heads = np.flatnonzero(new)
    least = np.minimum.reduceat(np.repeat(owner, windows)[order], heads)
    result = np.empty(len(order), np.int64)
    result[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return result


def _seen_earlier(table: pa.Table) -> pa.Table:
    """For each stretch of each block, the windows that an earlier document has, as bits."""
    size, row = _numbers(table.column("size"), np.uint8)
    anchor = _numbers(table.column("anchor"), np.uint32)[0]
    owner = np.frombuffer(b"".join(map(_expanded, table.column("owner").to_pylist())), np.int64)
    text = np.frombuffer(b"".join(map(_expanded, table.column("strings").to_pylist())), np.uint8)
    size = size.astype(np.int64)
    begins = np.cumsum(size) - size
    content = _contents(text, begins, size)
    order = np.lexsort((owner, content, anchor))
    seen = np.zeros(len(order), np.uint64)
    new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    one = order[new]  # one of each equal stretch, that of the smallest owner
    member = np.cumsum(new) - 1
    edges = np.concatenate([[True], anchor[one][1:] != anchor[one][:-1]])
    # Where an anchor has one string only, all of it was seen in the first document that has it.
    alone = edges & np.append(edges[1:], True)
    same = alone[member]
    seen[order[same & (owner[order] > owner[one][member])]] = np.uint64(0xFFFFFFFFFFFFFFFF)
    order, one = order[~same], one[~alone]
    member = (np.cumsum(~alone) - 1)[member[~same]]
    edges = np.flatnonzero(edges[~alone])
    total = np.cumsum(size[one])
    first = 0
    while first < len(one):
        # Whole anchors, as many as fit into one sort.
        enough = np.searchsorted(total, total[first] + _SORTED_BYTES)
        after = np.searchsorted(edges, max(enough, first + 1))
        last = int(edges[after]) if after < len(edges) else len(one)
        some = one[first:last]
        spans = np.repeat(begins[some] - (np.cumsum(size[some]) - size[some]), size[some]) + np.arange(size[some].sum())
        least = _first_owners(text[spans], size[some], owner[some])
        windows = size[some] - LENGTH + 1
        starts = np.cumsum(windows) - windows
        low, high = np.searchsorted(member, [first, last])
        mine = order[low:high]
        n = windows[member[low:high] - first]
        bit = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        earlier = least[np.repeat(starts[member[low:high] - first], n) + bit] < np.repeat(owner[mine], n)
        seen[mine] = np.bitwise_or.reduceat(earlier.astype(np.uint64) << bit.astype(np.uint64), np.cumsum(n) - n)
        first = last
    cuts = np.searchsorted(row, np.arange(table.num_rows + 1))
    parts = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        told = np.flatnonzero(seen[a:b]) + a
        parts.append((content[told].tobytes(), seen[told].tobytes()))
    return pa.table({"block": table.column("block"), "content": pa.array([p[0] for p in parts], pa.binary()),
                     "seen": pa.array([p[1] for p in parts], pa.binary())})


def _cleaned(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of a block without the bytes that earlier documents hold."""
    told = _numbers(answers.column("content"), np.uint64)[0]
    bits = _numbers(answers.column("seen"), np.uint64)[0]
    told, where = np.unique(told, return_index=True)
    bits = bits[where]
    ids = texts.column("doc_id").to_numpy()
    column = texts.column("text").combine_chunks()
    large = np.unique(_numbers(answers.column("large"), np.uint64)[0])
    parts = []
    for first, _, data, bounds in _texts(column):
        text, start, end, _, _ = _divided(*_stretches(data, bounds), large)
        parts.append((word_hashes(data, start, end + LENGTH, EXACT_VALUE), text + first, start, end))
    content = np.concatenate([np.zeros(0, np.uint64), *[p[0] for p in parts]])
    owners = ids[np.concatenate([np.zeros(0, np.int64), *[p[1] for p in parts]])]
    _, place = np.unique(content, return_inverse=True)
    least = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, place, owners)
    later = owners > least[place]
    kept: list[bytes] = []
    removed: list[int] = []
    runs: list[int] = []
    done = 0
    for (first, last, data, bounds), (own, _, start, end) in zip(_texts(column), parts, strict=True):
        spot = np.minimum(np.searchsorted(told, own), max(len(told) - 1, 0))
        mask = np.where(told[spot] == own, bits[spot], np.uint64(0)) if len(told) else np.zeros(len(own), np.uint64)
        mask = np.where(later[done: done + len(own)], np.uint64(0xFFFFFFFFFFFFFFFF), mask)
        done += len(own)
        change = np.zeros(len(data) + 1, np.int32)
        for shift in range(_SPREAD):
            hit = start[(mask >> np.uint64(shift) & np.uint64(1) == 1) & (start + shift <= end)] + shift
            change[hit] += 1
            change[hit + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = bounds[bounds < len(data)]
        opens[inner] = gone[inner]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            removed.append(int(np.count_nonzero(gone[a:b])))
            runs.append(int(np.count_nonzero(opens[a:b])))
            kept.append((data[a:b][~gone[a:b]] if removed[-1] else data[a:b]).tobytes())
    return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(np.diff(text_bytes(column)[1])),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The UTF-8 bytes of every text without passages that documents with smaller ids hold.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; a null text is empty.  Returns one
    row per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes.  What goes is judged on the texts as they are given.
    """
    spark = docs.sparkSession
    # The scan's splits follow the size of the input, so neither blocks nor buckets grow with it.
    blocks = buckets = max(partitions_of(spark), docs.rdd.getNumPartitions())
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    dealt = texts.mapInArrow(_dealt, "block long, rows binary").groupBy("block")
    gathered = _gathered(buckets)
    largest, packed = LARGEST_ANCHOR, "block long, keys binary, large binary"
    anchors = texts.select("text", "block").mapInArrow(_anchors(buckets), "bucket long, blocks binary, keys binary, stretches binary")
    shared = stored(anchors.groupBy("bucket").applyInArrow(lambda table: _shared(table, largest), packed), "shared-anchors")
    stretches = dealt.cogroup(shared.groupBy("block")).applyInArrow(
        lambda rows, anchors: _compressed(gathered(_rows(rows), anchors), "owner", "strings"),
        "bucket long, block long, owner binary, anchor binary, size binary, strings binary")
    answers = stored(stretches.groupBy("bucket").applyInArrow(_seen_earlier, "block long, content binary, seen binary"), "earlier-passages")
    none = F.lit(b"")
    answers = answers.withColumn("large", none).unionByName(
        shared.where("length(large) > 0").select("block", none.alias("content"), none.alias("seen"), "large"))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        lambda rows, answers: _cleaned(_rows(rows), answers), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_digests(docs: DataFrame) -> DataFrame:
    """``without_repeated_passages`` with a digest in place of the remaining bytes."""
    return without_repeated_passages(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
