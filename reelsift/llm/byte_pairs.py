"""Byte-pair encoding and decoding of whole texts with a public byte-level vocabulary.

A text is cut into pieces by the vocabulary's split pattern.  Within a piece, the
pairs of neighbouring symbols wait in a priority queue ordered by merge rank and
place; symbols form a doubly linked list, and entries whose pair has changed since
are skipped.  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import strings

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker's memory of encoded pieces is renewed at this size, from the one before it where a piece recurs.
REMEMBERED = 1 << 18
LONG_PIECE = 64
_GONE = 0xFFFFFFFF  # an id that no vocabulary has


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """Merge rules and strings of a byte-level vocabulary, from the JSON text of its file."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        of_byte = _byte_characters()
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.strings = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.strings[i] = bytes(of_byte[c] for c in token) if all(c in of_byte for c in token) else token.encode()
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.byte_id = [0] * 256
        for c, b in of_byte.items():
            self.byte_id[b] = vocabulary[c]
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"], 1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left] << 32 | vocabulary[right]] = rank << 32 | vocabulary[left + right]
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.remembered = REMEMBERED
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ids = [self.byte_id[b] for b in piece]
        merges = self.merges.get
        last = len(ids)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        # An entry is one number: merge rank, id of the merged symbol, place of the left one.
        queue = [found << 32 | i for i in range(last - 1) if (found := merges(ids[i] << 32 | ids[i + 1]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if j >= last or merges(ids[i] << 32 | ids[j]) != entry >> 32:
                continue  # stale: one of the two has been merged since
            merged = ids[i] = entry >> 32 & 0xFFFFFFFF
            ids[j] = _GONE
            k = after[i] = after[j]
            if k < last:
                before[k] = i
                if found := merges(merged << 32 | ids[k]):
                    heappush(queue, found << 32 | i)
            h = before[i]
            if h >= 0 and (found := merges(ids[h] << 32 | merged)):
                heappush(queue, found << 32 | h)
        return [x for x in ids if x != _GONE]

    def _remember(self, pieces: list[str]) -> None:
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        older = self.older
        for piece in set(pieces).difference(self.known):
            self.known[piece] = older[piece] if piece in older else array("i", self.merge(piece.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers; strings of special tokens become those tokens."""
        parts, at = [], 0
        for m in self.cut.finditer(text):
            parts += [self._ordinary(text[at: m.start()]), np.int32(self.special[m[0]]).tobytes()]
            at = m.end()
        return b"".join([*parts, self._ordinary(text[at:] if at else text)])

    def _ordinary(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            self._remember([p for p in pieces if len(p) <= LONG_PIECE])
        known = self.known
        return b"".join([known[p] if p in known else array("i", self.merge(p.encode())).tobytes() for p in pieces])


class StringTable:
    """Concatenates the strings of many ids at once."""

    def __init__(self, strings: list[bytes]) -> None:
        self.size = np.array([len(s) for s in strings], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)[:-1]])
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        ends = np.cumsum(size)
        if not len(ids) or not ends[-1]:
            return b""
        shift = np.repeat(self.start[ids] - (ends - size), size)
        return self.data[shift + np.arange(ends[-1])].tobytes()


_loaded: dict[int, tuple[BytePairs, StringTable]] = {}


def _tables(content: str) -> tuple[BytePairs, StringTable]:
    """Tables of a vocabulary, made once for each Python worker."""
    key = hash(content)
    if key not in _loaded:
        pairs = BytePairs(content)
        _loaded[key] = pairs, StringTable(pairs.strings)
    return _loaded[key]


def _encode(content, remembered: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, _ = _tables(content.value)
    pairs.remembered = remembered
    for batch in batches:
        ids = [pairs.encode(text) for text in strings(batch.column("text"))]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        columns = {name: batch.column(name) for name in batch.schema.names} | {"token_ids": lists}
        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def _decode(content, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _, table = _tables(content.value)
    for batch in batches:
        lists = batch.column("token_ids")
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        texts = [table.join(flat[a:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        columns = {name: batch.column(name) for name in batch.schema.names} | {"decoded": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def _vocabulary(df: DataFrame, tokenizer_dir: str | None):
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _with_column(df: DataFrame, function, column: str, kind: str) -> DataFrame:
    df = df.drop(column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(function, f"{schema}, {column} {kind}")


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of its whole ``text``; a null text has none.

    ``tokenizer_dir`` holds the vocabulary file; the environment variable TOKENIZER_DIR is
    its default.  A column ``token_ids`` that is already there is replaced.  Workers remember
    about ``remembered`` encoded pieces: fewer take less memory and more time.
    """
    return _with_column(docs, partial(_encode, _vocabulary(docs, tokenizer_dir), remembered), "token_ids", "array<int>")


def decode_texts(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the text that its ``token_ids`` stand for."""
    return _with_column(tokens, partial(_decode, _vocabulary(tokens, tokenizer_dir)), "decoded", "string")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per text, its number of tokens and digests of its ids and of the text decoded from them."""
    tokens = decode_texts(encode_texts(docs.select("doc_id", "text"), tokenizer_dir).drop("text"), tokenizer_dir)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
