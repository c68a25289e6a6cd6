"""Language-model scores of texts from a lattice of subwords.

A text is a sequence of words and one end.  Its score is its marginal probability: the sum over
all segmentations of its words into pieces, by a forward recursion in log space.  The pieces are
those of an existing vocabulary, and every word of the training texts as a piece of its own, so
the model grows with the corpus.  The vocabulary's own scores weigh its pieces.  They only order
them by frequency, so they count as a prior, and expectation maximisation adds how often each
piece is used to write the training words.

Tokens are handled block by block: each block of texts lists its distinct words once, the
corpus-wide counts and word scores come back to the block, and no table of all words has
to fit anywhere.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import slices, text_bytes, word_hashes, word_spans
from reelsift.llm.stored import partitions_of, stored, text_or_empty

VOCABULARY_FILE = "piece_bpe_32k.model"
LEARNING_ROUNDS = 1
#: The vocabulary's own scores count as much as so many uses of pieces in the training texts.
PRIOR_USES = 1000.0
BLOCK_BYTES = 12 << 20
#: Words are scored together up to so many characters, padding included; longer words take several steps.
BLOCK_CHARACTERS = 1 << 15
_BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
_PIECE_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE = "block long, doc_id long, held_out boolean, n_tokens long, places array<int>, place int, word string, n long"


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together until they fill a block, so that fewer blocks list the same word."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for texts, with the places of their words in the block's list, and rows for that list."""
    names = ["block", "doc_id", "held_out", "n_tokens", "places", "place", "word", "n"]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.string(), pa.int64()]
    for batch in _gathered(batches):
        held = batch.column("held_out")
        data, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets, BLOCK_BYTES):
            block = random.getrandbits(62)  # both kinds of rows come from the same attempt of a task
            part = data[offsets[first]: offsets[last]]
            hashes, learned, counts, spans = [], [], [], []
            for low, high in slices(offsets[first: last + 1]):
                ends_of = offsets[first + low: first + high + 1] - offsets[first]
                piece = part[ends_of[0]: ends_of[-1]]
                starts, ends, at = word_spans(piece, ends_of - ends_of[0])
                hashes.append(word_hashes(piece, starts, ends))
                counts.append(np.diff(at))
                spans.append(np.stack([starts, ends]) + ends_of[0])
                train = ~held.slice(first + low, high - low).to_numpy(zero_copy_only=False)
                learned.append(np.repeat(train, counts[-1]))
            spans, counts = np.concatenate(spans, axis=1), np.concatenate(counts)
            _, where, places = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            n = np.bincount(places, weights=np.concatenate(learned), minlength=len(where)).astype(np.int64)
            text = part.tobytes().lower()  # bytes: A-Z only
            words = [text[a:b].decode("utf-8", "replace") for a, b in spans[:, where].T.tolist()]
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            size = last - first
            rows = [pa.array(np.full(size, block)), batch.column("doc_id").slice(first, size), held.slice(first, size),
                    pa.array(counts + 1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(places.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([*rows, *[pa.nulls(size, k) for k in kinds[5:]]], names)
            size = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, block)), *[pa.nulls(size, k) for k in kinds[1:5]],
                 pa.array(np.arange(size, dtype=np.int32)), pa.array(words, pa.string()), pa.array(n)], names)


def _piece_hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * int(_PIECE_BASE) % (1 << 64)
    return value


class Lattice:
    """Subword weights over an existing vocabulary; a word ends with its own symbol.

    Words are handled many at a time, as columns of code points: the recursions go from
    position to position, and each step is a few numpy passes over all words at once.
    """

    START, END = "▁", "</w>"

    def __init__(self, weights: dict[str, float]) -> None:
        # The first piece of a word starts with the mark of a new word, and no other one does.
        total = [0.0, 0.0]
        for piece, w in weights.items():
            total[piece[0] == self.START] += w
        self.pieces = list(weights)
        self.score = {piece: math.log(w / total[piece[0] == self.START]) for piece, w in weights.items()}
        self.unseen = math.log(1e-3 / total[0])
        self.scores = np.array(list(self.score.values()))
        self.place = {piece: i for i, piece in enumerate(self.pieces)}
        written = [i for i, piece in enumerate(self.pieces) if piece != self.END and not _BYTE_PIECE.fullmatch(piece)]
        hashes = np.array([_piece_hash(self.pieces[i]) for i in written], dtype=np.uint64)
        order = np.argsort(hashes)
        self.longest = max((len(self.pieces[i]) for i in written), default=1)
        self.hashes, self.places = hashes[order], np.array(written, dtype=np.int64)[order]
        self.likely = np.zeros(1 << 18, dtype=bool)
        self.likely[self.hashes >> np.uint64(46)] = True

    def _columns(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of like length together: their places in the list, their lengths, and a column of code points each."""
        sizes = np.array([len(w) for w in words], dtype=np.int64) + 1
        order, first = np.argsort(-sizes, kind="stable"), 0
        while first < len(order):
            longest = int(sizes[order[first]])
            rows = order[first: first + max(1, BLOCK_CHARACTERS // longest)]
            text = np.array([self.START + words[i] for i in rows.tolist()], dtype=f"U{longest}")
            yield rows, sizes[rows], text.view(np.uint32).reshape(len(rows), longest).T.astype(np.uint64)
            first += len(rows)

    def _arcs(self, codes: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """By end, length and word: number and score of the piece there; a character without a piece is its bytes.

        The ends are those of one step: up to BLOCK_CHARACTERS behind ``first``.  Pieces may start before it.
        """
        begin = max(0, first - self.longest + 1)
        codes = codes[begin: first + BLOCK_CHARACTERS]
        count, width = codes.shape
        numbers = np.full((count + 1, min(self.longest, count), width), -1, dtype=np.int64)
        rolled = np.zeros_like(codes)
        for size in range(1, numbers.shape[1] + 1):
            rolled = (rolled[: count - size + 1] + codes[size - 1:] + np.uint64(1)) * _PIECE_BASE
            hashes = rolled.ravel()
            where = np.flatnonzero(self.likely[hashes >> np.uint64(46)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[where]), len(self.hashes) - 1)
            sure = self.hashes[at] == hashes[where]
            found = np.full(len(hashes), -1, dtype=np.int64)
            found[where[sure]] = self.places[at[sure]]
            numbers[size:, size - 1] = found.reshape(rolled.shape)
        lone = numbers[1:, 0]
        missing = lone < 0
        characters, which = np.unique(codes[missing], return_inverse=True)
        lone[missing] = len(self.pieces) + which
        spelled = [[f"<0x{b:02X}>" for b in chr(c).encode("utf-8", "replace")] for c in characters.tolist()]
        bytes_scores = [sum(self.score.get(b, self.unseen) for b in own) for own in spelled]
        numbers = numbers[first - begin:]
        return numbers, np.concatenate([self.scores, bytes_scores, [-np.inf]])[numbers], spelled

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log probability of each word's first characters, by their number, over all segmentations; and the last step's arcs."""
        total = np.zeros((len(codes) + 1, codes.shape[1]))
        for first in range(0, len(codes), BLOCK_CHARACTERS):
            arcs = self._arcs(codes, first)
            for end, scores in enumerate(arcs[1][1:], first + 1):
                reach = min(end, len(scores))
                paths = total[end - reach: end][::-1] + scores[:reach]
                top = paths.max(axis=0)
                total[end] = top + np.log(np.exp(paths - top).sum(axis=0))
        return total, arcs

    def log_probabilities(self, words: Sequence[str]) -> np.ndarray:
        """Natural logarithm of the chance that the model writes each word, over all segmentations."""
        found = np.zeros(len(words))
        for rows, sizes, codes in self._columns(words):
            found[rows] = self._forward(codes)[0][sizes, np.arange(len(rows))] + self.score[self.END]
        return found

    def expected_uses(self, words: Sequence[str]) -> np.ndarray:
        """How often each piece is expected to be used in writing each of the words once."""
        uses = np.zeros(len(self.pieces))
        uses[self.place[self.END]] = len(words)
        for rows, sizes, codes in self._columns(words):
            before, arcs = self._forward(codes)
            share = np.zeros_like(before)  # chance that a segmentation has a border here
            share[sizes, np.arange(len(rows))] = 1.0
            for first in reversed(range(0, len(codes), BLOCK_CHARACTERS)):
                numbers, scores, spelled = arcs or self._arcs(codes, first)
                arcs = None
                chances = np.zeros_like(scores)
                for step in range(len(scores) - 1, 0, -1):
                    end = first + step
                    reach = min(end, scores.shape[1])
                    chances[step, :reach] = share[end] * np.exp(before[end - reach: end][::-1] + scores[step, :reach] - before[end])
                    share[end - reach: end] += chances[step, :reach][::-1]
                used = chances > 0
                counts = np.bincount(numbers[used], weights=chances[used], minlength=len(uses) + len(spelled))
                uses += counts[: len(uses)]
                for own, n in zip(spelled, counts[len(uses):].tolist(), strict=True):
                    for code in own:
                        if code in self.place:
                            uses[self.place[code]] += n
        return uses


def vocabulary_weights(path: str) -> dict[str, float]:
    """First weights of the pieces: the file's scores are minus a frequency rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i): 1.0 / (2.0 - model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i))}
    return pieces | {Lattice.END: 1.0}


def _expected(lattice: Lattice) -> Callable:
    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(len(lattice.pieces))
        for batch in batches:
            uses += lattice.expected_uses(batch["word"].tolist())
        if uses.any():
            yield pd.DataFrame({"piece": lattice.pieces, "n": uses})
    return expected


def _word_scores(lattice: Lattice) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"word": batch["word"], "c": batch["c"],
                                    "written": lattice.log_probabilities(batch["word"].tolist())})
    return score


def _sum_texts(n_tokens: float, n_words: float, ends: float, spare: float) -> Callable:
    """Add up the scores of each text of a block from those of its distinct words.

    A word of the training texts is a piece that gives ``spare`` of its uses to the vocabulary's pieces.
    """
    total = max(n_tokens, 1.0)
    end = ends / total if 0 < ends < total else 0.5
    free = spare * (n_words - (ends > 0)) / total if ends < n_tokens else 1 - end

    def add(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = words.column("place").to_numpy()
        c, written = np.zeros(len(place)), np.zeros(len(place))
        c[place], written[place] = words.column("c").to_numpy(), words.column("written").to_numpy()
        base = np.log10((c + 1) / (n_tokens + n_words + 1))
        with np.errstate(divide="ignore"):
            score = np.logaddexp(np.log(np.maximum(c - spare, 0.0) / total), math.log(free) + written)
        lists = texts.column("places").combine_chunks()
        flat, n = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        text = np.repeat(np.arange(len(n)), n)
        sums = [np.bincount(text, weights=w[flat], minlength=len(n)) for w in (c > 0, base, score)]
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": texts.column("n_tokens"),
            "n_known": (sums[0] + (ends > 0)).astype(np.int64), "train_tokens": np.full(len(n), int(n_tokens)),
            "base_score": sums[1] + np.log10((ends + 1) / (n_tokens + n_words + 1)),
            "score": (sums[2] + math.log(end)) / math.log(10)})
    return add


def learned_lattice(words: DataFrame, weights: dict[str, float]) -> Lattice:
    """Weights of the vocabulary's pieces from the distinct ``words`` of the training texts, with ``weights`` as prior."""
    total, lattice = sum(weights.values()), Lattice(weights)
    for _ in range(LEARNING_ROUNDS):
        found = words.mapInPandas(_expected(lattice), "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        used = dict(map(tuple, found))
        lattice = Lattice({piece: used.get(piece, 0.0) + PRIOR_USES * w / total for piece, w in weights.items()})
    return lattice


def score_texts(docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every text under a model learned from those that are not held out.

    ``docs`` has ``doc_id`` (long) and ``text``.  ``tokenizer_dir`` holds the vocabulary file;
    the environment variable TOKENIZER_DIR is its default.  Returns one row per row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (add-one word model) and ``score``.  Null,
    empty and blank texts have the end only, and repeated rows and ids are scored each.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    chosen = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    table = stored(chosen.mapInArrow(_blocks, _TABLE), "word-blocks")
    texts, listed = table.where("n_tokens is not null"), table.where("n_tokens is null")
    # Scoring a word takes long for its few bytes, so the words are spread by number, not by size.
    words = stored(listed.groupBy("word").agg(F.sum("n").alias("c")).repartition(2 * partitions_of(docs.sparkSession), "word"), "word-counts")
    seen = words.agg(F.coalesce(F.sum("c"), F.lit(0)), *[F.count_if(F.expr(x)) for x in ("c > 0", "c = 1", "c = 2")]).first()
    ends = texts.where("not held_out").count()

    spread = 2 * partitions_of(docs.sparkSession)
    lattice = learned_lattice(words.where("c > 0").repartition(spread), vocabulary_weights(path))
    scored = words.repartition(spread, "word").mapInPandas(_word_scores(lattice), "word string, c long, written double")
    # Written out, so that the shuffle files of this join are gone before the texts are shuffled.
    returned = stored(listed.select("block", "place", "word").join(scored, "word").select(
        F.col("block").alias("of_block"), "place", "c", "written"), "returned-words")
    spare = (seen[2] + 1) / (seen[2] + 2 * seen[3] + 2)
    add = _sum_texts(float(seen[0] + ends), float(seen[1] + (ends > 0)), float(ends), spare)
    return texts.select("block", "doc_id", "held_out", "n_tokens", "places").groupBy("block").cogroup(
        returned.groupBy("of_block")).applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
