"""Corpus operators on small made-up rows, compared with plain-Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelsift.llm import jaccard_join, lattice_model, repeated_passages, site_classifier, url_templates
from reelsift.llm.byte_pairs import TOKENIZER_FILE, token_digests
from reelsift.llm.byte_words import shingles
from reelsift.llm.domain_mixing import document_rates, mixed
from reelsift.llm.embedding_duplicates import similar_vectors
from reelsift.llm.jaccard_join import one_of_each, similar_texts
from reelsift.llm.lattice_model import Lattice, score_texts
from reelsift.llm.personal_data import find_spans, luhn, mod_97, personal_data_report, without_personal_data
from reelsift.llm.quality_rules import judge_quality, keep_good_texts
from reelsift.llm.repeated_passages import passage_digests, suffix_order
from reelsift.llm.site_classifier import classify_quality
from reelsift.llm.units import by_unit
from reelsift.llm.url_templates import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages, and odd rows; ``spans`` is a clashing column."""
    rng = random.Random(7)
    words = ["the", "of", "Lorem", "ipsum", "é日", "dolor", "sit", "x", "amet,", "foo", "bar", "baz", "qux"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(8, 60))) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "one", "One two", "a" * 49, "a" * 50, "a" * 3000, "<|endoftext|> x  \n\n 'll ½ 😀"]
    for _ in range(90):
        text = "\n".join(rng.choices(passages, k=rng.randrange(1, 6)))
        texts += [text, text.replace("foo", "fox", 1)] if rng.random() < 0.3 else [text]
    return [(i * 3 - 20, t, rng.choice(["en", "fr", None]), rng.choice(["a", None]), len(t or ""), "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df, key="doc_id"):
    found = df.collect()
    result = {r[key]: r for r in found}
    assert len(result) == len(found)
    return result


def roots(nodes, links):
    up = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(up[a], up[b])
            changed |= up[a] != low or up[b] != low
            up[a] = up[b] = low
    return up


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_are_grouped_exactly(docs, rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = by_id(similar_texts(docs, width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), want[i]) for i, s in sets.items()}
    if width == 5:
        kept = one_of_each(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_members_of_one_group_are_compared_in_bounded_units(spark, monkeypatch):
    """Made-up texts from one template: all words are frequent, so many texts share their size and prefix."""
    slots, sizes = 10, []
    fixed = " ".join(f"w{i}" for i in range(100))
    texts = [(i, fixed + "".join(f" s{k}{i >> k & 1}" for k in range(slots))) for i in range(1 << slots)]

    def recorded(df, *order):
        sizes.append(df.groupBy("unit").count().agg(F.max("count")).first()[0])
        return by_unit(df, *order)

    monkeypatch.setattr(jaccard_join, "BLOCK", 32)
    monkeypatch.setattr(jaccard_join, "by_unit", recorded)
    got = by_id(similar_texts(spark.createDataFrame(texts, "doc_id long, text string"), width=1, percent=90))
    assert {r.component_id for r in got.values()} == {0} and len(got) == len(texts)
    assert len(sizes) == 2 and max(sizes) <= 4 * 32


def test_members_that_meet_often_are_compared_once():
    """Made-up sets: one pair remains of three meetings, and in one of them beside another pair."""
    sketch = {i: jaccard_join.parity_sketch(np.arange(300, dtype=np.uint64) + np.uint64(1000 * (i // 2))) for i in range(4)}
    meetings = [(5, 0), (5, 1), (6, 0), (6, 1), (6, 2), (7, 0), (7, 1), (7, 2), (7, 3)]
    batch = pa.RecordBatch.from_pylist([{"unit": u, "doc_id": i, "n_shingles": 300, "sketch": sketch[i]} for u, i in meetings])
    rows = [(r["unit"], r["doc_id"]) for b in jaccard_join._near_some(90)(iter([batch])) for r in b.to_pylist()]
    assert [i for _, i in rows] == [0, 1, 0, 1, 0, 1, 2, 3] and len(set(rows)) == 6


def test_a_text_is_linked_to_any_member_of_a_group(spark):
    """Made-up texts: the first two share size and prefix but little else, and the third is close to the second only."""
    words = sorted((f"w{i}" for i in range(200)), key=lambda w: next(shingles(pa.array([w]), 1))[0])
    texts = [words[:80] + words[100:120], words[:80] + words[120:140], words[1:80] + words[120:140] + words[150:151]]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    assert {i: r.component_id for i, r in by_id(similar_texts(docs, width=1, percent=90)).items()} == {0: 0, 1: 1, 2: 1}


@pytest.mark.parametrize("largest", [repeated_passages.LARGEST_ANCHOR, 2])
def test_repeated_passages_match_a_scan_of_all_strings(docs, rows, monkeypatch, largest):
    monkeypatch.setattr(repeated_passages, "LARGEST_ANCHOR", largest)
    seen, got = set(), by_id(passage_digests(docs))
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[p: p + 50] for p in range(len(data) - 49)]
        for p, window in enumerate(windows):
            if window in seen:
                gone[p: p + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(got[i]) == (i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_the_edges_of_a_common_passage_are_spread_over_buckets():
    """Made-up texts of random letters around one passage: without division, its two edges fill one bucket each."""
    rng, buckets = random.Random(4), 16
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = letters(60)
    texts = pa.table({"doc_id": range(600), "text": [letters(60) + passage + letters(60) for _ in range(600)], "block": [0] * 600})
    anchors = pa.Table.from_batches(repeated_passages._anchors(buckets)(texts.to_batches()))

    def largest_part(largest):
        sizes = [len(x) for x in repeated_passages._gathered(buckets)(
            texts, repeated_passages._shared(anchors, largest)).column("strings").to_pylist()]
        return max(sizes) / sum(sizes)

    assert largest_part(10**9) > 0.3 and largest_part(100) < 0.1


def test_passages_travel_compressed():
    """Made-up texts of random words: what goes to the blocks and from there to the buckets is far smaller than the text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    texts = pa.table({"doc_id": range(400), "text": [" ".join(rng.choices(passages, k=4)) for _ in range(400)], "block": [i % 4 for i in range(400)]})
    dealt = list(repeated_passages._dealt(texts.to_batches()))
    assert sum(b.nbytes for b in dealt) < 0.5 * texts.nbytes
    block = repeated_passages._rows(pa.Table.from_batches(dealt).slice(1, 1))
    assert block.to_pylist() == [r for r in texts.to_pylist() if r["block"] == 1]
    shared = repeated_passages._shared(pa.Table.from_batches(repeated_passages._anchors(8)(texts.to_batches())), 10**9)
    stretches = repeated_passages._gathered(8)(block, shared)
    assert repeated_passages._compressed(stretches, "owner", "strings").nbytes < 0.5 * stretches.nbytes


@pytest.mark.parametrize("letters", [1, 2, 40])
def test_suffix_order(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    order, data = suffix_order(text).tolist(), text.tobytes()
    assert sorted(order) == list(range(700))
    starts = [data[i: i + 50] for i in order]
    assert starts == sorted(starts)


def test_tokens_match_the_tokenizers_library_and_decode(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = by_id(token_digests(docs))
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(got[i]) == (i, len(ids), digest(",".join(map(str, ids))), digest(text or ""))


def test_quality_counts_and_base_rule(docs, rows):
    got = by_id(judge_quality(docs))
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + d for k in range(len(words) - 2) if times[tuple(words[k: k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want = (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)
        assert tuple(got[i])[:7] == want
        assert not (failed and got[i].kept)
    assert keep_good_texts(docs).count() == sum(r.kept for r in got.values())


def test_limits_follow_the_group(spark):
    """Made-up sources, one of which always uses many symbols: there they are normal."""
    rng = random.Random(3)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    texts = [(i, plain(), "en", "prose") for i in range(300)] + [(1000 + i, plain().replace(" ", " | "), "en", "tables") for i in range(300)]
    texts.append((5000, plain().replace(" ", " | "), "en", "prose"))
    got = by_id(judge_quality(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in got.items() if not r.kept] == [5000]


def test_personal_data(spark):
    """The addresses, numbers and keys are made up for the test."""
    text = ("é a.b@c.example.org, 1.2.3.4.5.6.7.8 999.1.1.1 y 4111 1111-1111 1111 x +1 (017) 555-7713 "
            f"GB82 WEST 1234 5698 7654 32 token = \"{'0123456789abcdef' * 2}\" {'fedcba9876543210' * 2} 4111111111111112")
    docs = spark.createDataFrame([(1, text, None, None, len(text), "x"), (2, None, None, None, None, None), (3, "", None, None, 0, None)], DOCS)
    got = by_id(personal_data_report(docs))
    assert tuple(got[1])[:5] == (1, 1, 2, 1, 1)
    kinds = Counter(s.split(":")[0] for s in got[1].spans.split(","))
    assert kinds == {"email": 1, "ip": 2, "card": 1, "phone": 1, "iban": 1, "secret": 1}
    assert tuple(got[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "") and got[3].spans == ""
    clean = by_id(without_personal_data(docs.drop("spans")))
    assert clean[1].text.startswith("é <EMAIL>, <IP>.<IP> 999") and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and clean[3].text == ""
    assert luhn("4111 1111 1111 1111") and not luhn("4111 1111 1111 1112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = [(c + rng.normal(size=24) * s).tolist() for c in centres for s in (0.05, 0.2, 0.4)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0]]
    got = by_id(similar_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")), "vec_id")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and len(v) == 24 and np.any(v) and np.isfinite(v).all()}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.9]
    degree, want = Counter(x for pair in links for x in pair), roots(range(len(vectors)), links)
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (degree[i], want[i], want[i] == i) for i in range(len(vectors))}


def test_similar_vectors_of_small_integers(spark):
    """Made-up vectors of zeros and ones, whose rotations often have tied axes."""
    rng = np.random.default_rng(6)
    first = rng.integers(0, 2, (600, 64))
    second = first ^ (rng.random((600, 64)) < 0.03)
    vectors = np.concatenate([first, second]).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (units @ units.T >= 0.9).sum(axis=1) - 1
    docs = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = by_id(similar_vectors(docs), "vec_id")
    assert [got[i].n_links for i in range(len(vectors))] == want.tolist()


def test_lattice_scores(docs, rows):
    pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    got = by_id(score_texts(docs, F.col("doc_id") % 7 == 2))
    words = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t, *_ in rows}
    train = Counter(w for i, own in words.items() if not got[i].held_out for w in own)
    total = sum(train.values())
    for i, own in words.items():
        base = sum(np.log10((train[w] + 1) / (total + len(train) + 1)) for w in own)
        assert tuple(got[i])[2:5] == (len(own), sum(w in train for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


PIECES = {"▁": 2.0, "▁a": 3.0, "▁ab": 1.0, "a": 4.0, "b": 2.0, "ab": 1.5, "bab": 0.5, "<0xC3>": 0.2, Lattice.END: 3.0}


def _cuts(lattice, text):
    """Every way to cut a text into pieces, with its log probability; letters without a piece are written as bytes."""
    if not text:
        yield 0.0, Counter()
    for size in range(1, len(text) + 1):
        piece = text[:size]
        if piece in lattice.score:
            step, used = lattice.score[piece], Counter([piece])
        elif size == 1:
            codes = [f"<0x{b:02X}>" for b in piece.encode()]
            step, used = sum(lattice.score.get(c, lattice.unseen) for c in codes), Counter(c for c in codes if c in lattice.score)
        else:
            continue
        for rest, others in _cuts(lattice, text[size:]):
            yield step + rest, used + others


def _written(lattice, word):
    """The word's probability over all cuts, and how often each piece is expected in it."""
    found = [(np.exp(score), used) for score, used in _cuts(lattice, "▁" + word)]
    total, uses = sum(p for p, _ in found), Counter({Lattice.END: 1})
    for p, used in found:
        for piece, n in used.items():
            uses[piece] += n * p / total
    return total * np.exp(lattice.score[Lattice.END]), uses


def test_lattice_sums_over_all_segmentations():
    lattice, words, uses = Lattice(PIECES), ["a", "b", "abab", "babab", "aéb", "ab" * 5, "a\0", "é"], Counter()
    for word, got in zip(words, lattice.log_probabilities(words), strict=True):
        probability, used = _written(lattice, word)
        assert got == pytest.approx(np.log(probability))
        uses.update(used)
    assert lattice.expected_uses(words) == pytest.approx([uses[piece] for piece in PIECES])
    assert len(lattice.log_probabilities([])) == 0 and not lattice.expected_uses([]).any()


def test_text_scores_are_sums_over_all_segmentations(spark, monkeypatch):
    """Short texts, scored by listing every way to write them with the vocabulary's pieces and whole training words."""
    monkeypatch.setattr(lattice_model, "vocabulary_weights", lambda path: PIECES)
    monkeypatch.setattr(lattice_model, "PRIOR_USES", 5.0)
    texts = {0: "ab ab A bab", 1: "é b ab", 2: "abab ab", 3: "", 4: None, 5: "ba\nb a a", 9: "bab bab ba é"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(score_texts(docs, F.col("doc_id") % 7 == 2, "unused"))
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    learned = Counter(w for i, own in words.items() if i % 7 != 2 for w in own)
    ends, total = 5, 5 + sum(learned.values())
    once, twice = (sum(n == k for n in learned.values()) for k in (1, 2))
    spare, uses = (once + 1) / (once + 2 * twice + 2), Counter()
    for word in learned:
        uses.update(_written(Lattice(PIECES), word)[1])
    lattice = Lattice({piece: uses[piece] + 5 * w / sum(PIECES.values()) for piece, w in PIECES.items()})
    for i, own in words.items():
        chances = [max(learned[w] - spare, 0) / total + spare * len(learned) / total * _written(lattice, w)[0] for w in own]
        assert got[i].score == pytest.approx(np.log10([*chances, ends / total]).sum())


@pytest.mark.parametrize("step", [lattice_model.BLOCK_CHARACTERS, 50, 7])
def test_long_words_and_pieces_are_scored_whole(monkeypatch, step):
    """Long words may take several steps; the sums go on across them, and so do pieces."""
    monkeypatch.setattr(lattice_model, "BLOCK_CHARACTERS", step)
    weights = {"▁": 2.0, "▁a": 3.0, "a": 4.0, "b": 2.0, "ab": 1.5, "bab": 0.5, "ab" * 8: 6.0, Lattice.END: 3.0}
    lattice, words = Lattice(weights), ["ab" * 250, "ab" * 8, "a" * 301, "b"]
    for word, got in zip(words, lattice.log_probabilities(words), strict=True):
        text, total = "▁" + word, [0.0]
        for end in range(1, len(text) + 1):
            total.append(np.logaddexp.reduce([total[end - len(p)] + s for p, s in lattice.score.items() if text[:end].endswith(p)]))
        assert got == pytest.approx(total[-1] + lattice.score[Lattice.END])
    uses = dict(zip(weights, lattice.expected_uses(words), strict=True))
    assert uses.pop(Lattice.END) == len(words) and uses["ab" * 8] > 1
    assert sum(n * len(piece) for piece, n in uses.items()) == pytest.approx(sum(len(w) + 1 for w in words))


def test_domain_rates_reach_their_targets(spark):
    """Made-up languages of one word list each; the smaller one is to reach half of all tokens."""
    rng = random.Random(1)
    text = lambda words: " ".join(rng.choices(words, k=40))
    rows = [(i, text(["un", "le", "et"]) if i % 4 == 0 else text(["the", "of", "and"]), "fr" if i % 4 == 0 else "en") for i in range(400)]
    rows += [(1000, None, None), (1001, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sums = {r.domain: r.n for r in document_rates(docs, shares={"en": 1, "fr": 1}).groupBy("domain").agg(F.sum(F.expr("n_words * rate")).alias("n")).collect()}
    assert sums["fr"] == pytest.approx(sums["en"], rel=0.02)
    copies = mixed(docs, least=1.0)
    assert copies.columns == docs.columns and copies.select("doc_id").distinct().count() == len(rows)
    assert document_rates(docs.where("lang is null")).first().rate == 1.0


def test_url_rules_and_templates(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    urls = ["http://a.net/x", "http://www.example.net/en/1?q", "http://foonet/", "x://EXAMPLE.com/de/a#b", None, "none", "http://net"]
    urls += [f"http://h.example.com/{p}/{i}" for i in range(60) for p in ("de", "en")]
    got = by_id(judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules), "page_id")
    assert [got[i].rule for i in range(7)] == ["net/", "example.net/en/", None, "example.com/de/", None, None, None]
    assert [got[i].host for i in range(7)] == ["a.net", "www.example.net", "foonet", "example.com", "", "", "net"]
    assert {r.template: r.verdict for r in got.values() if r.host == "h.example.com"} == {"/de/*": "block", "/en/*": "allow"}


def test_templates_tell_deep_paths_apart(spark):
    """Made-up pages, two thirds of them labelled."""
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.format_string("http://h.org/a/b/c/%s/%d", F.when(F.col("id") % 2 == 0, "ads").otherwise("news"), "id").alias("url"))
    labels = pages.where("page_id % 3 > 0").select("page_id", (F.col("page_id") % 2 == 0).alias("blocked"))
    found = judge_urls(pages, {}, labels.union(labels.limit(5))).groupBy("template", "verdict").count().collect()
    assert sorted(map(tuple, found)) == [("/a/b/c/ads/*", "block", 200), ("/a/b/c/news/*", "allow", 200)]


def _plain_templates(paths, depth=0, template=""):
    """Template and counts by path, for one host: ``paths`` has pieces, number of URLs, of labelled and of blocked ones."""
    total = lambda group: tuple(sum(p[i] for p in group) for i in (1, 2, 3))
    urls, labelled, blocked = total(paths)
    undecided = labelled and (labelled < urls or 0 < blocked < labelled)
    if len(paths) < url_templates.LEAST_PATHS or not (depth < url_templates.SHOWN_DEPTH or undecided):
        return {p[0]: (template + "/**" * (len(p[0]) > depth) or "/", total(paths)) for p in paths}
    children = {}
    for p in paths:
        children.setdefault(p[0][depth] if len(p[0]) > depth else "", []).append(p)
    found = {p[0]: (template or "/", total(children[""])) for p in children.get("", ())}
    kept = [s for s, c in children.items() if s and total(c)[0] >= max(url_templates.LEAST_URLS, url_templates.LEAST_SHARE * urls)]

    def profile(segment):
        n, below = total(children[segment])[0], Counter()
        for p in children[segment]:
            below[p[0][depth + 1] if len(p[0]) > depth + 1 else ""] += p[1] / n
        frequent = {k: v for k, v in below.items() if v >= url_templates.LEAST_SHARE - 1e-12}
        return frequent | {"*": 1 - sum(frequent.values())}

    groups = []
    for segment in sorted(kept, key=lambda s: (-total(children[s])[0], s)):
        (_, of, bad), own = total(children[segment]), profile(segment)
        for group in groups:
            (_, of2, bad2), other = total(children[group[0]]), profile(group[0])
            near = (of > 0) == (of2 > 0) and abs((bad + 1) / (of + 2) - (bad2 + 1) / (of2 + 2)) <= url_templates.ALIKE
            if near and sum(min(v, other.get(k, 0)) for k, v in own.items()) >= 1 - url_templates.ALIKE:
                group.append(segment)
                break
        else:
            groups.append([segment])
    named = [(sorted(g)[0] if len(g) == 1 else f"({'|'.join(sorted(g))})", g) for g in groups]
    for name, group in [*named, ("*", [s for s in children if s and s not in kept])]:
        if rest := [p for s in group for p in children[s]]:
            found |= _plain_templates(rest, depth + 1, f"{template}/{name}")
    return found


def test_templates_match_a_plain_tree(spark):
    rng = random.Random(11)
    paths = {}
    for i in range(1500):
        pieces = [rng.choice(["en", "de", "fr", "shop"])] + [rng.choice(["x", "y", "ads", str(i)]) for _ in range(rng.randrange(0, 5))]
        labelled = rng.randrange(0, 3)
        blocked = labelled if "ads" in pieces or rng.random() < 0.1 else 0
        paths[tuple(pieces[: rng.randrange(0, 6)])] = (labelled + rng.randrange(1, 3), labelled, blocked)
    rows = [("h", "/".join(p), *counts) for p, counts in paths.items()]
    got = url_templates.path_templates(spark.createDataFrame(rows, "host string, route string, urls long, labelled long, blocked long")).collect()
    want = _plain_templates([(p, *counts) for p, counts in paths.items()])
    assert len(got) == len(want) and len({template for template, _ in want.values()}) > 20
    for r in got:
        assert (r.template, (r.node.urls, r.node.labelled, r.node.blocked)) == want[tuple(filter(None, r.route.split("/")))]


def test_many_findings_in_one_text_take_seconds():
    """Made-up phone numbers."""
    text = "call 555-123-4567 or +1 555 123 4567, " * 50_000
    begun = time.monotonic()
    sure, more = find_spans(text)
    assert len(sure) == len(more) == 50_000 and time.monotonic() - begun < 20


def test_quality_classifier_on_held_out_texts(spark):
    """Made-up texts; the rejected ones hold a few telling words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=50) + (rng.choices(["zzbad", "zzworse"], k=2) if i % 5 == 0 else [])), "en", "s") for i in range(1000)]
    docs = spark.createDataFrame([*rows, (2000, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 500").select("doc_id", (F.col("doc_id") % 5 == 0).alias("rejected"))
    got = by_id(classify_quality(docs, labels))
    wrong = sum(got[i].kept == (i % 5 == 0) for i in range(500, 1000))
    assert wrong <= 5 and got[2000].kept
    assert classify_quality(docs.where("false"), labels).count() == 0


@pytest.mark.parametrize("weight", [5, 60])
def test_weight_of_a_parent_is_found_from_the_spread_of_its_sites(spark, weight):
    rng = np.random.default_rng(3)
    n = rng.integers(5, 200, 4000)
    bad = rng.binomial(n, rng.beta(0.2 * weight, 0.8 * weight, len(n)))
    sites = spark.createDataFrame(list(zip(n.tolist(), bad.tolist())), "n long, bad long")
    assert sites.agg(site_classifier._shrinkage("n", "bad", F.lit(0.2))).first()[0] == pytest.approx(weight, rel=0.15)
    alike = spark.createDataFrame([(100, 20), (50, 10)], "n long, bad long")
    assert alike.agg(site_classifier._shrinkage("n", "bad", F.lit(0.2))).first()[0] == site_classifier.MOST_SHRINKAGE


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).count() == 0


def test_empty_table(spark, docs):
    empty = docs.where("false")
    for operator in (similar_texts, passage_digests, judge_quality, personal_data_report, document_rates, mixed):
        assert operator(empty).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        assert score_texts(empty, F.lit(False)).count() == token_digests(empty).count() == 0
