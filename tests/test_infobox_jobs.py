"""Infobox jobs checked against the brute-force model over whole test tables."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from reelsift.queries import infobox as q
from tests import brute


def _rows(data_dir):
    t = pq.read_table(f"{data_dir}/infobox_raw.parquet").to_pylist()
    return [(r["ordinal"], r["source_file"], r["record"]) for r in t]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _compare(got, want):
    got = sorted(got, key=repr)
    want = sorted(want, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_box_office_values(spark, data_dir):
    got = [tuple(r) for r in q.box_office_values(spark, data_dir).collect()]
    _compare(got, brute.field_rows(_rows(data_dir), "Box office", lambda t: brute.money(t, False)))


def test_budget_values(spark, data_dir):
    got = [tuple(r) for r in q.budget_values(spark, data_dir).collect()]
    _compare(got, brute.field_rows(_rows(data_dir), "Budget", lambda t: brute.money(t, True)))


def test_money_parse_audit(spark, data_dir):
    got = {r.field: (r.texts, r.parsed, r.unparsed, r.zero) for r in q.money_parse_audit(spark, data_dir).collect()}
    want = {}
    for field, key, strip in (("box_office", "Box office", False), ("budget", "Budget", True)):
        rows = brute.field_rows(_rows(data_dir), key, lambda t, s=strip: brute.money(t, s))
        values = [v for _, _, v in rows]
        parsed = sum(v is not None for v in values)
        want[field] = (len(values), parsed, len(values) - parsed, sum(v == 0 for v in values if v is not None))
    assert got == want


def test_release_date_values(spark, data_dir):
    got = [tuple(r) for r in q.release_date_values(spark, data_dir).collect()]
    _compare(got, brute.field_rows(_rows(data_dir), "Release date", brute.release_date))


def test_running_time_values(spark, data_dir):
    got = [tuple(r) for r in q.running_time_values(spark, data_dir).collect()]
    _compare(got, brute.field_rows(_rows(data_dir), "Running time", brute.running_time))


def test_dedupe_first(spark, data_dir):
    got = {r.imdb_id: r.ordinal for r in q.infobox_dedupe_first(spark, data_dir).collect()}
    want = {k: v[0] for k, v in brute.deduped(_rows(data_dir)).items()}
    assert got == want


def test_film_filter_and_ids(spark, data_dir):
    rows = _rows(data_dir)
    films = {r.ordinal for r in q.infobox_film_filter(spark, data_dir).collect()}
    assert films == {o for o, _s, t in rows if (d := brute.parse(t)) is not None and brute.is_film(d)}
    ids = {r.ordinal: r.imdb_id for r in q.infobox_imdb_ids(spark, data_dir).collect()}
    assert ids == {o: brute.imdb_id(d) for o, _s, t in rows if (d := brute.parse(t)) is not None}


def test_canonical_keys(spark, data_dir):
    got = {r.ordinal: r for r in q.infobox_canonical_keys(spark, data_dir).collect()}
    names = {"Writer(s)": "writers", "Release date": "release_date_text", "Composer(s)": "composers",
             "Producer(s)": "producers", "Production company(s)": "production_companies", "Country": "country",
             "Director": "director", "Distributor": "distributor", "Editor(s)": "editors",
             "Running time": "running_time_text"}
    rows = _rows(data_dir)
    parsed = {o: d for o, _s, t in rows if (d := brute.parse(t)) is not None}
    assert set(got) == set(parsed)
    for o, d in parsed.items():
        m = brute.merged(d)
        for key, col in names.items():
            assert got[o][col] == brute.text_list(m.get(key, brute.ABSENT)), (o, key)


def test_alt_titles(spark, data_dir):
    got = {r.ordinal: r.alt_titles for r in q.infobox_alt_titles(spark, data_dir).collect()}
    for o, _s, t in _rows(data_dir):
        d = brute.parse(t)
        if d is None:
            assert o not in got
            continue
        want = {k: brute.text_list(v) for k, v in d.items() if k in brute.ALT}
        assert got[o] == (want or None), o


def test_stage_counts(spark, data_dir):
    rows = _rows(data_dir)
    parsed = [d for _o, _s, t in rows if (d := brute.parse(t)) is not None]
    r = q.infobox_stage_counts(spark, data_dir).first()
    assert (r.raw_records, r.parsed_records, r.film_records, r.distinct_films) == (
        len(rows), len(parsed), sum(brute.is_film(d) for d in parsed), len(brute.deduped(rows)))


def test_parse_records_and_key_count(spark, data_dir):
    got = {r.ordinal: (r.valid, r.key_count) for r in q.infobox_parse_records(spark, data_dir).collect()}
    for o, _s, t in _rows(data_dir):
        d = brute.parse(t)
        assert got[o] == ((True, len(d)) if d is not None else (False, None)), o


def test_key_types(spark, data_dir):
    kinds = {str: "string", list: "array", bool: "boolean", dict: "object", type(None): "null",
             int: "number", float: "number"}
    want: dict = {}
    for _o, _s, t in _rows(data_dir):
        d = brute.parse(t)
        for k, v in (d or {}).items():
            key = (k, kinds[type(v)])
            want[key] = want.get(key, 0) + 1
    got = {(r.key, r.value_type): r.records for r in q.infobox_key_types(spark, data_dir).collect()}
    assert got == want


def test_sparse_keys(spark, data_dir):
    best = brute.deduped(_rows(data_dir))
    recs = []
    for _k, (_o, d) in best.items():
        m = brute.merged(d)
        alt = {k: v for k, v in m.items() if k in brute.ALT}
        m = {k: v for k, v in m.items() if k not in brute.ALT}
        if alt:
            m["alt_titles"] = alt
        recs.append(m)
    n = len(recs)
    keys = {k for m in recs for k in m}
    want = {}
    for k in keys:
        filled = sum(1 for m in recs if k in m and m[k] is not None)
        want[k] = (filled, (n - filled) < 0.9 * n)
    got = {r.key: (r.filled, r.kept) for r in q.infobox_sparse_keys(spark, data_dir).collect()}
    assert got == want


def test_clean_infoboxes_matches_field_jobs(spark, data_dir):
    clean = {r.ordinal: r for r in q.clean_infoboxes(spark, data_dir).collect()}
    rows = _rows(data_dir)
    best = brute.deduped(rows)
    assert {v[0] for v in best.values()} == set(clean)
    for _k, (o, d) in best.items():
        m = brute.merged(d)
        r = clean[o]
        assert r.director == brute.text_list(m.get("Director", brute.ABSENT))
        assert r.starring == brute.text_list(m.get("Starring", brute.ABSENT))
        assert r.url == (m.get("url") if isinstance(m.get("url"), str) else None)
        bo = m.get("Box office")
        assert _same(r.box_office, brute.money(brute.flat(bo), False) if bo is not None else None)


def test_repeated_films(spark, data_dir):
    groups: dict = {}
    for o, _s, t in _rows(data_dir):
        d = brute.parse(t)
        if d is None or not brute.is_film(d) or brute.imdb_id(d) is None:
            continue
        groups.setdefault(brute.imdb_id(d), []).append((o, t))
    want = {k: (len(v), min(o for o, _ in v), len({t for _, t in v})) for k, v in groups.items() if len(v) >= 2}
    got = {r.imdb_id: (r.records, r.kept_ordinal, r.distinct_texts)
           for r in q.infobox_repeated_films(spark, data_dir).collect()}
    assert got == want


def _kind(v):
    return {str: "string", list: "array", bool: "boolean", dict: "object", type(None): "null"}.get(type(v), "number")


def _value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return " ".join(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_list_cells(spark, data_dir):
    want: dict = {}
    for _o, _s, t in _rows(data_dir):
        for k, v in (brute.parse(t) or {}).items():
            lists, others = want.get(k, (0, 0))
            want[k] = (lists + 1, others) if isinstance(v, list) else (lists, others + 1)
    want = {k: v for k, v in want.items() if v[0] > 0}
    got = {r.key: (r.list_cells, r.other_cells) for r in q.infobox_list_cells(spark, data_dir).collect()}
    assert got == want


def test_key_values(spark, data_dir):
    want = {(o, k, _kind(v), _value_text(v)) for o, _s, t in _rows(data_dir) for k, v in (brute.parse(t) or {}).items()}
    got = {tuple(r) for r in q.infobox_key_values(spark, data_dir).collect()}
    assert got == want


def test_dense_table_keeps_dense_keys(spark, data_dir):
    best = brute.deduped(_rows(data_dir))
    recs = []
    for _k, (_o, d) in best.items():
        m = brute.merged(d)
        recs.append({k: v for k, v in m.items() if k not in brute.ALT})
    n = len(recs)
    keys = {k for m in recs for k in m}
    dense = {k for k in keys if sum(1 for m in recs if m.get(k) is not None) > 0.1 * n}
    got = q.infobox_dense_table(spark, data_dir)
    cols = set(got.columns) - {"imdb_id", "ordinal", "alt_titles"}
    assert cols == dense
    assert got.count() == n


def test_box_office_list_cells(spark, data_dir):
    want = {o for _k, (o, d) in brute.deduped(_rows(data_dir)).items()
            if brute.merged(d).get("Box office") is not None and not isinstance(brute.merged(d)["Box office"], str)}
    assert {r.ordinal for r in q.box_office_list_cells(spark, data_dir).collect()} == want
