"""Brute-force, single-machine model of the infobox cleaning rules, used only to check the Spark jobs.

It follows the rules with plain ``json`` and ``re`` (whose ``\\s`` and
``IGNORECASE`` are Unicode-aware) over rows collected from a small table.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
M = "(?:" + "|".join(MONTHS) + ")"
FORMS = [M + r"\s[123]\d,\s\d{4}", r"\d{4}.[01]\d.[123]\d", M + r"\s\d{4}", r"\d{4}"]
WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
ALT = ["Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn", "Japanese",
       "Literally", "Mandarin", "McCune–Reischauer", "McCune-Reischauer", "Original title", "Polish",
       "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish"]
RULES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}
ABSENT = object()


def parse(text):
    try:
        d = json.loads(text)
    except Exception:
        return None
    return d if isinstance(d, dict) else None


def is_film(d):
    return ("Director" in d or "Directed by" in d) and "imdb_link" in d and "No. of episodes" not in d


def imdb_id(d):
    link = d.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7}", link)
    return m.group(0) if m else None


def merged(d):
    out = {k: v for k, v in d.items() if not any(k in srcs for srcs in RULES.values())}
    for canon, srcs in RULES.items():
        for s in srcs:
            if s in d:
                out[canon] = d[s]
                break
    return out


def text_list(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, list):
        return [x if isinstance(x, str) else json.dumps(x, separators=(",", ":")) for x in v]
    if isinstance(v, str):
        return [v]
    return [json.dumps(v)]


def flat(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else json.dumps(x) for x in v if x is not None)
    return v if isinstance(v, str) else json.dumps(v)


AMOUNT = re.compile(
    r"\$\s*(?:(?P<figure>\d+\.?\d*)\s*(?P<unit>[mb])illi?on|(?P<grouped>\d{1,3}(?:[,.]\d{3})+)(?!\s[mb]illion))", re.IGNORECASE)


def last_of_range(line):
    """From the first dollar sign on, only what follows the last dash that no lower-case letter follows."""
    start = line.find("$")
    dashes = [i for i, c in enumerate(line) if c in "-—–" and i > start >= 0 and not "a" <= line[i + 1: i + 2] <= "z"]
    return f"{line[:start]}${line[dashes[-1] + 1:]}" if dashes else line


def money(text, footnotes):
    text = "\n".join(map(last_of_range, text.split("\n")))
    found = AMOUNT.search(re.sub(r"\[\d+\]\s*", "", text) if footnotes else text)
    figure = found and (found["figure"] or found["grouped"]).replace(",", "")
    if not figure or figure.count(".") > 1:
        return None
    return float(figure) * {"m": 1e6, "b": 1e9}.get((found["unit"] or "").lower(), 1.0)


def release_date(text):
    m = re.search("(" + "|".join(FORMS) + ")", text)
    if not m:
        return None
    s = m.group(1)
    try:
        if re.fullmatch(FORMS[0], s):
            mo, d, y = re.fullmatch(r"(\w+)\s(\d\d),\s(\d{4})", s).groups()
            return dt.date(int(y), MONTHS.index(mo) + 1, int(d))
        if re.fullmatch(FORMS[1], s):
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if re.fullmatch(FORMS[2], s):
            mo, y = re.fullmatch(r"(\w+)\s(\d{4})", s).groups()
            return dt.date(int(y), MONTHS.index(mo) + 1, 1)
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def running_time(text):
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    if not m:
        return 0.0
    h, mi, plain = (float(g) if g else 0.0 for g in m.groups())
    return h * 60 + mi if plain == 0 else plain


def deduped(rows):
    """Keep-first dedupe of film records: ``{imdb_id: (ordinal, record dict)}``."""
    best = {}
    for ordinal, _src, text in rows:
        d = parse(text)
        if d is None or not is_film(d):
            continue
        key = imdb_id(d)
        if key not in best or ordinal < best[key][0]:
            best[key] = (ordinal, d)
    return best


def field_rows(rows, key, fn):
    out = []
    for _k, (ordinal, d) in deduped(rows).items():
        m = merged(d)
        if key in m and m[key] is not None:
            t = flat(m[key])
            out.append((ordinal, t, fn(t)))
    return out
