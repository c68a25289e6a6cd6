"""Personal data in texts: patterns propose spans, check digits confirm them, nearby words adjust their score.

Positions are code points, the end exclusive.  Emails, network addresses, payment
cards and international phone numbers are certain once their form and check digits
hold.  Other forms (cards of unusual length or standing side by side, bank accounts,
national phone numbers, keys and tokens) need a checksum or a telling word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.byte_words import strings

ACCEPTED = 0.5
NEARBY = 40  # characters before a span that may hold a telling word
NEARBY_BONUS = 0.4


def luhn(text: str) -> bool:
    """Whether the digits in ``text`` pass the Luhn check."""
    digits = [int(c) for c in text if c.isdigit()]
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def mod_97(text: str) -> bool:
    """Whether an international bank account number has the remainder 1 when divided by 97."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


class Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float = 1.0
    words: re.Pattern | None = None


_MAIL_CHARS = "A-Za-z0-9._%+-"
_MAIL_REST = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_MAIL_NEXT = re.compile(_MAIL_REST)

# A start inside a run of the same characters cannot match where the run's start failed,
# so each pattern looks at run starts only and stays linear in the text.
RULES = (
    Rule("email", re.compile(rf"(?<![{_MAIL_CHARS}]){_MAIL_REST}"), lambda s: True),
    Rule("ip", re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split("."))),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), lambda s: 16 <= _digits(s) <= 19 and luhn(s)),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 8 <= _digits(s) <= 15),
)
FURTHER_RULES = (
    Rule("card", re.compile(r"(?<![0-9])[0-9]{16}(?![0-9])"), luhn, 0.6),
    Rule("card", re.compile(r"(?<![0-9-])[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9-])"), luhn, 0.3,
         re.compile(r"\b(?:card|credit|payment|karte|carte|tarjeta)\b", re.I)),
    Rule("phone", re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"), lambda s: True, 0.3,
         re.compile(r"\b(?:phone|tel|telefon|téléphone|teléfono|call|fax|mobile)\b", re.I)),
    Rule("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         mod_97, 0.8),
    Rule("secret", re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])"), lambda s: True, 0.3,
         re.compile(r"\b(?:token|key|secret|password|passwd|auth|api_key)\b", re.I)),
)
#: No form but an email address goes without a digit.
_DIGIT = re.compile("[0-9]")
KINDS = ("email", "ip", "card", "phone", "iban", "secret")


def _matches(rule: Rule, text: str) -> Iterator[re.Match]:
    if rule.kind != "email":
        yield from rule.pattern.finditer(text)
        return
    at = 0
    while text.find("@", at) >= 0 and (m := _MAIL_NEXT.match(text, at) or rule.pattern.search(text, at)):
        yield m
        at = m.end()


def find_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """The certain spans, and the further ones that reach the accepted score, as (kind, start, end)."""
    has_digit = bool(_DIGIT.search(text))
    sure = [(r.kind, m.start(), m.end()) for r in (RULES if has_digit else RULES[:1]) for m in _matches(r, text) if r.valid(m[0])]
    more: list[tuple] = []
    taken = bytearray(len(text) if has_digit else 0)  # a mark for each character within a span
    for _, start, end in sure if has_digit else ():
        taken[start:end] = b"x" * (end - start)
    for rule in FURTHER_RULES if has_digit else ():
        for m in rule.pattern.finditer(text):
            start, end = m.span()
            near = rule.words and rule.words.search(text, max(0, start - NEARBY), start)
            free = taken.find(b"x", start, end) < 0
            if free and rule.valid(m[0]) and rule.score + NEARBY_BONUS * bool(near) >= ACCEPTED:
                more.append((rule.kind, start, end))
                taken[start:end] = b"x" * (end - start)
    return sure, more


_FOUND = "array<struct<kind:string,start:long,end:long,sure:boolean>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = KINDS.index
    for batch in batches:
        spans, clean = [], []
        present = batch.column("text").is_valid().to_pylist()
        for text, given in zip(strings(batch.column("text")), present, strict=True):
            sure, more = find_spans(text)
            certain = set(sure)
            found = sorted([(order(k), a, b, (k, a, b) in certain) for k, a, b in {*sure, *more}])
            spans.append([(KINDS[k], a, b, s) for k, a, b, s in found])
            clean.append(_redacted(text, found) if given else None)
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {"text": pa.array(clean, pa.string()), "spans": pa.array(spans, _SPAN)}
        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def _redacted(text: str, found: list[tuple]) -> str:
    """``text`` with every span, or group of overlapping spans, replaced by its kind."""
    if not found:
        return text
    parts, at = [], 0
    for kind, start, end, _ in sorted(found, key=lambda s: s[1:3]):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, and list what was found in ``spans``.

    Returns the rows and columns of ``docs`` with ``spans`` added: an array of kind, start,
    end (in the text as it was) and whether the form alone is certain, ordered by kind and
    start.  A column ``spans`` that is already there is replaced.  Null and empty texts stay
    as they are, without spans.
    """
    docs = docs.drop("spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_find, f"{schema}, spans {_FOUND}")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with redacted texts and, where the text changed, a new ``n_chars``."""
    found = redact_personal_data(docs)
    return found.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
                            .cast("long")).select(docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per text of ``docs`` (``doc_id``, ``text``).

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` cover the certain
    spans; ``spans`` lists all as kind:start:end.
    """
    found = redact_personal_data(docs.select("doc_id", "text"))
    sure = F.filter("spans", lambda s: s.sure)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform(sure, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
