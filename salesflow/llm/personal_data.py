"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed rules and
are always reported. Account numbers (IBAN) must pass their mod-97 check. Bare
digit groups that only context can tell from other numbers (national ids, passport and
account numbers) count if a word nearby names them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds in the order in which spans are listed.
KINDS = (*BASE_KINDS, "iban", "id_number")
SCORE_TO_REPORT = 0.5
#: Characters before and after a span in which context words count.
CONTEXT = 40

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-".decode())
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does: the one before it took its last run whole
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_ID_NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,12})(?![0-9A-Za-z]|[.-][0-9])")
#: Words near a number that make it personal.
_PERSONAL = re.compile(r"\b(?:ssn|social security|passport|passeport|pasaporte|reisepass|national id|tax id|steuernummer|account|konto|compte|cuenta|dni|licen[cs]e no)\b", re.I)
#: Words near a number that say it is something else.
_OTHER = re.compile(r"\b(?:order|invoice|version|page|isbn|article|total|bestellung|commande|pedido)\b", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@``, domain with a dot. Looking back from each ``@`` keeps this linear in the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _context(text: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT) : start]} {text[end : end + CONTEXT]}"
    return 0.4 * bool(_PERSONAL.search(near)) - 0.3 * bool(_OTHER.search(near))


def personal_spans(text: str) -> list[Span]:
    """All spans of a text, by kind and then by start; offsets are code points.

    Matches of a pattern are leftmost and don't overlap; one that fails its check is
    dropped without trying a part of it. Kinds may overlap one another, but a bare
    number is not reported inside a span of another kind.
    """
    spans = [Span("email", a, b, 0.9) for a, b in _emails(text)]
    digits = re.search("[0-9]", text)
    if not digits:
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span(), 0.8))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(number := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(number):
            spans.append(Span("card", *m.span(), min(1.0, max(0.6, 0.8 + _context(text, *m.span())))))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(Span("phone", *m.span(), 0.8))
    for m in _IBAN.finditer(text):
        if passes_mod97(m[0].replace(" ", "")):
            spans.append(Span("iban", *m.span(), 0.95))
    if _PERSONAL.search(text):
        taken = sorted((s.start, s.end) for s in spans)
        for m in _ID_NUMBER.finditer(text):
            score = 0.3 + _context(text, *m.span())
            if score >= SCORE_TO_REPORT and not any(a < m.end() and m.start() < b for a, b in taken):
                spans.append(Span("id_number", *m.span(), score))
    return spans


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, a list of ``kind, start, end, score``, for every row of ``docs``.

    Spans are listed by kind and then by start, in code points, the end excluded. A
    null or empty text has none. Repeated rows each give a row, null ids included.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in personal_spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], ["doc_id", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, found array<struct<kind: string, start: int, end: int, score: double>>")


def personal_data_digest(found: DataFrame) -> DataFrame:
    """One row per document of ``personal_data``: counts by kind, all spans as text, and a hash of the four fixed kinds."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
