"""Finding personal data: mail addresses, IP addresses, payment cards, phone numbers.

Strict patterns find most of it. They miss what stands close to other numbers,
since a phone number followed by a card number reads as one long number, and what
is written in another way. So looser patterns propose candidates, and three
labelers vote on each: the format (checksums, number ranges), a gazetteer (card
issuers, calling codes, mail domains) and the context (words before it, other
personal data beside it). No labels are needed: how reliable a labeler is follows
from how often the labelers agree, estimated by expectation maximisation. The
resulting probabilities train a logistic classifier on the form and votes of a
span, and what it accepts is added to the strict finds.

A candidate is described by a few bits, so all candidates of a corpus come down
to one count for each distinct description. Fitting sees every document and
its input stays small however large the corpus is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.llm.textarrays import text_chunks
from localmatch.session import ship_package
from localmatch.sources.store import new_run_dir, write_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = (
    (EMAIL, re.compile(r"\b[\w.+-]{1,64} ?[(\[] ?at ?[)\]] ?[\w-]{1,63}(?: ?(?:[(\[] ?dot ?[)\]]|\.) ?[\w-]{2,63}){1,4}")),
    (IP, re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    (CARD, re.compile(r"(?<![^\W_])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![^\W_])")),
    (
        PHONE,
        re.compile(
            r"(?:(?:\+|(?<![0-9])00)[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{3})"
            r"[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
    ),
)

# First digits of the large card issuers.
_ISSUERS = re.compile(r"4|5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[47]|30[0-5]|3[689]|35[2-8]|6011|62|65")
# Endings of common mail domains.
_MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "co", "info", "de", "fr", "es", "it", "uk", "eu")
# Calling codes of one and two digits, and the first two digits of longer ones.
_CALLING_CODES = re.compile(r"1|7|2[017]|3[0-69]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-6]|3[578]|42|59|67|85|96|97|99")
# Words that announce personal data or another kind of number, in four languages.
_FOR = re.compile(
    r"(?i)\b(?:mail|phone|tel|call|mobile|fax|card|visa|telefon|handy|karte|anruf|carte|téléphone|appel"
    r"|tarjeta|teléfono|llam|contact|kontakt|contacto)\w*\W{0,4}(?:\w+\W{1,3}){0,2}$"
)
_AGAINST = re.compile(
    r"(?i)\b(?:order|invoice|isbn|issn|version|serial|part|item|id|bestell|rechnung|commande|facture|pedido|factura)"
    r"\w*\W{0,4}(?:no|nr|num)?\W{0,3}$"
)
_BEFORE = 40

_BITS = ("format", "known", "unknown", "announced", "denied", "beside", "glued", "signed")
_FORMAT, _KNOWN, _UNKNOWN, _ANNOUNCED, _DENIED, _BESIDE, _GLUED, _SIGNED = (1 << i for i in range(8))

_SPANS = "array<struct<kind: int, start: long, end: long>>"
_CANDIDATES = "array<struct<kind: int, start: long, end: long, form: int>>"

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_byte(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) < 4 and int(short or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the strict patterns find, in this order."""
    found = []
    end = border = 0
    at = text.find("@")
    while at >= 0:
        # The local part reaches back to the last match or @ sign.
        before = text[border:at]
        start = border + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        border = at + 1
        if start < at and domain:
            end = border = domain.end()
            found.append((start, EMAIL, end))
        at = text.find("@", border)
    for m in _IP.finditer(text):
        if all(map(_is_byte, m[0].split("."))):
            found.append((m.start(), IP, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), CARD, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


def _format_and_gazetteer(kind: int, value: str) -> int:
    """Votes of the first two labelers on a candidate's text."""
    if kind == EMAIL:
        ending = re.split(r"\W+", value.rstrip(")]"))[-1].lower()
        return _FORMAT | (_KNOWN if ending in _MAIL_ENDINGS else _UNKNOWN)
    if kind == IP:
        if ":" in value:
            parts = value.split(":")
            return (_FORMAT if any(int(p, 16) for p in parts) else 0) | (_KNOWN if parts[0][0] in "23" else _UNKNOWN)
        return _FORMAT | (_UNKNOWN if value.split(".")[0].lstrip("0") in ("", "255") else _KNOWN)
    digits = _digits(value)
    if kind == CARD:
        return (_FORMAT if passes_luhn(digits) else 0) | (_KNOWN if _ISSUERS.match(digits) else _UNKNOWN)
    abroad = value.startswith(("+", "00"))
    known = _CALLING_CODES.match(digits.removeprefix("00")) if abroad else None
    votes = _FORMAT if 10 <= len(digits.removeprefix("00")) <= 15 else 0
    return votes | (_KNOWN if known else _UNKNOWN if abroad else 0) | (_SIGNED if abroad else 0)


def candidates(text: str, strict: list[Span]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, form) of all proposed spans, the strict ones included."""
    loose = [(m.start(), kind, m.end()) for kind, p in _LOOSE for m in p.finditer(text)]
    spans = sorted({*strict, *loose})
    starts = [s[0] for s in spans]
    ends = {s[2] for s in spans}
    out = []
    for start, kind, end in spans:
        form = _format_and_gazetteer(kind, text[start:end])
        before = text[max(0, start - _BEFORE) : start]
        if _FOR.search(before):
            form |= _ANNOUNCED
        elif _AGAINST.search(before):
            form |= _DENIED
        after = bisect_left(starts, end)
        if not {start, start - 1}.isdisjoint(ends) or (after < len(starts) and starts[after] <= end + 1):
            form |= _BESIDE
        if (before[-1:].isalnum() and text[start].isalnum()) or text[end : end + 1].isalnum():
            form |= _GLUED
        out.append((start, kind, end, form))
    return out


def _lists(rows: list[list[tuple]], names: tuple[str, ...]) -> pa.Array:
    """A list column of structs with the given fields; the first field is an int."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.array([v for r in rows for v in r], dtype=np.int64).reshape(-1, len(names))
    types = [np.int32 if name in ("kind", "form") else np.int64 for name in names]
    fields = [pa.array(flat[:, i].astype(t)) for i, t in enumerate(types)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, _ in text_chunks(batch, "text"):
            base, proposed = [], []
            for text in rows.column("text").to_pylist():
                strict = strict_spans(text or "")
                base.append([(kind, start, end) for start, kind, end in strict])
                found = candidates(text or "", strict)
                proposed.append([(kind, start, end, form) for start, kind, end, form in found])
            yield pa.record_batch(
                {
                    "id": rows.column("id"),
                    "base": _lists(base, ("kind", "start", "end")),
                    "proposed": _lists(proposed, ("kind", "start", "end", "form")),
                }
            )


def labeler_votes(forms: np.ndarray) -> np.ndarray:
    """Votes of format, gazetteer and context on each form: 1 for, -1 against, 0 none."""
    has = lambda bits: (forms & bits) > 0
    return np.stack(
        [
            np.where(has(_FORMAT), 1, -1),
            has(_KNOWN).astype(int) - has(_UNKNOWN),
            has(_ANNOUNCED | _BESIDE).astype(int) - (has(_DENIED | _GLUED) & ~has(_ANNOUNCED | _BESIDE)),
        ],
        axis=1,
    )


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(probability that each vote pattern is right, reliability of each labeler).

    Expectation maximisation over all patterns. A labeler that votes is right with
    one unknown probability; ten imagined votes with eight right ones keep it
    defined where votes are few.
    """
    reliability, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(reliability / (1 - reliability))
        truth = 1 / (1 + np.exp(-(votes @ odds + np.log(share / (1 - share)))))
        right = np.where(votes > 0, truth[:, None], np.where(votes < 0, 1 - truth[:, None], 0))
        voted = (votes != 0) * counts[:, None]
        reliability = ((right * counts[:, None]).sum(axis=0) + 8) / (voted.sum(axis=0) + 10)
        reliability = np.clip(reliability, 0.5, 0.99)
        share = ((truth * counts).sum() + 1) / (counts.sum() + 2)
    return truth, reliability


def fit_span_classifier(kinds: np.ndarray, forms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability for each distinct (kind, form), from a logistic model of its bits.

    The model is trained on the estimated truth of all candidates, each counted
    as often as it occurs, with Newton steps and a little shrinkage.
    """
    truth = np.zeros(len(kinds))
    for kind in np.unique(kinds):
        own = kinds == kind
        truth[own] = estimate_truth(labeler_votes(forms[own]), counts[own])[0]
    x = np.concatenate(
        [(forms[:, None] >> np.arange(len(_BITS))) & 1, kinds[:, None] == np.arange(len(KINDS))], axis=1
    ).astype(float)
    mass = counts / counts.sum() * 1000
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (mass * (truth - p)) - 0.1 * weights
        curvature = (x * (mass * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, gradient)
    return 1 / (1 + np.exp(-x @ weights))


def _accept(accepted: set[tuple[int, int]]):
    """Add accepted candidates that overlap neither strict finds nor earlier additions."""

    def spans(base: list[dict], proposed: list[dict]) -> list[Span]:
        kept = [(s["start"], s["kind"], s["end"]) for s in base]
        taken = sorted((start, end) for start, _, end in kept)
        merged: list[list[int]] = []
        for start, end in taken:
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        starts = [m[0] for m in merged]
        last = 0
        for s in proposed:
            if (s["kind"], s["form"]) not in accepted or s["start"] < last:
                continue
            near = bisect_left(starts, s["end"]) - 1
            if near < 0 or merged[near][1] <= s["start"]:
                kept.append((s["start"], s["kind"], s["end"]))
                last = s["end"]
        return [(kind, start, end) for start, kind, end in sorted(kept)]

    def run(batches):
        for rows in batches:
            columns = (rows.column(c).to_pylist() for c in ("base", "proposed"))
            found = [spans(b, p) for b, p in zip(*columns, strict=True)]
            yield pa.record_batch(
                {
                    "id": rows.column("id"),
                    "base": rows.column("base"),
                    "spans": _lists(found, ("kind", "start", "end")),
                }
            )

    return run


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.95
) -> DataFrame:
    """Personal data in every document: ``id_col``, ``base`` and ``spans``.

    Both are lists of (``kind``, an index into ``KINDS``, ``start``, ``end``) in code
    points, ordered by start and kind. ``base`` has what the strict patterns find;
    ``spans`` also has what the classifier accepts with at least ``threshold``, unless
    it overlaps a span found before.

    Null and empty texts have no spans. Every row is searched, also rows that repeat
    an id or have none. An empty table gives an empty result. Other columns are not
    read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find, f"id long, base {_SPANS}, proposed {_CANDIDATES}")
    found = write_table(found, new_run_dir(spark, "personal-data"))
    forms = found.select(F.explode("proposed").alias("c")).groupBy("c.kind", "c.form").count()
    # At most one row for each kind and combination of bits.
    forms = np.array([tuple(row) for row in forms.collect()], dtype=np.int64).reshape(-1, 3)
    accepted = set()
    if len(forms):
        forms = forms[np.lexsort(forms.T)]
        # A wrong checksum or number of digits rules a span out, whatever stands around it.
        sure = (fit_span_classifier(*forms.T) >= threshold) & (forms[:, 1] & _FORMAT > 0)
        accepted = {(int(kind), int(form)) for kind, form, _ in forms[sure]}
    out = found.mapInArrow(_accept(accepted), f"id long, base {_SPANS}, spans {_SPANS}")
    return out.withColumnRenamed("id", id_col)
