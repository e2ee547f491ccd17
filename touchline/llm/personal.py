"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each detector proposes spans with a regular expression.  A test confirms them: the
Luhn digit of payment cards, the mod-97 remainder of bank accounts, the value range of
addresses, the number of digits of phones.  Words near a span raise or lower its score.
Spans of the four ``BASE`` kinds are always reported; the others only where their score
is high enough.  Everything is Spark expressions over one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.rules import _bind

FINDING = "struct<start:bigint,end:bigint,kind:string,score:double,base:boolean>"
NEARBY = 40
RUN = 256


@dataclass(frozen=True)
class Detector:
    """``near`` and ``against`` are words whose presence next to a span speaks for or against it."""

    kind: str
    pattern: str
    confirmed: Callable[[Column], Column]
    prior: float
    near: str
    against: str = "example|sample|test"
    base: bool = True


def _digits(found: Column) -> Column:
    return F.translate(found, " ()+.-", "")


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))


def _is_account(found: Column) -> Column:
    """The mod-97 test: first four characters last, letters as 10 to 35, remainder 1."""
    plain = F.translate(found, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c < "A", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), step) == 1)


# A run of characters that holds no match is passed over once, not once from each of
# its characters: a match starts at the beginning of a run or where the last one ended.
EMAIL = Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                 lambda m: F.lit(True), 0.9, "mail|contact|write|contacto|courriel")
ADDRESS = Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
                   lambda m: m.rlike(r"^(?:(?:^|\.)0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?![0-9])){4}$"),
                   0.7, "ip|host|server|address|client", "version|release|chapter|section")
NUMBERS = r"[0-9]++(?:[\x20-][0-9]++)*+"
CARD = Detector("card", NUMBERS, _is_card, 0.9, "card|visa|master|credit|payment|tarjeta|carte|karte",
                "order|invoice|tracking|isbn")
PHONE = Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.8,
                 "phone|tel|call|mobile|fax")
BASE = (EMAIL, ADDRESS, CARD, PHONE)

# Cards inside a longer row of numbers, where the numbers as a whole are no card.
CARD_IN_ROW = Detector("card", r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])", _is_card, 0.7, CARD.near,
                       CARD.against, False)
LOCAL_PHONE = Detector("phone", r"(?<![0-9+.(-]|[0-9)][\x20-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
                       lambda m: F.length(_digits(m)).between(8, 12), 0.3, r"phone|tel\b|call|mobile|fax", base=False)
ACCOUNT = Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
                   _is_account, 0.9, "iban|account|bank|konto|cuenta|compte", base=False)
NATIONAL_ID = Detector("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
                       "social security|ssn|national id", base=False)


def find_personal_data(docs: DataFrame, text: str = "text", least: float = 0.6) -> DataFrame:
    """``docs`` with ``findings``: an array of (start, end, kind, score, base).

    Places count code points from 0, ends are exclusive.  Findings are ordered by kind
    (email, ip, card, phone, iban, national_id), then by start; within a pattern they
    never overlap.  ``base`` marks those that count whatever their score; the others
    have a score of at least ``least``.  NULL and empty texts have none.  A column
    named ``findings`` is replaced.
    """
    raw = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    in_order = lambda *parts: F.array_sort(F.concat(*parts))
    none = F.array().cast(f"array<{FINDING}>")
    # Most texts lack the characters that a pattern needs, which is quick to see.
    where = lambda wanted, spans: F.when(wanted, spans).otherwise(none)
    numbers = F.concat(
        _spans(raw, ADDRESS, least), in_order(_spans(raw, CARD, least), _cards_in_rows(raw, least)),
        in_order(where(raw.contains("+"), _spans(raw, PHONE, least)), _spans(raw, LOCAL_PHONE, least)),
        _spans(raw, ACCOUNT, least), _spans(raw, NATIONAL_ID, least))
    found = F.concat(where(raw.contains("@"), _spans(raw, EMAIL, least)), where(raw.rlike("[0-9]"), numbers))
    return docs.withColumn("findings", found)


def as_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def count_of(findings: Column, kind: str) -> Column:
    """Number of base findings of one kind."""
    return F.size(F.filter(findings, lambda f: f["base"] & (f["kind"] == kind))).cast("long")


def _spans(text: Column, detector: Detector, least: float) -> Column:
    def scored(place: Column) -> Column:
        around = F.lower(F.concat_ws(" ", place["before"], place["after"]))
        score = (F.lit(detector.prior) + F.when(around.rlike(detector.near), 0.3).otherwise(0.0)
                 - F.when(around.rlike(detector.against), 0.2).otherwise(0.0))
        return F.struct(place["start"].alias("start"), place["end"].alias("end"), F.lit(detector.kind).alias("kind"),
                        F.round(F.least(score, F.lit(1.0)), 2).alias("score"), F.lit(detector.base).alias("base"))

    confirmed = lambda places: F.filter(places, lambda p: detector.confirmed(p["found"]))
    spans = _placed(text, detector.pattern, detector.confirmed, lambda places: F.transform(confirmed(places), scored))
    spans = spans if detector.base else F.filter(spans, lambda s: s["score"] >= least)
    return spans.cast(f"array<{FINDING}>")


def _cards_in_rows(text: Column, least: float) -> Column:
    is_row = lambda m: F.length(_digits(m)) > 19

    def within(place: Column) -> Column:
        return F.transform(_spans(place["found"], CARD_IN_ROW, least), lambda s: F.struct(
            (s["start"] + place["start"]).alias("start"), (s["end"] + place["start"]).alias("end"),
            s["kind"].alias("kind"), s["score"].alias("score"), s["base"].alias("base")))
    rows = _placed(text, NUMBERS, is_row, lambda places: F.flatten(F.transform(
        F.filter(places, lambda p: is_row(p["found"])), within)))
    return rows.cast(f"array<{FINDING}>")


def _placed(text: Column, pattern: str, wanted: Callable[[Column], Column],
            body: Callable[[Column], Column]) -> Column:
    """``body`` of all matches with their places, if any match is ``wanted``.

    The parts between matches give the places: a match starts after all parts and
    matches before it.
    """
    def located(found: Column) -> Column:
        def of(parts: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.length(F.get(parts, i)) + F.length(m)).cast("long"))
            return _bind(_running_sums(lengths), lambda ends: body(F.transform(found, lambda m, i: F.struct(
                m.alias("found"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"),
                F.right(F.get(parts, i), F.lit(NEARBY)).alias("before"),
                F.left(F.get(parts, i + 1), F.lit(NEARBY)).alias("after")))))
        return F.when(F.exists(found, wanted), _bind(F.split(text, pattern, -1), of)).otherwise(F.array())
    return _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _running_sums(values: Column) -> Column:
    """Sums of all values up to each one.  Adding to an array copies it, so runs of
    ``RUN`` values are summed first and then shifted by the runs before them."""
    zero = F.array(F.lit(0).cast("long"))
    append = lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v))

    def shifted(runs: Column) -> Column:
        before = F.aggregate(runs, zero, lambda sums, run: append(sums, F.element_at(run, -1)))
        return _bind(before, lambda b: F.flatten(F.transform(runs, lambda run, i: F.transform(
            F.slice(run, 2, RUN), lambda v: v + F.get(b, i)))))
    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN).cast("int")),
                                lambda r: F.aggregate(F.slice(v, r * RUN + 1, RUN), zero, append))
    return _bind(values, lambda v: _bind(cut(v), shifted))
