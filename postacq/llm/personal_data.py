"""Find and redact personal data with built-in functions only.

Exact patterns with their checks (number of digits, Luhn, address range) give
the base spans.  Looser generators propose more: addresses written with "at"
and "dot", and numbers in any grouping.  A word like "call" or "invoice"
before them, or the build of an address or number, decides many candidates.
Boosted trees learn their formats and rate the others, which teach nothing,
however common they are: one is added when its score reaches its kind's
threshold, which has the wanted precision on held-out texts among the decided
candidates outside the base spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from postacq.llm import boosting
from postacq.session import stored

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the look-behind keep long runs of characters from
# being scanned again and again; they don't change what matches.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
PATTERNS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# One of these lists must be in a text, whole, for the pattern to be worth trying.
HINTS = {"email": [["@"]], "phone": [["+"]], "loose_email": [["@"], ["at)"], ["at]"], [" at ", " dot "]]}

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

LOOSE = {
    "email": (_LOCAL + r"(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++"
              r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++"),
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){7,18}+(?![0-9])",
}

# Words before a candidate that tell what it is.
_MAIL = r"(?i)\b(?:e-?mail|mail|contact|write)(?:\x20(?:me|us|to))*\W*$"
_CALL = r"(?i)\b(?:tel|phone|telephone|call|fax|mobile|cell|sms)(?:\x20(?:me|us|on|at|number))*\W*$"
_OTHER = r"(?i)\b(?:order|invoice|isbn|issn|version|id|ref|reference|token|serial|article|item|part|build)(?:\x20(?:number|no|nr))?\W*$"

# Addresses end in a domain of two letters or a common longer one.  "At" as a
# plain word before a site with real dots names a page, as do some words before it.
_DOMAIN = r"(?i)(?:\.|dot[)\]]?\x20?)(?:com|org|net|edu|gov|info|[a-z]{2})$"
_PAGE = r"(?i)^(?:\S+\x20at\x20[a-z0-9.-]+|(?:look|looking|available|found|visit|online|us|me|is|it|page|more|here|now)\x20at\x20.*)$"

# Numbers with an area code, a trunk zero or the prefix 00; dates look alike.
_DIALLED = (r"^(?:(?:1[\x20.-]{1,2}\(?)?[2-9][0-9]{2}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}"
            r"|0[1-9][0-9]{1,4}\)?[\x20.-]{1,2}[0-9]{3,}(?:[\x20-][0-9]{2,})*|00[1-9][0-9\x20().-]{8,})$")
_DATE = (r"^(?:[0-9]{1,2}[.\x20-]{1,2}[0-9]{1,2}[.\x20-]{1,2}(?:19|20)[0-9]{2}"
         r"|(?:19|20)[0-9]{2}[.\x20-]?[01][0-9][.\x20-]?[0-3][0-9])(?:[^0-9].*)?$")
_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"
_ISSUED = "^(?:4[0-9]{12}|[3-6][0-9]{13,18})$"

FEATURES = ["digits", "signs", "groups", "glued", "built", "odd", "length"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _exact(kind: str, value: Column) -> Column:
    """Whether a match of the pattern passes its check."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(name: str) -> Column:
    """Start, end, text and context of each match, counted in code points; a
    match starts where the pieces and matches before it end."""
    between, found = F.col(f"{name}_between"), F.col(f"{name}_found")
    empty = F.expr("cast(array() as array<struct<start: int, end: int, value: string, before: string, after: string>>)")
    first = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"),
                        F.right(pair["between"], F.lit(24)).alias("before"), F.left(pair["after"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"),
                         F.slice(between, 2, F.size(found)).alias("after"))
    pairs = F.transform(pairs, lambda p: F.struct(p["between"].alias("between"), p["found"].alias("found"), p["after"].alias("after")))
    return F.aggregate(pairs, first, add)["spans"]


def _built(kind: str, value: Column) -> Column:
    """Whether a candidate is built like an address, card or phone number."""
    digits = _digits(value)
    if kind == "email":
        return value.rlike(_DOMAIN) & ~value.rlike(_PAGE)
    card = digits.rlike(_ISSUED) & F.call_function("luhn_check", digits)
    return F.when(F.length(digits) > 12, card).otherwise(value.rlike(_DIALLED) & ~value.rlike(_DATE))


def _odd(kind: str, value: Column) -> Column:
    """Whether its build speaks against it."""
    digits = _digits(value)
    if kind == "email":
        return ~value.rlike(_DOMAIN) | value.rlike(_PAGE)
    card = ~F.call_function("luhn_check", digits)
    return F.when(F.length(digits) > 12, card).otherwise(value.rlike(_DATE) | value.rlike(_QUAD))


def _glued(span: Column) -> Column:
    return span["before"].rlike(r"[\p{L}0-9]$") | span["after"].rlike(r"^[\p{L}0-9]")


def _features(kind: str, span: Column) -> list[Column]:
    value = span["value"]
    return [F.length(_digits(value)), F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
            F.size(F.split(value, "[^A-Za-z0-9]+", -1)), _glued(span).cast("int"), _built(kind, value).cast("int"),
            _odd(kind, value).cast("int"), F.least(F.length(value), F.lit(60))]


def _evidence(kind: str, span: Column) -> Column:
    """Whether context or build show a candidate to be personal data; null if
    they leave it open."""
    value, before = span["value"], span["before"]
    named = before.rlike(_MAIL if kind == "email" else _CALL)
    against = before.rlike(_OTHER) | _odd(kind, value) | (F.lit(kind != "email") & _glued(span) & ~named)
    return F.when(against, False).when(named | _built(kind, value), True)


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its base spans (kind, start, end), the candidates with
    their features, whether they cover part of a base span (``known``) and
    whether they are personal data as far as that is decided (``real``), and
    whether it is held out from training."""
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # Copies of a text fall on the same side.
    rows = rows.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    text = F.col("text")
    patterns = PATTERNS | {f"loose_{kind}": pattern for kind, pattern in LOOSE.items()}

    def found(name: str) -> Column:
        hints = [reduce(and_, [F.contains(text, F.lit(h)) for h in hint]) for hint in HINTS.get(name, [])]
        worth = F.when(reduce(or_, hints), text).otherwise("") if hints else text
        return F.regexp_extract_all(worth, F.lit(patterns[name]), F.lit(0)).alias(f"{name}_found")

    def between(name: str) -> Column:
        pieces = F.when(F.size(f"{name}_found") > 0, F.split(text, patterns[name], -1))
        return F.coalesce(pieces, F.array().cast("array<string>")).alias(f"{name}_between")

    rows = rows.select("id", "held", "text", *map(found, patterns))
    rows = rows.select("*", *map(between, patterns)).drop("text")

    def exact(number: int, kind: str) -> Column:
        spans = F.filter(_spans(kind), lambda s: _exact(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    rows = rows.withColumn("base", F.array_sort(F.concat(*[exact(n, k) for n, k in enumerate(KINDS)])))

    def candidate(kind: str, span: Column) -> Column:
        digits = F.length(_digits(span["value"]))
        number = F.lit(0) if kind == "email" else F.when(digits > 12, 2).otherwise(3)
        covers = lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"])
        known, same = F.exists("base", covers), F.exists("base", lambda b: covers(b) & (b["kind"] == number))
        real = F.when(same, True).when(~known, _evidence(kind, span))
        features = [f.alias(n) for n, f in zip(FEATURES, _features(kind, span))]
        return F.struct(span["start"].alias("start"), number.alias("kind"), span["end"].alias("end"), known.alias("known"),
                        real.alias("real"), *features)

    def proposed(kind: str) -> Column:
        return F.transform(_spans(f"loose_{kind}"), lambda s: candidate(kind, s))

    return rows.select("id", "held", "base", F.concat(*map(proposed, LOOSE)).alias("candidates"))


@dataclass
class Selector:
    """For each kind, boosted trees and the score from which on an undecided
    candidate is taken."""

    kinds: dict[int, tuple[boosting.Boosted, float]]

    def takes(self, candidate: Column) -> Column:
        features, taken = [candidate[f] for f in FEATURES], F.lit(False)
        for kind, (model, limit) in self.kinds.items():
            if limit < float("inf"):
                taken = taken | ((candidate["kind"] == kind) & (model.expression(features) >= limit))
        return taken


def fit(candidates: DataFrame, precision: float = 0.95) -> Selector:
    """Fit to all decided candidates; one text in five only sets the
    thresholds.

    The features have few values, so what reaches the driver is a bounded
    table of their combinations.
    """
    rows = candidates.select("held", F.explode("candidates").alias("c")).filter("c.real is not null")
    keys = ["kind", "held", "known", *FEATURES]
    counts = rows.select("held", "c.*").groupBy(keys).agg(
        F.count_if("real").alias("yes"), F.count_if(~F.col("real")).alias("no")).orderBy(keys)
    table = np.array([tuple(r) for r in counts.collect()], np.int64).reshape(-1, len(keys) + 2)
    kinds = {}
    for kind in np.unique(table[:, 0]).tolist():
        held, known = (table[:, k] == 1 for k in (1, 2))
        train, test = table[(table[:, 0] == kind) & ~held], table[(table[:, 0] == kind) & held & ~known]
        model = boosting.fit(train[:, 3:-2], train[:, -2].astype(float), train[:, -1].astype(float))
        limit = boosting.threshold(model.scores(test[:, 3:-2]), test[:, -2], test[:, -1], precision)
        kinds[kind] = model, limit - 1e-9  # SQL adds the trees up in another order
    return Selector(kinds)


def find_spans(documents: DataFrame, precision: float = 0.95, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``base`` and ``spans`` (all), arrays of start, kind (its
    place in ``KINDS``) and end, in that order.

    Positions are code points from 0, the end exclusive.  A null text counts
    as empty; repeated rows give repeated results; no row is left out.
    """
    found = stored(find_candidates(documents, id_column, text_column), "candidates")
    selector = fit(found, precision)
    new = F.filter("candidates", lambda c: ~c["known"] & F.coalesce(c["real"], selector.takes(c)))
    plain = F.transform(new, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "base", F.array_sort(F.concat("base", plain)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def number_of(kind: str, spans: Column) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact(documents: DataFrame, precision: float = 0.95, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with ``[EMAIL]``, ``[IP]``, ``[CARD]``
    or ``[PHONE]`` for each span; of spans that overlap the first one counts
    and hides them all.  Each row has its own spans, whatever its ID."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(text_column).alias("text"))
    found = find_spans(rows, precision, "row", "text")
    text, marks = F.col("row")[text_column], F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def hide(state: Column, span: Column) -> Column:
        mark = F.when(span["start"] < state["at"], "").otherwise(F.concat(
            F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.get(marks, span["kind"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], mark).alias("out"))

    clean = F.aggregate("spans", first, hide, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select(*[clean.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns])
