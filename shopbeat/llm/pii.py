"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything runs as built-in column functions. Patterns use possessive runs and start only where a run of
their characters starts, so their time grows with the length of a text, however it is made up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of an international account number -> the countries that use it.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                     for length, countries in _ACCOUNT_LENGTHS.items())
_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(number, at, F.lit(1)).cast("int") * (1 + (F.length(number) - at) % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number without spaces leaves 1 by mod 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, at: Column) -> Column:
        value = F.instr(F.lit(_LETTERS), F.substr(turned, at, F.lit(1))) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, check, score before context, and words that speak for it."""

    name: str
    pattern: str
    score: float
    words: str
    valid: Callable[[Column], Column] | None = None


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address",
         lambda x: F.forall(F.split(x, r"\."), lambda n: n.rlike(r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit|payment",
         lambda x: F.length(_digits(x)).between(12, 19) & luhn_valid(_digits(x))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile",
         lambda x: F.length(_digits(x)).between(9, 15)),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])", 0.8, "iban|account|bank",
         lambda x: mod97_valid(F.replace(x, F.lit(" "), F.lit("")))),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3,
         "ssn|social security|taxpayer"),
)
#: Kinds whose valid matches are always reported; the others need a score of ``least``.
BASE = ("email", "ip", "card", "phone")


def _spans(kind: Kind, matches: Column) -> Column:
    """``(start, end, match)`` of the valid matches of one kind, walking the text between them."""
    pieces = F.zip_with(F.split("text", kind.pattern, -1), matches,
                        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        valid = piece["match"].isNotNull() if kind.valid is None else kind.valid(piece["match"])
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(valid, F.concat(seen["found"], F.array(span))).otherwise(seen["found"])
                        .alias("found"))

    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda x: x["found"])
    return F.when(F.size(matches) > 0, walked).otherwise(none)


def _scored(nth: int, kind: Kind, spans: Column, reach: int) -> Column:
    """The spans as entities, their score raised where a context word stands shortly before them."""

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - reach, F.lit(0)).cast("int")
        before = F.lower(F.substr(F.col("text"), first + 1, span["start"].cast("int") - first))
        found = F.lit(kind.score) + F.when(before.rlike(rf"\b(?:{kind.words})"), 0.3).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(nth).alias("rank"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(found, F.lit(1.0)).alias("score"), span["match"].alias("match"))

    return F.transform(spans, score)


def find_personal_data(documents: DataFrame, least: float = 0.5, reach: int = 40) -> DataFrame:
    """``doc_id`` and ``entities(start, rank, end, kind, score, match)`` for every document, in text order.

    Offsets count code points, the end is exclusive, and ``rank`` is the kind's place in ``KINDS``. Matches of a
    kind do not overlap and those that fail its check are dropped; matches of different kinds may overlap.
    Base kinds are always reported, others from a score of ``least``, which a context word within ``reach``
    characters before them raises. ``documents`` has ``doc_id`` and ``text``; a null text has no entities.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumns({f"_{x.name}": F.regexp_extract_all("text", F.lit(x.pattern), F.lit(0)) for x in KINDS})
    found = found.withColumns({f"_{x.name}": _spans(x, F.col(f"_{x.name}")) for x in KINDS})
    entities = F.concat(*(_scored(n, x, F.col(f"_{x.name}"), reach) for n, x in enumerate(KINDS)))
    kept = F.filter(entities, lambda x: x["kind"].isin(*BASE) | (x["score"] >= least))
    return found.select("doc_id", F.array_sort(kept).alias("entities"))
