"""Personal data: patterns propose spans, checksums confirm them, nearby words settle the doubtful ones.

Each kind has a pattern, a validator and a starting confidence. A context word beside the match adds to the
confidence, and a span counts from ``ACCEPTED`` on. E-mail addresses, IP addresses, long card numbers and
international phone numbers count as soon as they validate; the weaker kinds need their context.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import let, spans

ACCEPTED = 0.5
CONTEXT_BONUS = 0.3

_LOCAL = r"A-Za-z0-9._%+-"
_DIGITS = r"[0-9]++(?:[\x20-][0-9]++)*+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _weighted_digit(digit: Column, doubled: Column) -> Column:
    return F.when(~doubled, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + _weighted_digit(
        F.substring(digits, -i, F.lit(1)).cast("int"), i % 2 == 0))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number (capitals and digits) passes the mod-97 check."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    # A letter counts as two digits, A = 10 to Z = 35.
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).when(
        c < "A", (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _email(match: Column) -> Column:
    return F.lit(True)


def _ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(
        r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _long_card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))


def _short_card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.when(F.length(d).between(13, 15), luhn(d)).otherwise(False))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _iban(match: Column) -> Column:
    return let(F.regexp_replace(match, " ", ""),
               lambda a: F.when(F.length(a).between(15, 34), mod97(a)).otherwise(False))


def _social(match: Column) -> Column:
    return ~match.rlike(r"^(?:000|666|9)|-00-|-0000$")


#: Characters of an account number (IBAN) by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, so that a word behind one is no part of it.

    Country codes that are not listed take the longest run.
    """
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    exact = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()]
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*exact, other])})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    name: str
    needs: str  # a character class without which no match can exist
    pattern: str
    valid: Callable[[Column], Column]
    confidence: float
    context: str = "(?!)"


#: Patterns use possessive runs and look-behind so that long runs of letters or digits stay linear.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _email, 0.9, r"mail|contact|write"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.6, r"\bip\b|address|host|server"),
    Kind("card", "[0-9]", _DIGITS, _long_card, 0.7, r"card|visa|credit|amex"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.6, r"phone|call|tel|mobile"),
    Kind("iban", "[0-9]", _iban_pattern(), _iban, 0.6, r"iban|bank|account"),
    Kind("short_card", "[0-9]", _DIGITS, _short_card, 0.3, r"card|visa|credit|amex"),
    Kind("social_id", "[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         _social, 0.3, r"social|ssn|tax id"),
)


def _accepted(kind: Kind, found: Column) -> Column:
    near = F.lower(F.concat_ws(" ", found["before"], found["after"])).rlike(kind.context)
    confidence = F.lit(kind.confidence) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
    return F.coalesce(kind.valid(found["match"]), F.lit(False)) & (confidence >= ACCEPTED)


def _found(text: Column, kind: Kind) -> Column:
    located = F.filter(spans(text, kind.pattern), lambda s: _accepted(kind, s))
    return F.when(text.rlike(kind.needs), located)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: per kind name an array of the accepted spans, in order of place.

    Spans are counted in code points with an exclusive end. A null text counts as empty; a kind without a
    find has an empty array. An input column named ``found`` is replaced; all others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    return docs.withColumn("found", F.struct(*[F.coalesce(F.transform(
        _found(whole, kind), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))),
        empty).alias(kind.name) for kind in KINDS]))


def span_list(found: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the given kinds in that order, joined by commas."""
    def places(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))

    return F.concat_ws(",", *[places(kind) for kind in kinds])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each accepted span of ``text`` by its kind in angle brackets, such as ``<email>``.

    Kinds are replaced one after the other; null texts stay null and texts without finds stay as they are.
    """

    def cleaned(kind: Kind, whole: Column) -> Column:
        def rebuilt(found: Column) -> Column:
            gaps = F.split(whole, kind.pattern, -1)
            keep = F.transform(found, lambda s: F.when(
                _accepted(kind, s), F.lit(f"<{kind.name}>")).otherwise(s["match"]))
            pieces = F.zip_with(gaps, keep, lambda gap, kept: F.array(gap, F.coalesce(kept, F.lit(""))))
            return F.when(F.size(found) == 0, whole).otherwise(F.array_join(F.flatten(pieces), ""))

        return F.when(whole.rlike(kind.needs), let(spans(whole, kind.pattern), rebuilt)).otherwise(whole)

    out = docs
    for kind in KINDS:
        out = out.withColumn(text, let(F.col(text), partial(cleaned, kind)))
    return out
