"""PII kinds, each with a candidate pattern and vote rules for the three labelers.

All patterns run in linear time and constant stack space in Java. Quantifiers are possessive, and
a match that may fail late is not retried from the middle of the same run of characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from tablemend.llm.columns import let, find_matches


class VoteRule(NamedTuple):
    """Conditions for a labeler's positive (``pro``) and negative (``contra``) votes.

    Each is a regex or a word list, depending on the labeler, or None to never match. ``pro`` takes
    precedence and may also be a predicate on the candidate.
    """

    pro: str | Callable[[Column], Column] | None = None
    contra: str | None = None


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost matches of ``pattern`` in texts that pass the ``hint`` prefilter.
    ``shape`` holds patterns anchored at the candidate's start, ``gazetteer`` holds lowercase words
    and numbers to look for in it, and ``context`` holds patterns for its lowercased left context.
    A candidate that passes ``validate`` is a base span and is reported regardless of the votes.
    """

    name: str
    pattern: str
    hint: str | None
    shape: VoteRule
    gazetteer: VoteRule
    context: VoteRule
    validate: Callable[[Column], Column] | None = None


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _is_ip(text: Column) -> Column:
    return forall(split(text, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(text: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    def passes_luhn_check(digits: Column) -> Column:
        terms = transform(find_matches(reverse(digits), "."), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(16, 19), checksum % 10 == 0)

    return let(_extract_digits(text), passes_luhn_check)


def _is_phone(text: Column) -> Column:
    return length(_extract_digits(text)).between(8, 15)


_DIGIT = "[0-9]"
_MATCH_ANY = "^"
_NAME = r"\p{Lu}\p{Ll}++"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof)\."
_LETTERS_AND_DIGITS = r"(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]"
_CARD_CUES = r"\b(card|visa|mastercard|amex)( number| no\.?)?[ :#]*$"
_SECRET_CUES = r"""(password|passwd|pwd|secret|token|api.?key)["' ]*[=:][ "']*$"""
_PHONE_CUES = r"\b(phone|tel|telefon|téléphone|teléfono|mobile|fax|call)\b"
_SERIAL_CUES = (
    r"\b(version|release|build|order|invoice|serial|isbn|tracking|commit|checksum)\b"
)
_TOLL_FREE_CODES = "800 833 844 855 866 877 888"

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    james john robert michael william david richard mary patricia jennifer linda elizabeth sarah
    hans peter klaus wolfgang andreas stefan thomas anna ursula monika petra sabine
    jean pierre michel philippe nicolas marie nathalie isabelle sophie camille
    josé antonio manuel francisco juan carlos maría maria carmen laura isabel
"""

# Words that suggest a capitalised phrase names a thing or a place rather than a person.
_NON_NAME_WORDS = """
    the license public general company university institute street road avenue city states new
"""

BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        shape=VoteRule(r".*\.[A-Za-z]{2,24}$"),
        gazetteer=VoteRule(
            "gmail yahoo outlook hotmail icloud gmx mail", "noreply postmaster"
        ),
        context=VoteRule(r"\b(e-?mail|mailto|contact|write)\b"),
        validate=lambda text: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=_DIGIT,
        shape=VoteRule(r"((25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}", _MATCH_ANY),
        gazetteer=VoteRule(),
        context=VoteRule(r"\b(ip|host|server|client|login)\b", _SERIAL_CUES),
        validate=_is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=_DIGIT,
        shape=VoteRule(r"([2-6]([ -]?[0-9]){15}|3[47]([ -]?[0-9]){13})$", _MATCH_ANY),
        gazetteer=VoteRule(),
        context=VoteRule(_CARD_CUES, _MATCH_ANY),
        validate=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=_DIGIT,
        shape=VoteRule(r"([^0-9]*+[0-9]){7,15}$", _MATCH_ANY),
        gazetteer=VoteRule(contra=_TOLL_FREE_CODES),
        context=VoteRule(_PHONE_CUES),
        validate=_is_phone,
    ),
)

LEARNED_KINDS = (
    # The base "card" pattern merges a card number with adjacent numbers, such as its expiry date.
    PiiKind(
        "card_number",
        r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
        hint=_DIGIT,
        shape=VoteRule(_is_card, _MATCH_ANY),
        gazetteer=VoteRule(),
        context=VoteRule(_CARD_CUES, _SERIAL_CUES),
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint=_DIGIT,
        shape=VoteRule(r"\([2-9]|[2-9]..-[2-9]..-", r"\(?[01]"),
        gazetteer=VoteRule(contra=_TOLL_FREE_CODES),
        context=VoteRule(_PHONE_CUES, _SERIAL_CUES),
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=_DIGIT,
        shape=VoteRule(r"(?!000|666|9)...-(?!00)..-(?!0000)", _MATCH_ANY),
        gazetteer=VoteRule(),
        context=VoteRule(r"\b(ssn|social security|tax id)\b", _SERIAL_CUES),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?\b",
        hint=_DIGIT,
        shape=VoteRule(".{4} "),
        gazetteer=VoteRule("at be ch de dk es fi fr gb ie it lu nl no pl pt se"),
        context=VoteRule(r"\b(iban|account|konto|compte|cuenta)\b", _SERIAL_CUES),
    ),
    PiiKind(
        "address",
        rf"(?<![0-9.])[0-9]{{1,5}}+(?: {_NAME}){{2,4}}+",
        hint=_DIGIT,
        shape=VoteRule(contra="(19|20)[0-9]{2} "),
        gazetteer=VoteRule(
            "street st road rd avenue ave lane drive boulevard way court place"
        ),
        context=VoteRule(r"\b(address|lives? at|living at|ship to|resides at)\b"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?:(?<={_TITLE} .)|(?=\p{{Ll}}++ {_NAME}))\p{{Ll}}++(?: {_NAME})*+",
        hint=None,
        shape=VoteRule(
            "(Dear|Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora) ", r"(\S++ ){4}"
        ),
        gazetteer=VoteRule(_GIVEN_NAMES, _NON_NAME_WORDS),
        context=VoteRule(
            r"\b((mr|mrs|ms|dr|prof)\.|name is|name:|signed by) $", r"\b(the|in) $"
        ),
    ),
    PiiKind(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'=:][^\s"']{5,}+""",
        hint="[=:]",
        shape=VoteRule(_LETTERS_AND_DIGITS, r"[/<$*{]|\p{Ll}++\W?$"),
        gazetteer=VoteRule(
            "qwerty letmein", "none null true false example placeholder required"
        ),
        context=VoteRule(_SECRET_CUES, _MATCH_ANY),
    ),
    PiiKind(
        "access_key",
        r"(?<![\w-])[\w-]{20,}+",
        hint=None,
        shape=VoteRule(
            r"A[KS]IA[A-Z0-9]{16}$|(gh[pousr]|[sp]k|xox[abp])[_-]", "[^0-9]++$|[0-9]++$"
        ),
        gazetteer=VoteRule(contra="example test dummy"),
        context=VoteRule(r"\b(key|token|bearer|authorization)\W*$", _SERIAL_CUES),
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS
