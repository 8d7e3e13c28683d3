"""PII detection in text: contact details, IP addresses, account numbers, credentials and names."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from growthmart.llm.person_names import (
    FAMILY,
    FEMALE,
    GIVEN,
    MALE,
    SCRIPTS,
    to_masculine,
)


class Mention(NamedTuple):
    """A PII span in code points. Mentions of the same entity share ``kind`` and ``value`` regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid payment card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_alphanumeric(text: str) -> str:
    return "".join(
        str(int(char)) if char.isdecimal() else char
        for char in text.lower()
        if char.isalnum()
    )


def _parse_card_number(text: str) -> str | None:
    return (
        digits
        if luhn_checksum(digits := _normalize_alphanumeric(text)) == 0
        and digits[0] in "23456"
        else None
    )


def _parse_iban(text: str) -> str | None:
    return iban if iban_checksum(iban := _normalize_alphanumeric(text)) == 1 else None


def _parse_credential(text: str) -> str | None:
    """Return the credential, or ``None`` for a plain word, which is likely prose even after "secret:"."""
    return None if text.isalpha() and text[1:].islower() else text


def _parse_ip_address(text: str) -> str | None:
    try:
        return ipaddress.ip_address(text).compressed
    except ValueError:
        return None


class EntityPattern(NamedTuple):
    """A pattern for a fixed-format entity. ``read`` returns a match's value, or ``None`` for a false positive.

    ``hint`` is a fast RE2 prefilter that must accept every text containing a match. In ``pattern``, anything
    before ``\\K`` is context and is excluded from the reported span.
    """

    kind: str
    hint: str
    pattern: str
    read: Callable[[str], str | None] = _normalize_alphanumeric


_COUNTRY_CODE = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_OPENS = r"(?<![\w+]|\d[.-])"
_CLOSES = r"(?!\w|[.-]\d)"
_CREDENTIAL_PREFIX = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_DIGITS = r"\p{Nd}\p{Nd}"

# When matches overlap, the earlier pattern takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "@",
        r"(?<!\w)\w[\w.+%-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24}(?!\w)",
        str.lower,
    ),
    EntityPattern(
        "credential",
        f"(?i:{_CREDENTIAL_PREFIX})",
        rf"(?i){_CREDENTIAL_PREFIX}\K[a-z0-9+/_.=-]{{5,}}[a-z0-9=]",
        _parse_credential,
    ),
    EntityPattern("credential", "AKIA", r"\bAKIA[A-Z0-9]{16,}", str),
    EntityPattern(
        "iban",
        "[A-Z][A-Z][0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _parse_iban,
    ),
    EntityPattern("national_id", "(?i:nik)[ :=]", r"(?i)\bnik[ :=]{1,4}\K\d{16}\b"),
    EntityPattern("ssn", _DIGITS, rf"{_OPENS}\d{{3}}-\d\d-\d{{4}}{_CLOSES}"),
    EntityPattern(
        "card",
        _DIGITS,
        _OPENS + r"(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}|\d{6})\1\d{4,5})" + _CLOSES,
        _parse_card_number,
    ),
    EntityPattern(
        "ipv4",
        r"[0-9]\.[0-9]",
        r"(?<!\w|\d\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.\d)",
        _parse_ip_address,
    ),
    EntityPattern(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}(?![\w:])",
        _parse_ip_address,
    ),
    EntityPattern(
        "phone",
        _DIGITS,
        rf"{_OPENS}(?:\+?1[ .-]?)?\K(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{_CLOSES}",
    ),
    EntityPattern(
        "phone",
        _DIGITS,
        rf"{_OPENS}\+{_COUNTRY_CODE}[ .-]?(?:\(0\) ?)?\K\(?\d(?:\)?[ .-]?\d){{6,10}}{_CLOSES}",
    ),
    EntityPattern(
        "phone",
        _DIGITS,
        rf"{_OPENS}0\K[1-9](?:\d{{1,3}}[ /-]\d{{3,4}}[ -]?\d{{3,4}}|(?:[ .]\d\d){{4}}){_CLOSES}",
    ),
)

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in (FEMALE, MALE)
    for name in script.names[kind].split()
}

_TITLES = {
    title: kind
    for script in SCRIPTS.values()
    for kind, titles in script.titles.items()
    for title in titles.split()
}
_TITLE = "|".join(_TITLES)
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b"
_PERSON_HINT = rf"(?:(?:{_TITLE})\.?|\p{{Lu}}\p{{Ll}}+) \p{{Lu}}"
_PERSON = (
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?!(?:{_TITLE})\b)(?P<given>{_NAME}) )?|(?:(?P<given>\L<known>) ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?(?!(?:{_TITLE})\b)(?P<family>{_NAME})"
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}\b)")


class PiiDetector:
    """Detects entities matching the patterns in ``shapes``, and names starting with a title or known given name.

    ``given_names`` maps each known given name to `FEMALE` or `MALE`.
    """

    def __init__(
        self,
        shapes: Sequence[EntityPattern] = ENTITY_PATTERNS,
        given_names: Mapping[str, str] = GIVEN_NAMES,
    ) -> None:
        self._shapes = [(entity, regex.compile(entity.pattern)) for entity in shapes]
        self._hints = sorted({entity.hint for entity in shapes} | {_PERSON_HINT})
        self._genders = {name.lower(): gender for name, gender in given_names.items()}
        self._person = regex.compile(
            _PERSON, known=[name.title() for name in self._genders]
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
        """Yield ``(index, text, mentions)`` for each text containing PII. Mentions are sorted and never overlap."""
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, "|".join(self._hints))
        )
        candidates = texts.take(candidate_indices)
        hint_matches = {
            hint: pc.match_substring_regex(candidates, hint).to_pylist()
            for hint in self._hints
        }
        for i, (index, text) in enumerate(
            zip(candidate_indices.to_pylist(), candidates.to_pylist())
        ):
            covered, mentions = np.zeros(len(text), bool), []
            for mention in self._claims(
                text, {hint for hint in hint_matches if hint_matches[hint][i]}
            ):
                if not covered[mention.start : mention.end].any():
                    covered[mention.start : mention.end] = True
                    mentions.append(mention)
            if mentions:
                yield index, text, sorted(mentions)

    def _claims(self, text: str, hints: set[str]) -> Iterator[Mention]:
        for entity, pattern in self._shapes:
            for match in pattern.finditer(text) if entity.hint in hints else ():
                if value := entity.read(match[0]):
                    yield Mention(*match.span(), entity.kind, value)
        if _PERSON_HINT in hints and (kind_by_name := self._people(text)):
            for word in _CAPITALISED.finditer(text):
                if kind := kind_by_name.get(name := word[0].lower()):
                    yield Mention(
                        *word.span(),
                        kind,
                        to_masculine(name) if kind == FAMILY else name,
                    )

    def _people(self, text: str) -> dict[str, str]:
        """Map each detected name to its kind. All its occurrences in the text are treated as the same person."""
        kind_by_name: dict[str, str] = {}
        for match in self._person.finditer(text):
            for given_name in map(str.lower, match.captures("given")):
                kind_by_name.setdefault(
                    given_name,
                    self._genders.get(given_name) or _TITLES.get(match["title"], GIVEN),
                )
            last_name = match["family"].lower()
            # A known given name alone after a title, as in "Ibu Siti", is still classified as a given name.
            kind_by_name.setdefault(
                last_name,
                FAMILY if match["given"] else self._genders.get(last_name, FAMILY),
            )
        return kind_by_name
