"""Generate keyed PII surrogates that preserve the original's type, gender, script and format."""

from __future__ import annotations

import hmac
import ipaddress
import string
from random import Random

from growthmart.llm.person_names import (
    FAMILY,
    FEMALE,
    GIVEN,
    MALE,
    SCRIPTS,
    to_feminine,
    generate_name,
    script_name,
)
from growthmart.llm.personal_data import Mention, iban_checksum, luhn_checksum

_NAMES = (FEMALE, MALE, GIVEN, FAMILY)
# After this many collisions, treat the format as saturated and allow a surrogate longer than the original.
_ATTEMPTS_PER_FORMAT = 8
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's surrogate for the given attempt. Without the key, it reveals only the value's format."""
    rng = Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    extra_length = attempt // _ATTEMPTS_PER_FORMAT
    match kind:
        case "email":
            address, dot, tld = value.rpartition(".")
            return (
                _randomize_characters(
                    address.replace("@", "0" * extra_length + "@"), rng
                )
                + dot
                + tld
            )
        case "ipv4":
            return ".".join(
                str(rng.choice(range(256) if extra_length else _OCTETS[len(octet)]))
                for octet in value.split(".")
            )
        case "ipv6":
            prefix, *groups = value.split(":")
            random_groups = [
                group
                and f"{rng.randrange(1, 16 ** min(len(group) + extra_length, 4)):x}"
                for group in groups
            ]
            fallback_address = int(ipaddress.ip_address(value)) ^ rng.getrandbits(112)
            return ipaddress.IPv6Address(
                fallback_address
                if extra_length > 1
                else ":".join([prefix, *random_groups])
            ).compressed
        case "credential":
            prefix = "AKIA" if value.startswith("AKIA") else ""
            return prefix + _randomize_secret(
                value.removeprefix(prefix) + "0" * extra_length, rng
            )
        case "card":
            body = value[0] + _randomize_characters(value[1:-1], rng)
            return f"{body}{-luhn_checksum(body + '0') % 10}"
        case "iban":
            account = _randomize_characters(value[4:], rng)
            return f"{value[:2]}{98 - iban_checksum(value[:2] + '00' + account):02d}{account}"
        case _ if kind in _NAMES:
            return generate_name(kind, value, rng, attempt)
        case _:
            return rng.choice("2345678") + _randomize_characters(
                value[1:] + "0" * extra_length, rng
            )


def match_mention_format(surrogate: str, mention: Mention, original: str) -> str:
    """Format a surrogate to match the mention's case, inflection, separators and digit script."""
    if mention.kind == "credential":
        return surrogate
    if mention.kind in _NAMES:
        name = (
            to_feminine(surrogate) if mention.value != original.lower() else surrogate
        )
        return name.upper() if original.isupper() else name.capitalize()
    if mention.kind in ("email", "ipv4", "ipv6"):
        cased_chars = (
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, original.ljust(len(surrogate)))
        )
        return surrogate.upper() if original.isupper() else "".join(cased_chars)
    new_chars = iter(surrogate.upper())
    return "".join(
        [
            _match_digit_script(next(new_chars), old) if old.isalnum() else old
            for old in original
        ]
    ) + "".join(new_chars)


def _match_digit_script(new: str, old: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )


def _randomize_secret(secret: str, rng: Random) -> str:
    """Resample alphanumerics from the secret's full alphabet, since preserving digit positions would leak information."""
    charset = (
        string.hexdigits
        if set(secret) <= set(string.hexdigits + "-")
        else string.ascii_letters + string.digits
    )
    class_checks = [
        check
        for check in (str.islower, str.isupper, str.isdigit)
        if any(map(check, secret))
    ]
    alphabet = [
        character
        for character in charset
        if any(check(character) for check in class_checks)
    ]
    return "".join(
        rng.choice(alphabet) if character.isalnum() else character
        for character in secret
    )


def _randomize_characters(text: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_alphabet(character)) for character in text)


def _replacement_alphabet(character: str) -> str:
    """Return same-script replacements: digits, or letters (vowels or consonants if known). Other characters map to themselves."""
    if character.isdecimal():
        return "".join(_match_digit_script(digit, character) for digit in string.digits)
    if not character.isalpha():
        return character
    name = script_name(character)
    if script := SCRIPTS.get(name):
        return script.vowels if character in script.vowels else script.consonants
    block_chars = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        candidate.lower()
        for candidate in block_chars
        if candidate.isalpha() and script_name(candidate) == name
    )
