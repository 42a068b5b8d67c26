"""Keyed, format-preserving surrogate values for PII."""

from __future__ import annotations

import hmac
import random
import string

# After this many failed attempts, the format is considered exhausted and the surrogate grows by one character.
ATTEMPTS_PER_LENGTH = 8

# Each character is replaced by one from the same class: digits, or the vowels or consonants of a script. The second
# string in each pair lists additional members that are replaced but never used as replacements.
_CHAR_CLASSES = (
    (string.digits, ""),
    ("aeiou", "yàáâãäåæèéêëìíîïòóôõöøùúûüýąęěőůű"),
    ("bcdfghjklmnprstvwz", "qxçñßćčďłńňřśšťźżž"),
    ("аеиоуя", "ёыэюіїє"),
    ("бвгдзклмнпрстфхчш", "жйцщъьґ"),
    ("αεηιουω", "άέήίόύώϊϋ"),
    ("βγδζθκλμνπρστφχ", "ξψς"),
)
_CLASS_BY_CHAR = {
    char: alphabet
    for alphabet, extra_chars in _CHAR_CLASSES
    for char in alphabet + extra_chars
}
_HEX_CLASS_BY_CHAR = {
    char: alphabet for alphabet in (string.digits, "abcdef") for char in alphabet
}


def draw(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for an entity in canonical form, deterministic given ``key`` and ``attempt``."""
    rng = random.Random(_hmac_digest(key, kind, value, str(attempt)))
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "ipv4":
        return ".".join(
            _random_octet(rng, len(octet) + extra_length) for octet in value.split(".")
        )
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_chars(rng, address + address[-1] * extra_length)}.{tld}"
    if kind == "iban":
        account = _randomize_chars(rng, value[4:] + "0" * extra_length)
        numeric_iban = int(
            "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
        )
        return f"{value[:2]}{98 - numeric_iban % 97:02d}{account}"
    if kind == "card":
        # Keep the first digit (the card network). The check digit preserves the Luhn remainder, valid or not.
        body = value[0] + _randomize_chars(rng, value[1:-1] + "0" * extra_length)
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    return _randomize_chars(
        rng,
        value + value[-1] * extra_length,
        is_hex=kind in ("secret", "ipv6") and _is_hex(value),
    )


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Apply the separators and casing of the ``original`` mention to a canonical surrogate."""
    if kind in ("card", "phone", "ssn", "iban"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    upper_positions = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        char.upper() if i in upper_positions else char
        for i, char in enumerate(surrogate)
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _hmac_digest(key: bytes, *parts: str) -> bytes:
    return hmac.digest(key, "\0".join(parts).encode(), "sha256")


def _is_hex(value: str) -> bool:
    return all(char in string.hexdigits or not char.isalnum() for char in value)


def _random_octet(rng: random.Random, n_digits: int) -> str:
    """Return a random octet of ``n_digits``. As retries raise that past 3, allow any octet, then values above 255."""
    fallback_range = (0, 255 if n_digits < 10 else 2**n_digits)
    return str(
        rng.randint(
            *{1: (1, 9), 2: (10, 99), 3: (100, 254)}.get(n_digits, fallback_range)
        )
    )


def _randomize_chars(rng: random.Random, value: str, is_hex: bool = False) -> str:
    """Randomize letters and digits, preserving class and case. Other scripts sample from their own code point block."""
    classes = _HEX_CLASS_BY_CHAR if is_hex else _CLASS_BY_CHAR
    output_chars = []
    for char in value:
        if not char.isalnum():
            output_chars.append(char)
            continue
        block = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
        candidates = (
            classes.get(char.lower())
            or [c for c in block if c.isalnum() and not c.isupper()]
            or [char]
        )
        replacement = rng.choice(candidates)
        output_chars.append(replacement.upper() if char.isupper() else replacement)
    return "".join(output_chars)
