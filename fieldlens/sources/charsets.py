"""Character encoding detection for files without a BOM, using one byte-bigram model per candidate encoding.

A single aggregation counts character bigrams in sample text of the expected languages. For a code page, the cost of a
byte bigram is the negative log-probability, in bits, of the character bigram it decodes to. Unseen bigrams back off to
character classes: words stay in one script, and uppercase rarely follows lowercase. UTF-8 and UTF-16 are detected by
their structure, and encodings such as Shift-JIS by character frequencies in the sample. A whole file is scored from its
byte-bigram histogram, and the lowest-cost encoding is chosen. Costs are additive, so splits can be scored in parallel.
"""

from __future__ import annotations

import codecs
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

# Ties, as for plain ASCII, resolve to the earliest entry. Other code pages and multi-byte encodings may be added.
ENCODINGS = (
    "utf-8",
    "utf-16-le",
    "utf-16-be",
    "windows-1251",
    "koi8-r",
    "cp866",
    "iso-8859-1",
)
# Cost in bits of invalid text, such as a NUL or a malformed sequence. One occurrence does not rule out an encoding.
INVALID_PAIR_COST = 30.0
# Bigrams cannot detect too many consecutive continuation bytes, so UTF-8 gets this penalty per undecodable byte.
UNDECODABLE_PENALTY = 8
# Smoothing: observed frequencies get a weight of at most MAX_TRUST, and half of that at HALF_TRUST_PAIRS bigrams.
HALF_TRUST_PAIRS, MAX_TRUST = 20, 0.8
# Assumed probability that a character in a multi-byte encoding is followed by ASCII.
ASCII_SHARE = 0.3
# Costs are summed as fixed-point integers at this scale, so ties do not depend on summation order.
COST_UNITS_PER_BIT = 1024
# Prepended to a file before scoring so that its first character is treated as the start of a word.
FILE_START_BYTES = b"\n\n"

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_BREAK, _PUNCTUATION, _SYMBOL, _CONTROL = (
    ("", category) for category in ("break", "punctuation", "symbol", "control")
)


@dataclass(frozen=True)
class ByteBigramModels:
    """Byte-bigram ``costs`` for each encoding, for bigrams starting at even and at odd offsets."""

    encodings: Sequence[str]
    costs: np.ndarray

    @classmethod
    def fit(
        cls, sample_df: DataFrame, text_col: str, encodings: Sequence[str] = ENCODINGS
    ) -> ByteBigramModels:
        """Fit the models on all rows of ``text_col``. An empty sample leaves only the character-class priors."""
        legacy_encodings = [
            name for name in encodings if name not in _BOM_ENCODINGS.values()
        ]
        code_pages = {
            name: page
            for name in legacy_encodings
            if len(page := bytes(range(256)).decode(name, "replace")) == 256
        }
        multi_byte_encodings = [
            name for name in legacy_encodings if name not in code_pages
        ]
        if unsupported := [
            name for name in multi_byte_encodings if not _is_ascii_compatible(name)
        ]:
            raise ValueError(
                f"{unsupported} are not single-byte, not stateless extensions of ASCII and not in {ENCODINGS}"
            )
        char_counts = (
            _count_characters(sample_df, text_col) if multi_byte_encodings else None
        )
        alphabet = sorted(
            {
                " ",
                _REPLACEMENT_CHAR,
                *map(_normalize_character, "".join(code_pages.values())),
            }
        )
        bigram_costs = _compute_bigram_costs(
            alphabet, _count_bigrams(sample_df, text_col, alphabet)
        )

        def build_costs(name: str) -> list[np.ndarray]:
            if name.startswith("utf-16"):
                unit_costs = _utf16_code_unit_costs(alphabet).reshape(256, 256)
                return [
                    unit_costs.T if name.endswith("le") else unit_costs,
                    np.zeros_like(unit_costs),
                ]
            if name in multi_byte_encodings:
                return [_multi_byte_costs(name, char_counts)] * 2
            return [
                (
                    _code_page_costs(code_pages[name], alphabet, bigram_costs)
                    if name in code_pages
                    else _utf8_costs()
                )
            ] * 2

        return cls(
            tuple(encodings),
            np.array(list(map(build_costs, encodings)), np.float16).reshape(
                len(encodings), -1
            ),
        )

    def decode(self, content: bytes) -> tuple[str, str]:
        """Return the most likely encoding and the decoded text. A BOM takes precedence and is stripped."""
        if encoding := detect_bom_encoding(content):
            return encoding, content.decode(encoding, "replace")[1:]
        encoding = self.encodings[
            self.cost(FILE_START_BYTES + content + b"\n")[0].argmin()
        ]
        return encoding, content.decode(encoding, "replace")

    def cost(self, content: bytes) -> np.ndarray:
        """Return the cost of ``content`` per encoding: one row for an even start offset and one for an odd one."""
        bigrams = (
            np.frombuffer(content, ">u2", (len(content) - offset) // 2, offset)
            for offset in (0, 1)
        )
        counts = np.concatenate(
            [np.bincount(codes, minlength=1 << 16) for codes in bigrams]
        )
        observed = np.flatnonzero(counts)
        bigram_costs = np.array(
            [self.costs[:, observed], self.costs[:, observed ^ (1 << 16)]], float
        )
        n_undecodable = len(content) - len(content.decode("utf-8", "ignore").encode())
        penalties = [
            COST_UNITS_PER_BIT * UNDECODABLE_PENALTY * n_undecodable * (name == "utf-8")
            for name in self.encodings
        ]
        return (
            np.rint(COST_UNITS_PER_BIT * bigram_costs).astype(np.int64)
            @ counts[observed]
            + penalties
        )


def detect_bom_encoding(content: bytes) -> str | None:
    """Return the encoding indicated by a leading byte-order mark (BOM), or ``None`` if there is none."""
    return next(
        (
            encoding
            for bom, encoding in _BOM_ENCODINGS.items()
            if content.startswith(bom)
        ),
        None,
    )


def _is_ascii_compatible(encoding: str) -> bool:
    """Return whether the encoding is a stateless extension of ASCII."""
    return "a\n日日".encode(encoding, "ignore") == b"a\n" + 2 * "日".encode(
        encoding, "ignore"
    )


def _count_characters(sample_df: DataFrame, text_col: str) -> np.ndarray:
    """Count the occurrences of each non-ASCII code point in the Basic Multilingual Plane."""
    characters = explode(
        regexp_extract_all(text_col, lit(r"[\x{80}-\x{d7ff}\x{e000}-\x{ffff}]"), 0)
    )
    counts = np.zeros(1 << 16)
    for character, n in (
        sample_df.select(characters.alias("character"))
        .groupBy("character")
        .count()
        .collect()
    ):
        counts[ord(character)] = n
    return counts


def _count_bigrams(
    sample_df: DataFrame, text_col: str, alphabet: Sequence[str]
) -> np.ndarray:
    """Count character bigrams. Characters outside ``alphabet`` share a placeholder to bound the number of groups."""
    normalized = regexp_replace(
        concat(lit(" "), text_col, lit(" ")), r"[\p{ASCII}&&[^A-Za-z]]+", " "
    )
    known_chars = "".join(rf"\x{{{ord(character):x}}}" for character in alphabet)
    bigrams = regexp_extract_all(
        regexp_replace(normalized, f"[^{known_chars}]", _REPLACEMENT_CHAR),
        lit("(?s)(?=(..))"),
        1,
    )
    counts = np.zeros((len(alphabet),) * 2)
    char_index = {character: i for i, character in enumerate(alphabet)}
    for (first, second), n in (
        sample_df.select(explode(bigrams).alias("pair"))
        .groupBy("pair")
        .count()
        .collect()
    ):
        counts[char_index[first], char_index[second]] = (
            0 if _REPLACEMENT_CHAR in (first, second) else n
        )
    return counts


def _normalize_character(character: str) -> str:
    """Map ASCII word separators to a space and return other characters unchanged."""
    return " " if _classify_character(character) == _BREAK else character


def _classify_character(character: str) -> tuple[str, str]:
    """Return a character's ``(script, category)``. ASCII counts as its own script, and non-letters have none."""
    category = unicodedata.category(character)
    if (
        character == _REPLACEMENT_CHAR
        or category[0] == "C"
        and character not in "\t\r\n"
    ):
        return _CONTROL
    if category[0] == "L" and "LETTER" in unicodedata.name(character, ""):
        return (
            "ASCII" if character.isascii() else unicodedata.name(character).split()[0]
        ), category
    return (
        _BREAK
        if character.isascii()
        else _PUNCTUATION if category[0] in "PZ" else _SYMBOL
    )


def _transition_prior(first: tuple[str, str], second: tuple[str, str]) -> float:
    """Return the language-independent prior weight of character class ``second`` following ``first``."""
    if not second[0]:
        return {_BREAK: 0.3, _PUNCTUATION: 0.01, _SYMBOL: 0.001, _CONTROL: 1e-9}[second]
    same_script = (
        not first[0]
        or first[0] == second[0]
        or {first[0], second[0]} == {"ASCII", "LATIN"}
    )
    case_weight = (
        {"Ll": 0.005, "Lu": 0.15}.get(first[1], 1.0) if second[1] == "Lu" else 1.0
    )
    return (
        (1.0 if same_script else 0.001)
        * case_weight
        * (0.05 if second[0] == "LATIN" else 1.0)
    )


def _compute_bigram_costs(alphabet: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Compute character-bigram costs from ``counts``, backing off to character-class counts and then to the priors."""
    classes = sorted(set(map(_classify_character, alphabet)))
    membership = np.array(
        [
            [_classify_character(character) == char_class for character in alphabet]
            for char_class in classes
        ],
        float,
    )
    priors = np.array(
        [[_transition_prior(first, second) for second in classes] for first in classes]
    )
    transition_probs = _smooth_counts(membership @ counts @ membership.T, priors)
    emission_probs = _smooth_counts(membership * counts.sum(axis=0), membership)
    return np.minimum(
        -np.log2(
            _smooth_counts(counts, membership.T @ transition_probs @ emission_probs)
        ),
        INVALID_PAIR_COST,
    )


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Convert each row of ``counts`` to probabilities, interpolating with ``prior`` according to its sample size."""
    observed = (
        MAX_TRUST * counts / (counts.sum(axis=1, keepdims=True) + HALF_TRUST_PAIRS)
    )
    return observed + (1 - observed.sum(axis=1, keepdims=True)) * prior / prior.sum(
        axis=1, keepdims=True
    )


def _code_page_costs(
    code_page: str, alphabet: Sequence[str], bigram_costs: np.ndarray
) -> np.ndarray:
    indices = [
        alphabet.index(_normalize_character(character)) for character in code_page
    ]
    is_ascii = np.array(
        [
            character.isascii() and _classify_character(character) != _CONTROL
            for character in code_page
        ]
    )
    # Plain ASCII has zero cost: all candidates decode it identically, and the sample may lack a file's numbers and headers.
    return np.where(
        is_ascii & is_ascii[:, None], 0.0, bigram_costs[np.ix_(indices, indices)]
    )


def _multi_byte_costs(encoding: str, counts: np.ndarray) -> np.ndarray:
    """Compute byte-bigram costs for a multi-byte encoding, assuming characters are distributed as in ``counts``."""
    codes = {
        point: code
        for point in range(0x80, len(counts))
        if (code := chr(point).encode(encoding, "ignore"))
    }
    char_counts = counts[list(codes)]
    lead_bytes = np.array([code[0] for code in codes.values()])
    # Common characters share lead bytes in these encodings, so unseen characters back off to their lead byte's mean count.
    lead_means = (
        np.bincount(lead_bytes, char_counts)[lead_bytes]
        / np.bincount(lead_bytes)[lead_bytes]
    )
    char_probs = (1 - ASCII_SHARE) * _smooth_counts(
        char_counts[None], _smooth_counts(lead_means[None], np.ones((1, len(codes))))
    )[0]

    intra_char_probs = np.zeros((256, 256))
    start_probs = np.zeros(256)
    end_probs = np.zeros(256)
    is_ascii = _plain_ascii_mask()
    for code, prob in zip(codes.values(), char_probs, strict=True):
        start_probs[code[0]] += prob
        end_probs[code[-1]] += prob
        for bigram in pairwise(code):
            intra_char_probs[bigram] += prob
    # As with the code pages, the choice among ASCII characters adds no cost.
    start_probs[is_ascii] = ASCII_SHARE
    end_probs[is_ascii] += ASCII_SHARE / is_ascii.sum()
    byte_totals = intra_char_probs.sum(axis=1) + end_probs
    transition_probs = (intra_char_probs + np.outer(end_probs, start_probs)) / np.where(
        byte_totals > 0, byte_totals, 1
    )[:, None]
    return np.where(
        is_ascii & is_ascii[:, None],
        0.0,
        -np.log2(np.maximum(transition_probs, 2**-INVALID_PAIR_COST)),
    )


def _plain_ascii_mask() -> np.ndarray:
    return np.array(
        [
            code < 0x80 and _classify_character(chr(code)) != _CONTROL
            for code in range(256)
        ]
    )


def _utf8_costs() -> np.ndarray:
    byte = np.arange(256)
    is_ascii = _plain_ascii_mask()
    is_continuation = (byte >= 0x80) & (byte <= 0xBF)
    is_lead = (byte >= 0xC2) & (byte <= 0xF4)
    is_valid = np.outer(byte <= 0xBF, is_ascii | is_lead) | np.outer(
        is_lead | is_continuation, is_continuation
    )
    return np.where(is_valid, np.where(is_continuation, 4.0, 0.0), INVALID_PAIR_COST)


def _utf16_code_unit_costs(alphabet: Sequence[str]) -> np.ndarray:
    """Compute UTF-16 code unit costs. Any two bytes form a unit, so only ASCII and ``alphabet`` get a low cost."""
    categories = np.array([unicodedata.category(chr(unit)) for unit in range(1 << 16)])
    costs = np.where(np.isin(categories, ("Cc", "Cn", "Co")), INVALID_PAIR_COST, 18.0)
    costs[
        [
            ord(character)
            for character in alphabet
            if _classify_character(character) != _CONTROL
        ]
    ] = 6.0
    costs[
        [code for code in range(0x80) if _classify_character(chr(code)) != _CONTROL]
    ] = 0.0
    return costs
