"""PII detection in text: identifiers and addresses are matched by format, and person names by context."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fieldlens.llm.names import GivenNames

# Honorifics. A capitalised word that follows one is treated as a surname.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora|господин|госпожа"

# Particles that can appear between name parts. They are left unchanged in the text.
_PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|la|le|los|ter|van|von|zu"
# Maximum number of parts in a name, excluding titles, initials and particles.
_MAX_NAME_PARTS = 5

# Surname suffixes that mark gender or grammatical case. They are left unchanged; the stem identifies the surname.
GENDERED_SUFFIX_PATTERN = (
    r"(?<=..)(?:(?:[оеё]в|[иы]н)(?:а|у|е|ым|ой)?|[сц]к(?:ий|ая|ого|ой|ому|ую|им)"
    r"|[oe]va?|[sc]k[ia]|ová|[οόηήαά]ς|ο[υύ])$"
)
WORD_PATTERN = r"\p{L}+(?:['’-]\p{Lu}\p{L}+)*"

_HEXTET = "[0-9A-Fa-f]{1,4}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# PII kind -> (cheap prefilter that a line must match, full pattern whose only matched group captures the value).
# When matches overlap, the kind listed first takes precedence.
_PII_PATTERNS = {
    "secret": (
        r"(?i:key|token|secret|password|passwd)[\"']? ?[:=]|AKIA|gh[pousr]_|sk-",
        r"(?i:key|token|secret|password|passwd)[\"']? ?[:=] ?[\"']?((?=[\w+/-]*\d)[\w+/-]{8,})"
        r"|\bAKIA([0-9A-Z]{16})\b|\bgh[pousr]_(\w{36,})|\bsk-(\w{32,})",
    ),
    "email": (
        r"@",
        r"(?<![\w.%+'-])[.%+'-]*+(\w[\w.%+'-]*+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})",
    ),
    "iban": (
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ),
    "ipv4": (
        r"\d\.\d+\.\d+\.\d",
        rf"(?a)(?<!\d)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)",
    ),
    "ipv6": (
        rf"(?::{_HEXTET}){{7}}|{_HEXTET}::{_HEXTET}",
        rf"(?<![\w:])((?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?=[A-Fa-f:]*\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})(?![\w:])",
    ),
    "card": (
        r"\d{4}[ -]?\d{4}[ -]?\d\d",
        r"(?a)(?<![\w+])(?<!\d\.)(\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\w)",
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
    "phone": (
        r"\+\d|\d{3}[ .-]\d{4}",
        r"(?a)(?<![\w+])(?:\+1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)"
        r"|(?<!\w)\+(?:[17]|\d\d\d(?=[ .-])|\d\d)[ .-]?((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11})(?!\d)",
    ),
}


class Mention(NamedTuple):
    """A character span ``[start, end)`` that refers to the entity ``(kind, value)``, with ``value`` canonicalized."""

    start: int
    end: int
    kind: str
    value: str


def canonicalize(kind: str, raw_value: str) -> str:
    """Return an entity's canonical form: strip separators from numbers and lowercase other values, except secrets."""
    if kind in ("card", "phone", "ssn", "iban"):
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()


def stem_surname(surname: str) -> str:
    """Strip the gender or grammatical case suffix from a surname, preserving capitalisation."""
    return regex.sub(GENDERED_SUFFIX_PATTERN, "", surname, flags=regex.IGNORECASE)


class EntityDetector:
    """Detects PII mentions in texts. Vectorized prefilters select the candidates to search with the full patterns."""

    def __init__(self, extra_names: Iterable[tuple[str, str]] = ()) -> None:
        self.given_names = GivenNames(extra_names)
        self._formats = {
            kind: (re.compile(prefilter), re.compile(pattern))
            for kind, (prefilter, pattern) in _PII_PATTERNS.items()
        }
        self._format_clue = "|".join(
            prefilter for prefilter, _ in _PII_PATTERNS.values()
        )
        title = rf"(?:{_TITLES}|{_TITLES.upper()})\.? "
        infix = rf"(?:\p{{Lu}}\. |(?:{_PARTICLES}) )*"
        self._name_clue = rf"(?:{title}|\p{{Lu}}\p{{L}}+ ){infix}\p{{Lu}}"
        self._word = regex.compile(
            rf"\b(?=\p{{Lu}}(?:\p{{L}}|['’]\p{{Lu}})){WORD_PATTERN}\b"
        )
        name_part = rf"(?!{title})(?P<part>{self._word.pattern})"
        self._run = regex.compile(
            rf"\b(?:(?P<title>(?:{title})+){infix})?{name_part}(?: {infix}{name_part})*"
        )

    def search(
        self, texts: pa.Array, known_surnames: Mapping[int, Iterable[str]] | None = None
    ) -> list[list[Mention]]:
        """Return each text's sorted, non-overlapping mentions. ``known_surnames`` maps row indices to surname stems."""
        known_surnames = known_surnames or {}
        mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
        for row_idx in _matching_indices(texts, self._format_clue):
            lines = pc.split_pattern(texts[row_idx], "\n").values
            line_offsets = np.concatenate(
                [[0], np.cumsum(pc.utf8_length(lines).to_numpy() + 1)]
            ).tolist()
            for line_idx in _matching_indices(lines, self._format_clue):
                mentions_by_row[row_idx] += self._formatted(
                    lines[line_idx].as_py(), line_offsets[line_idx]
                )
        for row_idx in {*_matching_indices(texts, self._name_clue), *known_surnames}:
            mentions_by_row[row_idx] += self._names(
                texts[row_idx].as_py(), set(known_surnames.get(row_idx, ()))
            )
        return [
            _remove_overlaps(mentions) if mentions else mentions
            for mentions in mentions_by_row
        ]

    def _formatted(self, line: str, offset: int) -> Iterator[Mention]:
        for kind, (prefilter, pattern) in self._formats.items():
            for match in pattern.finditer(line) if prefilter.search(line) else ():
                start, end = match.span(match.lastindex)
                yield Mention(
                    offset + start,
                    offset + end,
                    kind,
                    canonicalize(kind, line[start:end]),
                )

    def _names(self, text: str, surname_stems: set[str]) -> Iterator[Mention]:
        """Detect person names, then yield a mention for every occurrence of their parts in the text.

        A name is a sequence of capitalised words that follows a title, or that starts with a known given name and has
        at least one more part. The last part is treated as a surname, as is any part that is not a known given name.
        """
        lookup_name = self.given_names.name_of
        given_names = set()
        for match in self._run.finditer(text):
            parts = match.captures("part")
            start_idx = (
                0
                if match["title"]
                else next(
                    (i for i, part in enumerate(parts[:-1]) if lookup_name(part)), None
                )
            )
            if start_idx is not None:
                *leading_parts, last_part = parts[
                    start_idx : start_idx + _MAX_NAME_PARTS
                ]
                given_names.update(filter(None, map(lookup_name, leading_parts)))
                surname_stems.update(
                    stem_surname(part).lower()
                    for part in (last_part, *filterfalse(lookup_name, leading_parts))
                )
        for word in self._word.finditer(text) if surname_stems else ():
            if (name := lookup_name(word[0])) in given_names:
                yield Mention(*word.span(), "given_name", name)
            elif (stem := stem_surname(word[0])).lower() in surname_stems:
                yield Mention(
                    word.start(), word.start() + len(stem), "surname", stem.lower()
                )


def _matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    covered = bytearray(max(mention.end for mention in mentions))
    non_overlapping = []
    for mention in mentions:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            non_overlapping.append(mention)
    return sorted(non_overlapping)
