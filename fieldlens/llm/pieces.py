"""Pre-tokenization: split text into the pieces a tokenizer encodes separately, using Unicode 16 character classes.

Token ids depend on which characters are classified as letters and digits. tiktoken uses Unicode 16, while the
``regex`` package tracks later versions, so newer characters are masked with an unassigned code point before matching.
"""

from __future__ import annotations

import re

import regex

# Code points classified as letters or numbers only after Unicode 16.
NEW_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEW_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NONCHARACTER = "￿"
_NEW_UNICODE_RANGES = sorted(
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in f"{NEW_UNICODE_LETTERS} {NEW_UNICODE_NUMBERS}".split()
)
# The leading range is a cheap prefilter that lets Latin, Greek and Cyrillic text skip the long list of ranges.
_NEW_UNICODE_PATTERN = re.compile(
    f"[{_NEW_UNICODE_RANGES[0][0]}-\U0010ffff](?<=[{''.join(_NEW_UNICODE_RANGES)}])"
)


def pretokenize(pattern: regex.Pattern, text: str) -> list[str]:
    """Return all matches of ``pattern`` in ``text``, in order."""
    if text.isascii() or not _NEW_UNICODE_PATTERN.search(text):
        return pattern.findall(text)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(_NEW_UNICODE_PATTERN.sub(_NONCHARACTER, text))
    ]
