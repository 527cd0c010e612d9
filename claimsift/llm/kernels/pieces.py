"""Pre-tokenization of texts into pieces that BPE encodes independently, using Unicode 16 letters and digits.

This matches tiktoken. ``regex`` supports newer Unicode versions and would treat their new letters as parts of words.
"""

import re
from collections.abc import Iterable

import regex

# Code points assigned as letters or digits after Unicode 16.0.
NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NONCHARACTER = chr(0xFFFF)


def _compile_range_pattern(ranges: list[str]) -> re.Pattern:
    """Compile a regex for hex code point ranges. The leading class rejects most characters with one comparison."""
    spans = [
        "-".join(chr(int(endpoint, 16)) for endpoint in span.split("-"))
        for span in ranges
    ]
    return re.compile(f"[{min(spans)[0]}-\U0010ffff](?<=[{''.join(spans)}])")


_NEWER_UNICODE_PATTERN = _compile_range_pattern(
    [*NEWER_UNICODE_LETTERS.split(), *NEWER_UNICODE_DIGITS.split()]
)


def pretokenize(texts: Iterable[str], pattern: str) -> list[list[str]]:
    """Return each text's matches of ``pattern``, treating letters and digits newer than Unicode 16 as unassigned."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return compiled.findall(text)
        masked = _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return list(map(split, texts))
