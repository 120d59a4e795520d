"""Pre-tokenization for byte-level BPE, compatible with tiktoken.

tiktoken recognises the letters and digits of Unicode 16, while the `regex` package also recognises
those of later versions. The two must agree, or text containing newer characters would be tokenized
differently.
"""

import re
from collections.abc import Iterable

import regex

# Standard byte-level BPE split pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16, in hexadecimal.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Longer texts are split lazily, which is slower but avoids holding duplicate pieces in memory.
_MAX_SPLIT_CHUNK_LENGTH = 1 << 20
# A noncharacter, guaranteed to stay unassigned in every Unicode version.
_UNASSIGNED_CHAR = "﷐"


def _parse_character_range(code_points: str) -> str:
    return "-".join(chr(int(bound, 16)) for bound in code_points.split("-"))


_NEWER_CHAR_RANGES = list(map(_parse_character_range, NEWER_UNICODE_RANGES.split()))
_NEWER_CHAR_RE = re.compile(f"[{''.join(_NEWER_CHAR_RANGES)}]")
# Ranges outside the BMP are checked sequentially, so the prefilter merges them into one range.
_NEWER_BMP_RANGES = "".join(
    char_range for char_range in _NEWER_CHAR_RANGES if char_range < "\U00010000"
)
_NEWER_CHAR_PREFILTER_RE = re.compile(f"[{_NEWER_BMP_RANGES}\U00010000-\U0010ffff]")


class PreTokenizer:
    """Regex splitter that treats letters and digits added after Unicode 16 as unassigned."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError(
                "a piece is a whole match, so the pattern's groups must be (?:...)"
            )

    def split(self, text: str) -> Iterable[str]:
        """Split the text into pieces, preserving their order."""
        masked_text, num_masked = text, 0
        if not text.isascii() and _NEWER_CHAR_PREFILTER_RE.search(text):
            masked_text, num_masked = _NEWER_CHAR_RE.subn(_UNASSIGNED_CHAR, text)
        if not num_masked and len(text) <= _MAX_SPLIT_CHUNK_LENGTH:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(masked_text, concurrent=False)
        return (text[match.start() : match.end()] for match in matches)
