"""Column expressions for rendering and parsing the chat template.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

In message texts and role names, backslashes are doubled and control strings are escaped with a
backslash after their first character. Escaping is lossless, and no text can open or close a turn.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

ASSISTANT = "assistant"

BOS_TOKEN = "<s>"
# Opening and closing delimiters per role. Any other role is written by name, using the tags below.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"

_CLOSING_DELIMITERS = [*(closer for _, closer in ROLE_DELIMITERS.values()), TURN_CLOSE]
_OPENING_DELIMITERS = [opener for opener, _ in ROLE_DELIMITERS.values() if opener]
CONTROL_STRINGS = [
    BOS_TOKEN,
    ROLE_OPEN,
    ROLE_CLOSE,
    *_OPENING_DELIMITERS,
    *_CLOSING_DELIMITERS,
]

_TEXT_BLOCK_SIZE = 1024


def _build_match_start_pattern(strings: list[str]) -> str:
    """Build a regex that matches the first character of an occurrence of any of the strings.

    The leading character class rejects most positions before any full string is tried.
    """
    first_chars = "".join(sorted({re.escape(string[0]) for string in strings}))
    return f"[{first_chars}](?<=(?={'|'.join(map(re.escape, strings))}).)"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how or where `func` references it."""
    return transform(array(value), func)[0]


def escape(text: Column) -> Column:
    """Escape `text` so that it contains no control strings."""
    backslashes_escaped = replace(text, lit("\\"), lit("\\\\"))
    return regexp_replace(
        backslashes_escaped, _build_match_start_pattern(CONTROL_STRINGS), r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _delimiter_for_role(role: Column, index: int, default: Column) -> Column:
    role_cases = (
        when(role == name, delimiters[index])
        for name, delimiters in ROLE_DELIMITERS.items()
    )
    return coalesce(*role_cases, default)


def opening_delimiter(role: Column) -> Column:
    """Return the delimiter that opens a turn for `role`."""
    return _delimiter_for_role(
        role, 0, concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))
    )


def closing_delimiter(role: Column) -> Column:
    """Return the delimiter that closes a turn for `role`."""
    return _delimiter_for_role(role, 1, lit(TURN_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of `role` and `text` structs, one per turn."""
    suffix_pattern = "|".join(re.escape(closer[1:]) for closer in _CLOSING_DELIMITERS)
    parts = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)),
        f"{_build_match_start_pattern(_CLOSING_DELIMITERS)}(?:{suffix_pattern})",
    )
    # Drop the empty element after the last closing delimiter.
    raw_turns = _evaluate_once(parts, lambda parts: F.slice(parts, 1, size(parts) - 1))

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        def strip_prefix(prefix: str) -> Column:
            return substr(raw_turn, lit(len(prefix) + 1))

        role_name, text = (
            split_part(strip_prefix(ROLE_OPEN), lit(ROLE_CLOSE), lit(n)) for n in (1, 2)
        )
        parsed = when(
            raw_turn.startswith(ROLE_OPEN), build_turn(unescape(role_name), text)
        )
        for role, (opener, _) in ROLE_DELIMITERS.items():
            if opener:
                parsed = parsed.when(
                    raw_turn.startswith(opener),
                    build_turn(lit(role), strip_prefix(opener)),
                )
        return parsed.otherwise(build_turn(lit(ASSISTANT), raw_turn))

    return transform(raw_turns, parse_turn)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask.

    Seeking to a code point scans all preceding text, so spans are looked up in fixed-size blocks.
    """

    def concat_spans(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_block, last_block = (
                floor(offset / _TEXT_BLOCK_SIZE)
                for offset in (span.start, span.start + span.length)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substr(block_text, span.start % _TEXT_BLOCK_SIZE + 1, span.length)

        return array_join(transform(loss_spans, extract_span), "")

    blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}"), 0)
    return unescape(_evaluate_once(blocks, concat_spans))
