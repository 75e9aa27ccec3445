"""Letter sets, which define the initials to count and the bucket that each one maps to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from types import MappingProxyType

# The initials counted by default, in bucket order.
DEFAULT_LETTERS = "mnopq"
# Token delimiters: space, tab, line feed, carriage return and form feed.
DELIMITERS = " \t\n\r\f"

# Unicode has cased letters in its first two planes only.
_CASED_CODE_POINTS = range(0x20000)


def get_letter_set_error(letters: str | None) -> str | None:
    """Return the validation error for ``letters``, or None if it is a valid letter set."""
    if not letters:
        return "has no letters"
    if len(set(letters)) < len(letters):
        return "repeats a letter"
    if any(letter in DELIMITERS for letter in letters):
        return "holds a token delimiter"
    if any(letter.lower() != letter for letter in letters):
        return "holds a capital"
    return None


@cache
def bucket_table(letters: str) -> Mapping[str, int]:
    """Map every character that can start a word, uppercase or lowercase, to its bucket number."""
    if error := get_letter_set_error(letters):
        raise ValueError(f"The letter set {letters!r} {error}")
    lowercase = {letter: bucket for bucket, letter in enumerate(letters)}
    uppercase = {
        char: lowercase[lower]
        for char, lower in _build_lowercase_map().items()
        if lower in lowercase
    }
    return MappingProxyType(lowercase | uppercase)


@cache
def _build_lowercase_map() -> dict[str, str]:
    """Map each character changed by lowercasing to the first character of its lowercase form."""
    return {
        char: char.lower()[0]
        for char in map(chr, _CASED_CODE_POINTS)
        if char.lower() != char
    }
