"""Column expressions that split text into lines, tokens and words.

A *token* is a maximal run of characters other than the five delimiters. Tokens are not normalized,
so ``me``, ``Me`` and ``me,`` are distinct. A *word* is a token whose initial is in the letter set
(case-insensitive), and its *bucket* is the index of that initial in the set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.letters import DEFAULT_LETTERS, bucket_table

TOKEN_CHAR = r"[^ \t\n\r\f]"


def lines(text: Column | str) -> Column:
    """Split text into an array of lines, including empty lines."""
    # Two literal replacements and a single-character split are much cheaper than a regex split.
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(normalized, "\n")


def tokens(text: Column | str) -> Column:
    """Split text into an ordered array of tokens. Returns null for null text."""
    return F.regexp_extract_all(text, F.lit(f"{TOKEN_CHAR}+"), 0)


def words(text: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """Extract an ordered array of words without materializing the other tokens."""
    initials = initials_pattern(letters)
    # Matching the initial before the lookbehind rejects most positions immediately.
    pattern = f"{initials}(?<!{TOKEN_CHAR}{initials}){TOKEN_CHAR}*"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def initials_pattern(letters: str = DEFAULT_LETTERS) -> str:
    """Build a regex character class that matches the first character of a word."""
    escaped_chars = (
        f"\\x{ord(char):02x}" if char.isascii() and not char.isalnum() else char
        for char in bucket_table(letters)
    )
    return f"[{''.join(escaped_chars)}]"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def initial(token: Column | str) -> Column:
    """Return the first character of a token, lowercased and truncated to one character."""
    return F.substring(lower_case(F.substring(token, 1, 1)), 1, 1)


def is_word(token: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """Return whether the token's initial is in the letter set."""
    return F.substring(token, 1, 1).isin(*bucket_table(letters))


def letter_bucket(token: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """Return the zero-based index of the token's initial in the letter set, or null if absent."""
    entries = [F.lit(item) for entry in bucket_table(letters).items() for item in entry]
    return F.try_element_at(F.create_map(*entries), F.substring(token, 1, 1))
