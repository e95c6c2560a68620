"""SQL expression builders for word tokenization, phrase matching and sentence splitting."""

import re
from collections.abc import Iterable

from firmwatch.functions.sql import sql_literal

ASCII_WHITESPACE = " \t\n\v\f\r"

# Every code point with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    ASCII_WHITESPACE
    + "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted capital I and the Kelvin sign.
_LOWERED_TO_ASCII = "\u0130\u212a"

# Maximum gap between two phrases for them to count as part of the same clause.
_MAX_CLAUSE_CHARS = 200


def strip_chars(text: str, characters: str = UNICODE_WHITESPACE) -> str:
    """Trim leading and trailing ``characters`` from ``text``."""
    return f"btrim({text}, {sql_literal(characters)})"


def count_char(text: str, character: str) -> str:
    """Count the occurrences of an ASCII ``character`` in ``text``."""
    return f"(octet_length({text}) - octet_length(replace({text}, {sql_literal(character)}, '')))"


def extract_words(text: str) -> str:
    """Tokenize ``text`` into lowercase words (runs of ASCII letters), preserving order."""
    return f"array_remove({split_words(text)}, '')"


def split_words(text: str) -> str:
    """Tokenize like :func:`extract_words`, but keep an empty string where ``text`` starts or ends with a non-letter."""
    for letter in _LOWERED_TO_ASCII:
        text = f"replace({text}, '{letter}', ' ')"
    return f"split(lower({text}), '[^a-z]+')"


def split_sentences(text: str) -> str:
    """Split ``text`` after each full stop, exclamation mark or question mark that is followed by whitespace."""
    return rf"split({text}, r'\s(?<=[.!?]\s)')"


def has_phrase(text: str, phrases: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``phrases`` as consecutive whole words, ignoring case."""
    return f"{text} RLIKE {sql_literal(f'(?i){_build_phrase_regex(phrases)}')}"


def has_phrase_sequence(
    text: str,
    first_phrases: Iterable[str],
    second_phrases: Iterable[str],
    stop_phrases: Iterable[str],
    marks: str = ";",
) -> str:
    """Check whether one of ``second_phrases`` follows one of ``first_phrases`` within ``_MAX_CLAUSE_CHARS`` characters.

    The gap must not contain any of ``stop_phrases`` or the punctuation in ``marks``. Punctuation counts only when
    followed by whitespace, so a thousands separator is ignored.
    """
    gap_regex = rf"(?:(?![{marks}]\s|{_build_phrase_regex(stop_phrases)}).){{0,{_MAX_CLAUSE_CHARS}}}?"
    return f"({text} RLIKE {sql_literal(f'(?is){_build_phrase_regex(first_phrases)}{gap_regex}{_build_phrase_regex(second_phrases)}')})"


def text_may_have_phrase(lowercase_text: str, phrases: Iterable[str]) -> str:
    """Prefilter lowercase text for :func:`has_phrase`. Much cheaper than the full match, with no false negatives."""
    longest_words = (max(phrase.lower().split(), key=len) for phrase in phrases)
    return f"exists({_word_array_literal(longest_words)}, word -> contains({lowercase_text}, word))"


def words_may_have_phrase(text_words: str, phrases: Iterable[str]) -> str:
    """Cheaply prefilter :func:`extract_words` output for :func:`has_phrase`: no false negatives, few false positives."""
    words_per_phrase = [re.findall("[A-Za-z]+", phrase) for phrase in phrases]
    if not all(words_per_phrase):
        return "true"
    return f"arrays_overlap({text_words}, {_word_array_literal(max(words, key=len).lower() for words in words_per_phrase)})"


def normalize_alphanumeric(text: str) -> str:
    """Keep only the ASCII letters and digits of ``text`` and lowercase them. Null becomes an empty string."""
    return f"lower(regexp_replace(coalesce({text}, ''), '[^A-Za-z0-9]+', ''))"


def _word_array_literal(words: Iterable[str]) -> str:
    """Build a constant array from a single string literal, so query planning time does not grow with the list."""
    return f"split({sql_literal(' '.join(dict.fromkeys(words)))}, ' ')"


def _build_phrase_regex(phrases: Iterable[str]) -> str:
    alternatives = "|".join("[^a-z]++".join(phrase.split()) for phrase in phrases)
    return f"(?<![a-z])(?:{alternatives})(?![a-z])"
