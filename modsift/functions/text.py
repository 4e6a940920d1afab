"""Text decoding, cleaning, word counting and tokenization. Input is never truncated."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_count,
    regexp_replace,
    split,
    trim,
    try_validate_utf8,
    when,
)

# Cleaning replaces these patterns with a space, in this order. Markup spans from "<" plus an opening
# delimiter to the next closing delimiter.
HIDDEN_BLOCK_DELIMITERS = {
    r"script\b": "</script>",
    r"style\b": "</style>",
    "!--": "-->",
}
TAG_DELIMITERS = {"/?[a-z!]": ">"}
ENTITY_AND_URL_PATTERNS = (r"&#?[A-Za-z0-9]+;", r"(?i)(?:https?://|www\.)[^ \t\r\n]+")
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"
LONG_TEXT_BYTES = 4096

# Words are delimited by Unicode whitespace or any of the four ASCII separator control characters.
WORD_PATTERN = r"(?U)[^\s\x1c\x1d\x1e\x1f]+"

# Tokens are delimited by a space, a tab, a line feed or any ASCII punctuation except the apostrophe.
TOKEN_SEPARATORS = " \t\n" + string.punctuation.replace("'", "")
MISSING_TEXT = "_na_"


def try_decode(
    raw_text: Column, decoder: Callable[[bytes], str] | None = None
) -> Column:
    """Decode bytes to text, returning null if they are invalid UTF-8 or the custom ``decoder`` fails."""
    if decoder is None:
        return try_validate_utf8(raw_text.cast("string"))

    def decode_value(value: bytes | None) -> str | None:
        try:
            # Re-encode to catch invalid Unicode in the decoder's output, such as lone surrogates.
            return None if value is None else decoder(bytes(value)).encode().decode()
        except Exception:
            return None

    @pandas_udf("string")
    def decode_batch(values: pd.Series) -> pd.Series:
        return values.map(decode_value)

    return decode_batch(raw_text.cast("binary"))


def decode_text(
    raw_text: Column, decoder: Callable[[bytes], str] | None = None
) -> Column:
    """Decode like ``try_decode``, but return an empty string for null or undecodable values."""
    return coalesce(try_decode(raw_text, decoder), lit(""))


def _remove_markup(text: Column, delimiters: Mapping[str, str]) -> Column:
    markup_pattern = "|".join(
        f"{opening}.*?{closing}" for opening, closing in delimiters.items()
    )
    return regexp_replace(text, f"(?is)<(?:{markup_pattern})", " ")


def _remove_markup_in_linear_time(
    text: Column, delimiters: Mapping[str, str]
) -> Column:
    """Remove markup like ``_remove_markup``, without rescanning the remaining text for each unclosed tag.

    For each delimiter pair, opening delimiters after the last closing one are temporarily masked with a
    sentinel control character. Existing occurrences of the sentinel are first replaced with another control
    character that cleaning treats the same way.
    """
    text = regexp_replace(text, "\x01", "\x02")
    for opening, closing in delimiters.items():
        text = regexp_replace(text, rf"(?is)\A.*{closing}|<(?={opening})", "$0\x01")
    return regexp_replace(_remove_markup(text, delimiters), "\x01", "")


def clean_text(
    raw_text: Column, rules: Sequence[str] = ENTITY_AND_URL_PATTERNS
) -> Column:
    """Strip markup and matches of ``rules``, then normalize to lowercase alphanumeric words. Never returns null."""
    short_text = long_text = decode_text(raw_text)
    for delims in (HIDDEN_BLOCK_DELIMITERS, TAG_DELIMITERS):
        short_text = _remove_markup(short_text, delims)
        long_text = _remove_markup_in_linear_time(long_text, delims)
    text = when(octet_length(raw_text) > LONG_TEXT_BYTES, long_text).otherwise(
        short_text
    )
    for pattern in rules:
        text = regexp_replace(text, pattern, " ")
    return trim(regexp_replace(lower(text), NON_ALPHANUMERIC_PATTERN, " "))


def concat_title_and_body(title: Column | str, body: Column | str) -> Column:
    """Concatenate a cleaned title and body into the classifier's input text."""
    return trim(concat_ws(" ", title, body))


def word_count(text: Column | str) -> Column:
    """Count words, returning 0 for blank text and null for null input."""
    return regexp_count(text, lit(WORD_PATTERN))


def fill_missing_text(text: Column | str, placeholder: str = MISSING_TEXT) -> Column:
    return coalesce(text, lit(placeholder))


def prepare_tokenizer_input(text: Column | str) -> Column:
    return lower(fill_missing_text(text))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order."""
    # List separators individually: the JVM matches this character class several times faster than ranges.
    return array_remove(
        split(prepare_tokenizer_input(text), f"[{re.escape(TOKEN_SEPARATORS)}]+"), ""
    )
