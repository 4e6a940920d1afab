"""Helpers for passing full texts to Python UDFs and for hashing words and n-grams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_valid_utf8(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that transfers Arrow batches but converts only one row at a time to Python objects."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_to_each_row(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (func(*(value.as_py() for value in row)) for row in zip(*columns)),
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it in every filter that uses its result.
    return apply_to_each_row.asNondeterministic()


def hash_words(words: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = (left * GOLDEN_RATIO_64 + right) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram of ``word_hashes``, in order."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngrams = combine(ngrams, word_hashes[offset : offset + num_ngrams])
    return ngrams
