"""Column expressions for text processing, using Spark's built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, so Spark doesn't recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str) -> Column:
    """Return a 128-bit digest to use as a shuffle key instead of the full text."""
    return F.unhex(F.md5(null_to_empty(text)))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``; by default, tokens delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_ngrams(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words. ``words`` should be bound by ``let``."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(" ", word, *(words[i + n] for n in range(1, size))),
    )


def bit_mask(bits: int) -> Column:
    """Reinterpret an unsigned 64-bit integer as a signed bigint literal."""
    return F.lit(bits - (bits >> 63 << 64)).cast("bigint")


def as_hex(bits: Column | str) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
