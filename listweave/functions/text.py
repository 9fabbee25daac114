"""Column expressions for normalizing, tokenizing and comparing text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"
_WORD = r"[\p{L}\p{Nd}]+"
_COMMA = " *, *"
_COMMA_OR_LIST_MARKER = r" *(?:,|\([0-9]+\)) *"
# At least six characters, including a non-zero digit.
_VALID_ID_NUMBER = r"\A(?=.*[1-9]).{6,}"


def clean(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase, preserving tabs, non-breaking spaces and accents."""
    return F.lower(F.trim(text))


def clean_distinct_texts(texts: ColumnOrName) -> Column:
    """Clean each array element, then drop nulls and duplicates."""
    return F.array_distinct(F.array_compact(F.transform(texts, clean)))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a bigint, ignoring surrounding spaces; return null if invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def words(text: ColumnOrName) -> Column:
    """Split text into alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def sorted_words(text: ColumnOrName) -> Column:
    """Sort the tokens by code point and join them with single spaces."""
    return F.array_join(F.sort_array(words(text)), " ")


def list_pieces(text: ColumnOrName) -> Column:
    """Split a string like ``(1) Tunis (2) Sfax, Tunisia`` into cleaned, non-empty items."""
    return F.array_remove(F.split(clean(text), _COMMA_OR_LIST_MARKER), "")


def street_address(value: ColumnOrName) -> Column:
    """Clean an address and drop empty parts; return null if at most one (e.g. a town) remains."""
    parts = F.array_remove(F.split(clean(value), _COMMA), "")
    return F.when(F.size(parts) > 1, F.array_join(parts, ", "))


def real_number(value: ColumnOrName) -> Column:
    """Normalize an id to lowercase ASCII alphanumerics; empty for ``none``, ``000000``, etc."""
    normalized = F.lower(F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    return F.regexp_extract(normalized, _VALID_ID_NUMBER, 0)


def sound_codes(name: ColumnOrName) -> Column:
    """Return the Soundex code of each word in a cleaned name, using only the letters a-z."""
    ascii_words = F.split(F.regexp_replace(name, "[^a-z -]", ""), "[ -]")
    return F.transform(F.array_remove(ascii_words, ""), lambda word: F.soundex(word))


def edit_distance_or_default(
    left: ColumnOrName, right: ColumnOrName, missing: int
) -> Column:
    """Return the Levenshtein distance, or ``missing`` if either input is null."""
    return F.coalesce(F.levenshtein(left, right), F.lit(missing))


def within_edit_distance(
    left: ColumnOrName, right: ColumnOrName, limit: int, missing: int
) -> Column:
    """Check whether ``edit_distance_or_default`` is at most ``limit``, exiting early above it."""
    return F.coalesce(F.levenshtein(left, right, limit) >= 0, F.lit(missing <= limit))


def count_shared_items(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count distinct comma-separated items common to two cleaned strings; -1 if either is null."""
    shared_items = F.array_intersect(F.split(left, _COMMA), F.split(right, _COMMA))
    return F.coalesce(F.array_size(shared_items), F.lit(-1))
