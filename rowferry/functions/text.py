"""String helpers, including normalization that emulates database collations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR, _NULL_MARK = "\x1f", "\x1e"

# Spark has no Unicode normalization function, but it bundles this ICU class for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def fold_case(text: Column) -> Column:
    """Lowercase and trim trailing spaces for case-insensitive key comparison."""
    return F.rtrim(F.lower(text))


def fold_accents(text: Column) -> Column:
    """Strip diacritics using canonical decomposition (NFD), then apply `fold_case`."""
    decomposed = F.reflect(
        F.lit(_NORMALIZER_CLASS), F.lit("decompose"), text, F.lit(False)
    )
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}", "")
    has_non_ascii = F.octet_length(text) > F.length(text)
    return fold_case(F.when(has_non_ascii, unaccented).otherwise(text))


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check whether the string has more than `max_length` code points.

    Byte length is checked first, which avoids counting code points for most strings.
    """
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def encode_string_array(strings: Column) -> Column:
    """Encode an array as one string, or null if `decode_string_array` could not round-trip it."""
    content = F.concat_ws(" ", strings)
    encoded = F.array_join(strings, _SEPARATOR, _NULL_MARK)
    has_reserved_chars = content.contains(_SEPARATOR) | content.contains(_NULL_MARK)
    return F.when(F.is_valid_utf8(content) & ~has_reserved_chars, encoded)


def decode_string_array(encoded: Column) -> Column:
    """Decode the output of `encode_string_array`, restoring null elements."""
    return F.transform(
        F.split(encoded, _SEPARATOR), lambda text: F.when(text != _NULL_MARK, text)
    )
