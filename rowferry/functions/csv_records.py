"""Strict RFC 4180 CSV parsing and formatting.

Spark's CSV reader repairs stray quotes instead of reporting them, and its writer rewrites line
breaks inside values when records end in CRLF. These expressions avoid both behaviors.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import any_of
from rowferry.functions.text import is_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_valid_record(
    text: Column, separator: str, quote_char: str, escape_char: str
) -> Column:
    """Check that every quote character opens a field, closes one, or is escaped inside one."""
    sep, quote_char, escape_char = map(
        _escape_regex, (separator, quote_char, escape_char)
    )
    escape_pattern = (
        quote_char * 2 if escape_char == quote_char else f"{escape_char}(?s:.)"
    )
    field_pattern = rf"(?:{quote_char}(?:[^{quote_char}{escape_char}]++|{escape_pattern})*+{quote_char}|(?:(?!{sep})[^{quote_char}\r\n])*+)"
    return is_full_match(text, f"{field_pattern}(?:{sep}{field_pattern})*+")


def split_record(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it is one well-formed record."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(field.startswith('"'), unescaped).otherwise(field)
    return F.when(~field.isin("", '""'), value)


def quote(text: Column) -> Column:
    """Quote a CSV field if needed. Empty strings are quoted to distinguish them from null."""
    has_special_chars = any_of(text.contains(char) for char in '",\r\n')
    is_empty_or_padded = (text == "") | (F.trim(text) != text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(has_special_chars | is_empty_or_padded, quoted).otherwise(text)


def join_record(fields: Sequence[Column]) -> Column:
    """Join fields into a CSV record with no line terminator. Nulls become empty fields."""
    return F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)
