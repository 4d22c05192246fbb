"""Extract values from JSON documents of unknown schema without type coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import is_true


def parse_json_document(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the string is wrapped in
    an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped), lambda items: get_string(items, "$[1]") == sentinel
    )
    return get_value(F.get(validated, 0), "$[0]")


def get_value(document: Column, path: str) -> Column:
    """Return the variant at `path`. A missing path yields SQL NULL; a JSON null does not."""
    return F.try_variant_get(document, path, "variant")


def has(document: Column, path: str) -> Column:
    return get_value(document, path).isNotNull()


def is_object(document: Column, path: str = "$") -> Column:
    return F.try_variant_get(document, path, "map<string,variant>").isNotNull()


def get_array(document: Column, path: str, element_type: str = "variant") -> Column:
    """Return the array at `path`, or null for any other type."""
    return F.try_variant_get(document, path, f"array<{element_type}>")


def get_string(document: Column, path: str) -> Column:
    """Return the string at `path`, or null for any other type."""
    return F.when(
        _has_type(document, path, "STRING"), F.try_variant_get(document, path, "string")
    )


def get_number(document: Column, path: str) -> Column:
    """Return the number at `path`, or null for any other type, including numeric strings."""
    is_number = _has_type(document, path, "BIGINT|DECIMAL|DOUBLE")
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def _has_type(document: Column, path: str, type_pattern: str) -> Column:
    return is_true(
        F.schema_of_variant(get_value(document, path)).rlike(f"^(?:{type_pattern})")
    )
