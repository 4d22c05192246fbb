"""Column expression helpers for text operators that run entirely in Spark SQL."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col


def clean_text_col(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string that is parsed once, at planning time."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that the optimizer will not inline into later filters and projections."""
    return df.withColumn(name, F.explode(F.array(value)))


def record(**fields: Column) -> Column:
    """Build a struct of named fields. It sorts by those fields in the order given."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative operation.

    Arrays are immutable, so appending in a fold is quadratic. Stride doubling is O(n log n).
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_at(total: Column, i: Column) -> Column:
            return F.when(
                i >= stride, combine(F.get(totals, i - stride), total)
            ).otherwise(total)

        return F.transform(totals, combine_at)

    strides = large_literal([1 << power for power in range(31)], "array<int>")
    return let(
        values,
        lambda v: F.aggregate(F.filter(strides, lambda s: s < F.size(v)), v, scan_step),
    )


def match_end_offsets(
    text: Column,
    pattern: Column,
    matches: Column,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the end offset of each regex match in `text`, in the units that `length_fn` counts.

    `matches` must be the full `regexp_extract_all` result. The pattern must not match an empty string.
    """
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    deltas = F.zip_with(
        gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
    )
    return F.when(F.size(matches) > 0, running(deltas, operator.add)).otherwise(
        F.array()
    )
