"""Row validation against a target table definition, separating valid and rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowferry.definition import TableDefinition, UniqueKey
from rowferry.functions.columns import quoted_col, case_when, is_true
from rowferry.functions.text import exceeds_length, is_full_match
from rowferry.functions.values import to_portable_value
from rowferry.operators.claims import (
    KEY_ENTRY_COLUMNS,
    explode_key_entries,
    get_first_entries,
)
from rowferry.operators.insertion import find_rejected_inserts
from rowferry.operators.merging import get_latest_per_key
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

REASON = "reject_reason"
COLUMN = "reject_column"
DUPLICATE_KEY = "duplicate_key"


class ValidationRule(NamedTuple):
    """A rule that rejects rows with `reason` when the `broken` condition is true."""

    reason: str
    column_name: str | None
    broken: Column


def validate_rows(
    df: DataFrame, definition: TableDefinition, first: Sequence[ValidationRule] = ()
) -> DataFrame:
    """Add `REASON` and `COLUMN` for the first rule each row fails; both are null for valid rows.

    The custom rules in `first` are checked before null_in_required, too_long and bad_cast, each
    of which checks columns in table order. Columns not in the definition are passed through.
    """
    rules = [*first, *_rules(df.schema, definition)]
    failed_rule_index = case_when(
        (rule.broken, index) for index, rule in enumerate(rules)
    )

    def get_failed_rule_value(values: list[str | None]) -> Column:
        return F.get(F.lit(values).cast("array<string>"), F.col("_broken"))

    return (
        df.withColumn("_broken", failed_rule_index.cast("int"))
        .withColumn(REASON, get_failed_rule_value([rule.reason for rule in rules]))
        .withColumn(COLUMN, get_failed_rule_value([rule.column_name for rule in rules]))
        .drop("_broken")
    )


def validate_rows_and_keys(
    df: DataFrame, definition: TableDefinition, position_col: str
) -> DataFrame:
    """Run `validate_rows` and also reject rows that duplicate an earlier valid row's key."""
    validated_df = validate_rows(df, definition)
    duplicates_df = find_duplicate_keys(
        accepted(validated_df, definition), definition.keys, position_col
    )
    return (
        validated_df.join(
            materialize(duplicates_df).toDF(position_col, "_reason", "_key"),
            position_col,
            "left",
        )
        .withColumns(
            {REASON: F.coalesce(REASON, "_reason"), COLUMN: F.coalesce(COLUMN, "_key")}
        )
        .drop("_reason", "_key")
    )


def accepted(validated_df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Return the valid rows, cast to the target types."""
    return cast_to_target_types(
        validated_df.filter(F.col(REASON).isNull()).drop(REASON, COLUMN), definition
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and rejection reasons."""
    return validated_df.filter(F.col(REASON).isNotNull())


def cast_to_target_types(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Cast columns in the definition to their target types. Values that fail become null."""
    common_cols = [name for name in definition.columns if name in df.columns]
    return df.withColumns(
        {name: _cast_column(name, df.schema, definition) for name in common_cols}
    )


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[UniqueKey],
    position_col: str,
    target: DataFrame | None = None,
    merge_key: UniqueKey | None = None,
) -> DataFrame:
    """Return the position, `REASON` and `COLUMN` of rows that violate a unique key.

    Args:
        target: Existing rows whose key values are already in use.
        merge_key: In update mode, the key that matches rows to the target row they update. That
            target row does not count as a conflict. Rows sharing a merge key are accepted or
            rejected together, based on the latest one.
    """
    if merge_key is None:
        rejected_df = _refusals(df, keys, position_col, target, identity=None)
    else:
        key_value = merge_key.value(df.schema)
        keyed_df = df.withColumn("_match", key_value)
        latest_df = materialize(
            get_latest_per_key(keyed_df, ["_match"], [position_col])
        )
        conflicts_df = _refusals(
            latest_df, keys, position_col, target, identity=key_value
        )
        rejected_keys_df = conflicts_df.join(latest_df, position_col).select(
            "_match", "key_no"
        )
        rejected_df = skew_join(
            keyed_df.select(quoted_col(position_col), "_match"),
            rejected_keys_df,
            ["_match"],
            "inner",
        )
    return rejected_df.select(
        quoted_col(position_col),
        F.lit(DUPLICATE_KEY).alias(REASON),
        F.get(F.lit([key.name for key in keys]), "key_no").alias(COLUMN),
    )


def profile_column_lengths(
    df: DataFrame, definition: TableDefinition, once_per: str
) -> DataFrame:
    """Profile each length-limited column against the target's length and null constraints.

    Rows with the same `once_per` value are duplicates. Deduplication shuffles only the lengths,
    not the values.
    """
    limits = definition.max_lengths
    length_exprs = [
        length_fn(quoted_col(name)).alias(f"{unit}_{index}")
        for index, name in enumerate(limits)
        for unit, length_fn in (("points", F.length), ("bytes", F.octet_length))
    ]

    def build_column_metrics(index: int, name: str) -> Column:
        char_length = F.col(f"points_{index}")
        byte_length = F.col(f"bytes_{index}")
        null_count = F.count_if(char_length.isNull())
        too_long_count = F.count_if(char_length > limits[name])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limits[name]).alias("length_limit"),
            null_count.alias("null_rows"),
            too_long_count.alias("too_long_rows"),
            F.count_if(byte_length > char_length).alias("non_ascii_rows"),
            F.max(char_length).alias("max_length"),
            F.max(byte_length).alias("max_bytes"),
            (
                (too_long_count == 0)
                & ((null_count == 0) | (name not in definition.required))
            ).alias("fits"),
        )

    metrics = F.array(
        *[build_column_metrics(index, name) for index, name in enumerate(limits)]
    )
    lengths_df = df.select(quoted_col(once_per), *length_exprs).distinct()
    return lengths_df.agg(metrics.alias("measures")).select(F.inline("measures"))


def _rules(schema: StructType, definition: TableDefinition) -> list[ValidationRule]:
    common_cols = [name for name in definition.columns if name in schema.names]
    cast_values = {name: _cast_column(name, schema, definition) for name in common_cols}
    required_cols = {*definition.required, *definition.primary_key}
    limits = definition.max_lengths
    cols_to_cast = [
        n for n in common_cols if schema[n].dataType != definition.schema[n].dataType
    ]
    return [
        *(
            ValidationRule("null_in_required", n, quoted_col(n).isNull())
            for n in common_cols
            if n in required_cols
        ),
        *(
            ValidationRule("too_long", n, exceeds_length(cast_values[n], limits[n]))
            for n in common_cols
            if n in limits
        ),
        *(
            ValidationRule(
                "bad_cast", n, quoted_col(n).isNotNull() & cast_values[n].isNull()
            )
            for n in cols_to_cast
        ),
    ]


def _cast_column(name: str, schema: StructType, definition: TableDefinition) -> Column:
    value = quoted_col(name)
    source_type = schema[name].dataType
    target_type = definition.schema[name].dataType
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType):
        return to_portable_value(value, source_type).cast("string")
    if isinstance(source_type, StringType) and name in definition.formats:
        value = F.when(is_full_match(value, definition.formats[name]), value)
    return value.try_cast(target_type)


def _refusals(
    df: DataFrame,
    keys: Sequence[UniqueKey],
    position_col: str,
    target: DataFrame | None,
    identity: Column | None,
) -> DataFrame:
    """Return the position and key_no of rows conflicting with another target or earlier row."""
    if target is None:
        return find_rejected_inserts(df, keys, position_col).drop("blocked_by")
    row_id = F.lit(None).cast("string") if identity is None else identity
    existing_keys_df = get_first_entries(
        explode_key_entries(target, keys, row_id)
    ).withColumnRenamed("owner", "holder")
    owner = F.struct(quoted_col(position_col).alias("position"), row_id.alias("who"))
    target_conflicts_df = materialize(
        skew_join(
            explode_key_entries(df, keys, owner),
            existing_keys_df,
            KEY_ENTRY_COLUMNS,
            "inner",
        )
        .filter(~is_true(F.col("owner.who") == F.col("holder")))
        .groupBy(F.col("owner.position").alias(position_col))
        .agg(F.min("key_no").alias("key_no"))
    )
    input_conflicts_df = find_rejected_inserts(
        df.join(target_conflicts_df, position_col, "left_anti"), keys, position_col
    )
    return target_conflicts_df.unionByName(input_conflicts_df.drop("blocked_by"))
