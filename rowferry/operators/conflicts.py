"""Pre-load reports on unique-key conflicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.definition import UniqueKey
from rowferry.functions.columns import all_of, quoted_col, columns, case_when
from rowferry.functions.text import fold_accents
from rowferry.operators.claims import prefilter_by_shared_hashes
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize


def insert_conflicts(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[UniqueKey], id_col: str
) -> DataFrame:
    """Report the first unique key that each source row would violate in the target.

    Returns:
        The row's id; conflict, the key's name; target_id, the minimum id of the target rows with
        that key value; and keys_hit, the number of keys on which the row conflicts.
    """

    def select_key_values(df: DataFrame) -> DataFrame:
        key_values = [
            key.value(df.schema).alias(f"_key_{i}") for i, key in enumerate(keys)
        ]
        return df.select(quoted_col(id_col), *key_values)

    source_keys_df = joined_df = select_key_values(source_df)
    target_id_cols = [f"_holder_{i}" for i in range(len(keys))]
    for key_col, target_id_col in zip(source_keys_df.columns[1:], target_id_cols):
        target_keys_df = (
            select_key_values(target_df)
            .groupBy(key_col)
            .agg(F.min(quoted_col(id_col)).alias(target_id_col))
        )
        joined_df = skew_join(
            joined_df,
            target_keys_df,
            [key_col],
            spread_by=[id_col],
            like=source_keys_df,
        ).drop(key_col)
    conflict_flags = [
        F.col(target_id_col).isNotNull() for target_id_col in target_id_cols
    ]
    return joined_df.select(
        quoted_col(id_col),
        case_when(zip(conflict_flags, (key.name for key in keys))).alias("conflict"),
        F.coalesce(*target_id_cols).alias("target_id"),
        sum(flag.cast("int") for flag in conflict_flags).alias("keys_hit"),
    )


def find_collateral_deletes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[UniqueKey],
    id_col: str,
    position_col: str,
) -> DataFrame:
    """Find target rows that a replace load deletes even though no change has their id.

    Target rows are never joined to individual changes, since a key value can be hot on both
    sides. Both sides are first prefiltered by shared hashes. Changes are then counted per value
    of each combination of keys, and inclusion-exclusion gives each row's distinct conflicts.

    Returns:
        The row's id and key columns; by_<key> for each key; hits, the number of conflicting
        changes; first_<position_col>, the position of the first; and taken_by, that change's id.
    """
    output_cols = list(
        dict.fromkeys([id_col, *(name for key in keys for name in key.columns)])
    )
    first_position_col = f"first_{position_col}"
    changed_ids_df = changes_df.select(quoted_col(id_col)).distinct()
    unchanged_df = materialize(
        target_df.select(columns(output_cols)).join(changed_ids_df, id_col, "left_anti")
    )
    target_subsets_df, change_subsets_df = prefilter_by_shared_hashes(
        _explode_key_subsets(unchanged_df, keys),
        _explode_key_subsets(
            changes_df.select(columns([position_col, *output_cols])), keys
        ),
    )
    join_keys = ["key_hash", "subset", "values"]
    change_stats_df = change_subsets_df.groupBy(join_keys).agg(
        F.count_distinct(quoted_col(position_col)).alias("hits"),
        F.min(quoted_col(position_col)).alias(first_position_col),
        F.min_by(quoted_col(id_col), quoted_col(position_col)).alias("taken_by"),
    )
    sign = F.when(F.bit_count("subset") % 2 == 1, 1).otherwise(-1)
    return (
        skew_join(
            target_subsets_df, change_stats_df, join_keys, "inner", spread_by=[id_col]
        )
        .groupBy(columns(output_cols))
        .agg(
            *[
                F.some(F.col("subset") == 1 << bit).alias(f"by_{key.name}")
                for bit, key in enumerate(keys)
            ],
            F.sum(sign * F.col("hits")).alias("hits"),
            F.min(quoted_col(first_position_col)).alias(first_position_col),
            F.min_by("taken_by", quoted_col(first_position_col)).alias("taken_by"),
        )
    )


def _explode_key_subsets(df: DataFrame, keys: Sequence[UniqueKey]) -> DataFrame:
    """Repeat each row per non-empty subset of its non-null keys, with bitmask, values and hash."""
    keyed_df = df.withColumn("_keys", F.array(*[key.value(df.schema) for key in keys]))

    def build_subset_entry(mask: int) -> Column:
        values = [F.col("_keys")[bit] for bit in range(len(keys)) if mask >> bit & 1]
        entry = F.struct(F.lit(mask).alias("subset"), F.array(*values).alias("values"))
        return F.when(all_of(value.isNotNull() for value in values), entry)

    return (
        keyed_df.select(
            "*",
            F.inline(
                F.array(
                    *[build_subset_entry(mask) for mask in range(1, 1 << len(keys))]
                )
            ),
        )
        .filter(F.col("subset").isNotNull())
        .withColumn("key_hash", F.xxhash64("subset", "values"))
        .drop("_keys")
    )


def spelling_conflicts(
    df: DataFrame, text_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Find groups of values that differ only in case, accents or trailing spaces.

    Returns:
        column_name; first_<position_col> and first_value of the group's first row; spellings,
        the group's number of distinct exact values; and row_count.
    """
    first_position_col = f"first_{position_col}"
    return (
        df.unpivot(quoted_col(position_col), columns(text_cols), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.min(quoted_col(position_col)).alias(first_position_col),
            F.count("*").alias("row_count"),
        )
        .withColumn("folded", fold_accents(F.col("value")))
        .groupBy("column_name", "folded")
        .agg(
            F.min(quoted_col(first_position_col)).alias(first_position_col),
            F.min_by("value", quoted_col(first_position_col)).alias("first_value"),
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
        )
        .filter("spellings > 1")
        .drop("folded")
    )
