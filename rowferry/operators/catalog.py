"""Table metadata queries over a dump of database catalogs.

`columns_df` has db_name, table_name, ordinal_position and column_name. `indexes_df` has db_name,
table_name, index_id, is_primary, is_unique and key_positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import case_when
from rowferry.operators.skew import skew_join

TABLE_KEY = ["db_name", "table_name"]


def list_table_columns(columns_df: DataFrame) -> DataFrame:
    """Return one row per table, with column_names sorted by ordinal position."""
    return columns_df.groupBy(TABLE_KEY).agg(
        _collect_sorted_names("ordinal_position").alias("column_names")
    )


def select_pagination_keys(columns_df: DataFrame, indexes_df: DataFrame) -> DataFrame:
    """Select each table's pagination key: the primary key, else the first unique index, if any.

    Indexes on an expression or a dropped column cannot order pages and are skipped.

    Returns:
        db_name, table_name, key_source, index_id and key_columns (comma-separated).
    """
    index_columns_df = indexes_df.filter("is_primary OR is_unique").select(
        *TABLE_KEY,
        "index_id",
        "is_primary",
        F.posexplode("key_positions").alias("part_no", "ordinal_position"),
    )
    join_keys = [*TABLE_KEY, "ordinal_position"]
    named_columns_df = skew_join(
        index_columns_df, columns_df.select(*join_keys, "column_name"), join_keys
    )
    usable_indexes_df = (
        named_columns_df.groupBy(*TABLE_KEY, "index_id", "is_primary")
        .agg(
            F.array_join(_collect_sorted_names("part_no"), ",").alias("key_columns"),
            F.every(F.col("column_name").isNotNull()).alias("complete"),
        )
        .filter("complete")
    )
    priority = F.struct(
        (~F.col("is_primary")).alias("secondary"), "index_id", "key_columns"
    )
    selected_keys_df = usable_indexes_df.groupBy(TABLE_KEY).agg(
        F.min(priority).alias("key")
    )
    key_source = case_when(
        [(F.col("key").isNull(), "none"), (F.col("key.secondary"), "unique")], "primary"
    )
    return (
        columns_df.select(TABLE_KEY)
        .distinct()
        .join(selected_keys_df, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            key_source.alias("key_source"),
            "key.index_id",
            "key.key_columns",
        )
    )


def _collect_sorted_names(order_col: str) -> Column:
    """Collect column names into an array sorted by `order_col`.

    The array is bounded, since databases allow at most a few thousand columns per table.
    """
    return F.sort_array(F.collect_list(F.struct(order_col, "column_name")))[
        "column_name"
    ]
