"""Atomic loads that commit or reject each batch or file as a unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.definition import TableDefinition
from rowferry.functions.columns import quoted_col, columns
from rowferry.operators.csv_lines import (
    check_file_error_limits,
    get_rejected_lines,
    validate_lines,
)
from rowferry.operators.limits import ErrorLimits
from rowferry.operators.screening import (
    REASON,
    accepted,
    cast_to_target_types,
    validate_rows,
)
from rowferry.operators.skew import skew_join
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize


def load_valid_batches(
    df: DataFrame,
    definition: TableDefinition,
    batch_cols: Sequence[str],
    position_col: str,
    output_dir: str,
) -> DataFrame:
    """Write batches with no invalid rows to table `target` and the rest to `failed_batches`.

    Rows with the same position are duplicates and are counted once.

    Returns:
        Per batch: row_count, bad_rows, committed, loaded_rows (counted in the target),
        error_records (including the valid rows of a failed batch) and first_bad_<position_col>.
    """
    validated_df = validate_rows(df, definition)
    is_invalid = F.col(REASON).isNotNull()
    first_bad_col = f"first_bad_{position_col}"
    status_df = materialize(
        validated_df.select(columns([position_col, *batch_cols, REASON]))
        .distinct()
        .groupBy(columns(batch_cols))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_invalid).alias("bad_rows"),
            (F.count_if(is_invalid) == 0).alias("committed"),
            F.min(F.when(is_invalid, quoted_col(position_col))).alias(first_bad_col),
        )
    )
    failed_batches_df = status_df.filter("NOT committed").select(columns(batch_cols))
    rejected_df = skew_join(
        validated_df, failed_batches_df, batch_cols, "left_semi", [position_col]
    )
    StoredTable.holding(rejected_df.distinct(), f"{output_dir}/failed_batches")
    valid_df = cast_to_target_types(
        skew_join(df, failed_batches_df, batch_cols, "left_anti", [position_col]),
        definition,
    )
    target = StoredTable.holding(valid_df.distinct(), f"{output_dir}/target")
    return _with_loaded_rows(status_df, target, batch_cols).select(
        *columns(batch_cols),
        "row_count",
        "bad_rows",
        "committed",
        "loaded_rows",
        (F.col("row_count") - F.col("loaded_rows")).alias("error_records"),
        quoted_col(first_bad_col),
    )


def load_passing_files(
    lines_df: DataFrame,
    definition: TableDefinition,
    limits: ErrorLimits,
    output_dir: str,
) -> DataFrame:
    """Write valid lines from files within the error limits to table `target`.

    Invalid lines from all files are written to `quarantine`.

    Returns:
        The result of `check_file_error_limits`, with loaded_rows counted in the target.
    """
    validated_df = materialize(validate_lines(lines_df, definition))
    status_df = materialize(check_file_error_limits(lines_df, validated_df, limits))
    StoredTable.holding(get_rejected_lines(validated_df), f"{output_dir}/quarantine")
    failed_files_df = status_df.filter("tripped").select("file_id")
    valid_df = accepted(validated_df, definition).drop("line")
    passing_df = skew_join(
        valid_df, failed_files_df, ["file_id"], "left_anti", ["line_no"]
    )
    target = StoredTable.holding(passing_df, f"{output_dir}/target")
    return _with_loaded_rows(status_df, target, ["file_id"])


def replay_batches(
    df: DataFrame, committed_df: DataFrame, batch_cols: Sequence[str], output_dir: str
) -> StoredTable:
    """Append batches that have not been committed or replayed to table `recovery`.

    Table `load_log` records each replayed batch. It is derived from the recovery table and is
    synced first in case a previous run stopped between the two writes. Rows are deduplicated.
    """
    spark, batch_cols = df.sparkSession, list(batch_cols)
    recovery = StoredTable.open_or_create(
        spark, f"{output_dir}/recovery", TableDefinition(df.schema)
    )

    def count_rows_per_batch() -> DataFrame:
        return (
            recovery.read()
            .groupBy(columns(batch_cols))
            .agg(F.count("*").alias("row_count"))
        )

    log_definition = TableDefinition(count_rows_per_batch().schema)
    load_log = StoredTable.open_or_create(
        spark, f"{output_dir}/load_log", log_definition
    )

    def sync_load_log() -> None:
        if load_log.state.get("rows", 0) != recovery.count():
            with load_log.transaction():
                load_log.append(
                    count_rows_per_batch().join(
                        load_log.read(), batch_cols, "left_anti"
                    )
                )
                load_log.set_state(rows=recovery.count())

    sync_load_log()
    processed_df = committed_df.select(columns(batch_cols)).union(
        load_log.read().select(columns(batch_cols))
    )
    recovery.append(
        skew_join(
            df, materialize(processed_df.distinct()), batch_cols, "left_anti"
        ).distinct()
    )
    sync_load_log()
    return recovery


def _with_loaded_rows(
    status_df: DataFrame, target: StoredTable, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = (
        target.read()
        .groupBy(columns(group_cols))
        .agg(F.count("*").alias("loaded_rows"))
    )
    return status_df.join(counts_df, list(group_cols), "left").fillna(
        0, ["loaded_rows"]
    )
