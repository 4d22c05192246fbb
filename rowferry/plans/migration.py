"""Migration plans for a full schema and for a live table that changes during the migration."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.functions.columns import quoted_col
from rowferry.operators.mapping import truncate_timestamps
from rowferry.operators.reconciliation import fingerprint
from rowferry.operators.screening import accepted, rejected, validate_rows
from rowferry.plans.job import Job, ReaderConfig, WriterConfig
from rowferry.plans.loading import upsert_if_newer
from rowferry.plans.quarantine import quarantine_rows
from rowferry.plans.runner import require_done, run_job
from rowferry.session import run_concurrently, create_small_df
from rowferry.sources.scan import Scan, TableFolder
from rowferry.sources.stored import StoredTable

_EXACT_TIME = "exact_change_time"
_LEDGER_SCHEMA = (
    "table_name string, column_count int, source_rows bigint, target_rows bigint,"
    " null_values bigint, matched boolean"
)


def migrate_tables(
    source: TableFolder,
    table_names: Sequence[str],
    output_dir: str,
    max_workers: int = 8,
) -> DataFrame:
    """Truncate and load each table into `<output_dir>/tables`, and verify it by checksum.

    Verified tables are recorded in the stored table `finished` and skipped on restart.

    Returns:
        One row per table with column_count, source_rows, target_rows, null_values and matched.
    """
    spark = source.spark
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    checkpoint = StoredTable.open_or_create(
        spark, f"{output_dir}/finished", TableDefinition(schema)
    )
    completed_df = checkpoint.read().filter(F.col("table_name").isin(list(table_names)))
    completed_results = {
        row["table_name"]: tuple(row) for row in completed_df.collect()
    }
    checkpoint_lock = threading.Lock()

    def migrate_table(name: str) -> tuple:
        if name in completed_results:
            return completed_results[name]
        reader = ReaderConfig("parquet", {"path": source.path}, Scan(name))
        writer_params = {"path": f"{output_dir}/tables"}
        writer = WriterConfig(
            "parquet", writer_params, name, pre_sql=(f"truncate table {name}",)
        )
        require_done(run_job(spark, Job(name, reader, writer), output_dir))

        target_df = StoredTable(spark, f"{output_dir}/tables/{name}").read()
        expected, actual = (
            fingerprint(truncate_timestamps(source[name]))
            .union(fingerprint(target_df))
            .collect()
        )
        counts = expected["row_count"], actual["row_count"], actual["null_values"]
        result = (name, len(target_df.columns), *counts, expected == actual)
        if expected == actual:
            with checkpoint_lock:
                checkpoint.append(create_small_df(spark, [result], schema))
        return result

    return create_small_df(
        spark, run_concurrently(spark, migrate_table, table_names, max_workers), schema
    )


def migrate_live_table(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    rules: TableDefinition,
    changed_at_col: str,
    position_col: str,
    output_dir: str,
) -> DataFrame:
    """Load a snapshot once into table `target`, then upsert changes. Call again to catch up.

    For each primary key, the row with the latest `changed_at_col` is kept. Ties go to the highest
    `position_col`, which is null for snapshot rows. Stored timestamps are truncated to seconds,
    so the full-precision change time is kept in a separate column. Changes that fail validation
    are written to table `quarantine`. Duplicate changes are counted once.

    Returns:
        The target rows, each with the position of the change that produced it.
    """

    def to_storage_format(df: DataFrame) -> DataFrame:
        return truncate_timestamps(
            df.withColumn(_EXACT_TIME, quoted_col(changed_at_col)), keep=[_EXACT_TIME]
        )

    null_position = F.lit(None).cast(changes_df.schema[position_col].dataType)
    initial_df = to_storage_format(snapshot_df.withColumn(position_col, null_position))
    definition = TableDefinition(initial_df.schema, rules.primary_key)
    target = StoredTable.open_or_create(
        snapshot_df.sparkSession, f"{output_dir}/target", definition
    )
    if not target.state.get("snapshot_loaded"):
        with target.transaction():
            target.overwrite(initial_df)
            target.set_state(snapshot_loaded=True)

    validated_df = validate_rows(changes_df, rules)
    valid_df = accepted(validated_df, rules)
    all_positions_df, valid_positions_df = (
        df.select(quoted_col(position_col)).distinct() for df in (changes_df, valid_df)
    )
    quarantine_rows(
        rejected(validated_df).distinct(),
        valid_positions_df,
        all_positions_df.count(),
        f"{output_dir}/quarantine",
    )
    upsert_if_newer(
        target,
        to_storage_format(valid_df).select(initial_df.columns),
        [_EXACT_TIME, position_col],
    )
    return target.read().drop(_EXACT_TIME)
