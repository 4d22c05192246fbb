"""Write targets for a job's writer: stored tables and database tables."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any, Protocol

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.errors import JobRefused
from rowferry.functions.columns import columns
from rowferry.monitoring.entries import Batch
from rowferry.operators.mapping import WILDCARD
from rowferry.operators.merging import (
    get_latest_per_unique_key,
    deduplicate_on_all_keys,
)
from rowferry.plans import loading
from rowferry.plans.hooks import (
    classify_statement,
    execute_on_stored_table,
    substitute_table_name,
)
from rowferry.plans.job import Job, WriterConfig
from rowferry.plans.readers import CURSOR, WATERMARK, Source
from rowferry.sources.csv_files import CsvTable
from rowferry.sources.database import Database
from rowferry.sources.database_writes import bulk_load_table
from rowferry.sources.scan import Scan
from rowferry.sources.stored import StoredTable

_STORED_KINDS = {"parquet": StoredTable, "csv": CsvTable}


class Target(Protocol):
    """A target table. Input rows use its column names and types; `order_col` defines their order.

    `insert`, `replace` and `update` are atomic. `fill` is a faster insert for a table that the job
    has just truncated, and may make rows visible incrementally. Both `fill` and `insert` return
    their batches, with row counts taken at the destination.

    Attributes:
        hooks_roll_back: Whether a failed `transaction` also rolls back its hooks.
        batch_size: Maximum number of rows per statement.
    """

    definition: TableDefinition
    schema_name: str | None
    hooks_roll_back: bool
    batch_size: int

    def transaction(self) -> AbstractContextManager: ...
    def state_keeper(self) -> StoredTable: ...
    def count(self) -> int: ...
    def read(self) -> DataFrame: ...
    def execute(self, statement: str) -> Any: ...
    def fill(self, df: DataFrame) -> list[Batch]: ...
    def insert(self, df: DataFrame) -> list[Batch]: ...
    def replace(self, df: DataFrame, order_col: str) -> None: ...
    def update(self, df: DataFrame, order_col: str) -> None: ...


def open_target(spark: SparkSession, job: Job, source: Source, run_dir: str) -> Target:
    """Open the job's target. A database table must exist; a stored table is created on load."""
    writer = job.writer
    if writer.kind not in _STORED_KINDS:
        database = Database.from_parameter(spark, writer.kind, writer.parameter)
        return DatabaseTarget(database, job, run_dir)
    table = _STORED_KINDS[writer.kind](
        spark, f"{writer.parameter['path']}/{writer.table}"
    )
    definition = (
        table.definition if table.exists() else _build_table_definition(writer, source)
    )
    return StoredTarget(table, writer.table, definition)


class StoredTarget:
    """A Parquet or CSV target table. Hooks and the load are committed together atomically."""

    schema_name = None
    hooks_roll_back = True

    def __init__(self, table: StoredTable, name: str, definition: TableDefinition):
        self._table = table
        self._name = name
        self.definition = definition

    def transaction(self) -> AbstractContextManager:
        table = self._table
        if not table.exists():
            self._table = table.create(table.spark, table.path, self.definition)
        return self._table.transaction()

    def state_keeper(self) -> StoredTable:
        return self._table

    def export(self, path: str) -> None:
        self._table.export(path)

    def count(self) -> int:
        return self._table.count()

    def read(self) -> DataFrame:
        return self._table.read()

    def execute(self, statement: str) -> Any:
        return execute_on_stored_table(
            self._table, self._name, substitute_table_name(statement, self._name)
        )

    def fill(self, df: DataFrame) -> list[Batch]:
        return self.insert(df)

    def insert(self, df: DataFrame) -> list[Batch]:
        return [Batch(file.rows) for file in loading.append_rows(self._table, df)]

    def replace(self, df: DataFrame, order_col: str) -> None:
        loading.replace_rows(self._table, df, order_col)

    def update(self, df: DataFrame, order_col: str) -> None:
        loading.upsert_rows(self._table, df, order_col)


class DatabaseTarget:
    """A database target table. Each hook commits separately, and a load is one transaction.

    Parallel writers cannot share a transaction, so they write to a staging table that the database
    then merges into the target.
    """

    hooks_roll_back = False

    def __init__(self, database: Database, job: Job, run_dir: str):
        self._database = database
        self._dialect = database.dialect
        self._job = job
        self._state_path = f"{run_dir}/state"
        self._table = job.writer.table
        self._name = database.qualified(self._table)
        self.definition = database.describe(
            self._table, job.writer.parameter.get("foldKeys")
        )
        self.schema_name = database.current_schema()
        self.batch_size = job.sizing.statement_limit(len(self.definition.columns))

    def transaction(self) -> AbstractContextManager:
        return nullcontext()

    def state_keeper(self) -> StoredTable:
        empty_definition = TableDefinition(StructType())
        return StoredTable.open_or_create(
            self._database.spark, self._state_path, empty_definition
        )

    def count(self) -> int:
        return self._database.count(Scan(self._table))

    def read(self) -> DataFrame:
        job = self._job
        return self._database.read(
            Scan(self._table), job.channels, job.reader.batch_size
        )

    def execute(self, statement: str) -> Any:
        statement = substitute_table_name(statement, self._name)
        if classify_statement(statement) != "truncate":
            return self._database.run(statement)[0]
        count_before = self.count()
        self._database.run(statement)
        return count_before - self.count()

    def fill(self, df: DataFrame) -> list[Batch]:
        return self._write(self._table, df, self._target_columns(df))

    def insert(self, df: DataFrame) -> list[Batch]:
        cols = self._target_columns(df)
        with self._database.staging_table(self._table, cols) as stage:
            batches = self._write(stage, df, cols)
            qualified_stage = self._database.qualified(stage)
            self._database.run(
                self._dialect.insert_from(self._name, qualified_stage, cols)
            )
        return batches

    def replace(self, df: DataFrame, order_col: str) -> None:
        cols = self._target_columns(df)
        keys = self.definition.keys_within(cols)
        key_cols = [name for name in cols if any(name in key.columns for key in keys)]
        deduped_df = deduplicate_on_all_keys(df, keys, order_col)
        with (
            self._staged(deduped_df, cols) as deduped_stage,
            self._staged(
                df.join(deduped_df, order_col, "left_anti"), key_cols
            ) as superseded_stage,
        ):
            deletes = [
                self._dialect.delete_matching(self._name, stage, key.columns)
                for stage in (deduped_stage, superseded_stage)
                for key in keys
            ]
            insert = self._dialect.insert_from(self._name, deduped_stage, cols)
            self._database.run_together([*deletes, insert])

    def update(self, df: DataFrame, order_col: str) -> None:
        cols = self._target_columns(df)
        key = self.definition.keys_within(cols)[0]
        with self._staged(get_latest_per_unique_key(df, key, order_col), cols) as stage:
            self._database.run(
                self._dialect.upsert_from(self._name, stage, cols, key.columns)
            )

    @contextmanager
    def _staged(self, df: DataFrame, cols: Sequence[str]) -> Iterator[str]:
        with self._database.staging_table(self._table, cols) as stage:
            self._write(stage, df, cols)
            yield self._database.qualified(stage)

    def _write(self, table: str, df: DataFrame, cols: Sequence[str]) -> list[Batch]:
        key = next(iter(self.definition.primary_key), "")
        output_df = df.select(columns(cols))
        return bulk_load_table(
            self._database, table, output_df, self._job.channels, self.batch_size, key
        )

    def _target_columns(self, df: DataFrame) -> list[str]:
        return [name for name in self.definition.columns if name in df.columns]


def _build_table_definition(writer: WriterConfig, source: Source) -> TableDefinition:
    """Return the table definition declared by the job, or infer one.

    An inferred definition has the source's types, the writer's column names and no keys.
    """
    if definition_json := writer.parameter.get("definition"):
        try:
            return TableDefinition.from_json(definition_json)
        except (KeyError, TypeError, ValueError, ParseException) as error:
            raise JobRefused(f"the writer's definition is faulty: {error}") from None
    df = source.rows.drop(CURSOR, WATERMARK)
    if WILDCARD not in writer.columns and len(writer.columns) == len(df.columns):
        df = df.toDF(*writer.columns)
    if writer.batch_column:
        df = df.withColumn(writer.batch_column, F.lit(None).cast("long"))
    return TableDefinition(df.schema.toNullable())
