"""Open the source configured by a job's reader: Parquet tables, CSV files or a database."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.errors import JobRefused
from rowferry.filesystem import Location
from rowferry.functions.columns import quoted_col, columns
from rowferry.operators.mapping import resolve_columns
from rowferry.operators.screening import COLUMN, REASON
from rowferry.plans.job import Job, ReaderConfig
from rowferry.sources.csv_files import CsvTable, read_csv
from rowferry.sources.database import Database
from rowferry.sources.scan import TableFolder, query_tables

CURSOR = "source_cursor"
"""Internal column holding the untruncated value of the job's order column during a transfer."""

POSITION = "source_position"
"""Internal column holding the load order, unless a target column already provides it."""

WATERMARK = "source_mark"
"""Internal column holding the untruncated value of the job's incremental column."""


class Source(NamedTuple):
    """A job's input data and its metadata.

    Attributes:
        rows: The job's columns, followed by `CURSOR` and `WATERMARK` if configured.
        keyed: Whether the order column is declared unique, by the catalog for a live source
            and by the job otherwise.
        waves: For a database, yields the same rows in chunks to be read sequentially.
        unreadable: Malformed records that could not be parsed.
    """

    rows: DataFrame
    keyed: bool
    waves: Callable[[], Iterator[DataFrame]] | None = None
    unreadable: DataFrame | None = None

    @property
    def live(self) -> bool:
        """Whether the rows can change between reads and so must be materialized once."""
        return self.waves is not None

    @property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name not in (CURSOR, WATERMARK)]


def open_source(spark: SparkSession, job: Job) -> Source:
    opener = {"parquet": _open_parquet, "csv": _open_csv}.get(
        job.reader.kind, _open_database
    )
    try:
        source = opener(spark, job)
        return source._replace(rows=_select_source_columns(source.rows, job.reader))
    except AnalysisException as error:
        raise JobRefused(f"the source cannot be read: {error.getMessage()}") from None


def _select_source_columns(df: DataFrame, reader: ReaderConfig) -> DataFrame:
    """Select the reader's columns, adding `CURSOR` and `WATERMARK` if configured.

    For a query, all columns are selected by position, so duplicate names are allowed.
    """
    column_names = resolve_columns(
        () if reader.scan.query else reader.scan.columns, df.columns
    )
    if reserved := {CURSOR, POSITION, WATERMARK, REASON, COLUMN} & set(
        map(str.lower, column_names)
    ):
        raise JobRefused(
            f"rename these columns in a query: {', '.join(sorted(reserved))}"
        )
    projection = [F.col("*")] if reader.scan.query else columns(column_names)
    for configured_name, alias in (
        (reader.order_column, CURSOR),
        (reader.incremental, WATERMARK),
    ):
        if configured_name:
            (resolved_name,) = resolve_columns([configured_name], df.columns)
            projection.append(quoted_col(resolved_name).alias(alias))
    return df.select(projection)


def _open_parquet(spark: SparkSession, job: Job) -> Source:
    df = TableFolder(spark, job.reader.parameter["path"]).filtered(job.reader.scan)
    return Source(df, keyed=bool(job.reader.primary_key))


def _open_csv(spark: SparkSession, job: Job) -> Source:
    """Open table NAME from a CSV writer's output, a directory NAME, or the file NAME.csv."""
    scan = job.reader.scan
    params = job.reader.parameter
    path = f"{params['path']}/{scan.table}"
    if CsvTable(spark, path).exists():
        df = CsvTable(spark, path).read()
        malformed_df = None
    else:
        schema_ddl = params.get("fields")
        df, malformed_df = read_csv(
            spark,
            path if Location(spark, path).exists() else f"{path}.csv",
            StructType.fromDDL(schema_ddl) if schema_ddl else None,
            params.get("options"),
        )
    if scan.query:
        df = query_tables(spark, scan.query, {scan.table: df})
    if scan.where:
        df = df.filter(scan.where)
    return Source(df, keyed=bool(job.reader.primary_key), unreadable=malformed_df)


def _open_database(spark: SparkSession, job: Job) -> Source:
    """Open a database source, treating the job's key as unique only if the catalog confirms it."""
    reader, scan = job.reader, job.reader.scan
    database = Database.from_parameter(spark, reader.kind, reader.parameter)
    ranges = database.ranges(
        scan, job.channels, reader.batch_size, reader.order_column, reader.balanced
    )
    definition = (
        TableDefinition(StructType()) if scan.query else database.describe(scan.table)
    )
    unique_columns = [
        key.name.lower() for key in definition.keys if key.name in definition.required
    ]
    return Source(
        ranges.whole(),
        keyed=reader.primary_key.lower() in unique_columns,
        waves=lambda: (
            _select_source_columns(chunk_df, reader) for chunk_df in ranges.waves()
        ),
    )
