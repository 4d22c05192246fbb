"""Relational database access over JDBC.

Data is transferred only through Spark's parallel reader and writer. The driver-side connection is
used for SQL statements, partition bounds and catalog lookups.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import batched, pairwise
from typing import Any, NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.definition import TableDefinition, UniqueKey
from rowferry.errors import JobRefused, RowferryError
from rowferry.operators.mapping import resolve_columns
from rowferry.operators.ranges import approx_quantile_boundaries
from rowferry.session import is_local_mode, create_small_df
from rowferry.sources.dialects import get_dialect_for_scheme, get_dialect_for_url
from rowferry.sources.scan import Scan

SQL_ERRORS = (Py4JJavaError, PySparkException)
# SQLSTATE classes for data exceptions, constraint violations, authorization failures and invalid
# statements, plus Derby's SQLSTATE for a non-sortable type.
_PERMANENT_SQLSTATE_PREFIXES = ("22", "23", "28", "42", "X0X67")
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
# The java.sql.Types codes for CHAR, VARCHAR, NCHAR and NVARCHAR.
_BOUNDED_TEXT_JDBC_TYPES = {"1", "12", "-15", "-9"}
_SELECT_LIST = re.compile(
    r"\s*select\s+(?P<items>[^()']+?)\s+from\s+(?P<rest>.+)", re.I | re.S
)


class KeyRanges(NamedTuple):
    """A scan partitioned by SQL predicates, read with at most `readers` concurrent connections."""

    read: Callable[[list[str]], DataFrame]
    conditions: list[str]
    readers: int

    def whole(self) -> DataFrame:
        """Return all rows as one DataFrame, with each task reading its ranges sequentially."""
        return self.read(self.conditions).coalesce(self.readers)

    def waves(self) -> Iterator[DataFrame]:
        """Yield all rows in batches with one range per task, so a retry rereads only that range."""
        return (
            self.read(list(batch)) for batch in batched(self.conditions, self.readers)
        )


class Database:
    """A client for one schema of a database. The password is only ever passed to JDBC."""

    ROWS_PER_RANGE = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.dialect = get_dialect_for_url(url)
        self._url = url
        self._properties = {**self.dialect.properties, **(properties or {})}

    @classmethod
    def from_parameter(
        cls, spark: SparkSession, kind: str, config: Mapping[str, Any]
    ) -> Self:
        """Create a client from the `parameter` section of a job's reader or writer."""
        credentials = {
            "user": config.get("username"),
            "password": config.get("password"),
        }
        options = {**credentials, **config.get("properties", {})}
        properties = {
            name: str(value)
            for name, value in options.items()
            if value not in (None, "")
        }
        url = get_dialect_for_scheme(kind).url(config)
        return cls(spark, url, get_dialect_for_url(url).schema(config), properties)

    def qualified(self, table: str) -> str:
        return ".".join(
            self.dialect.quote(name) for name in (self.schema, table) if name
        )

    def run(self, statement: str) -> list[str | None]:
        """Execute a statement and return its first row as strings, or its affected row count."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            if not cursor.execute(statement):
                return [str(cursor.getUpdateCount())]
            result_set = cursor.getResultSet()
            num_cols = result_set.getMetaData().getColumnCount()
            return next(
                _iter_result_set(result_set, *range(1, num_cols + 1)), [None] * num_cols
            )

    def run_together(self, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def count(self, scan: Scan) -> int:
        """Count a scan's rows, pushing the count down to the database."""
        return int(self.run(f"SELECT COUNT(*) FROM {self._resolve(scan)[0]}")[0])

    def read(
        self,
        scan: Scan,
        readers: int,
        fetch_size: int,
        split_by: str | None = None,
        balanced: bool = False,
    ) -> DataFrame:
        """Read all `ranges` of a scan, `readers` at a time, without applying its column list."""
        return self.ranges(scan, readers, fetch_size, split_by, balanced).whole()

    def ranges(
        self,
        scan: Scan,
        readers: int,
        fetch_size: int,
        split_by: str | None = None,
        balanced: bool = False,
    ) -> KeyRanges:
        """Split a scan into one range per reader or per `ROWS_PER_RANGE` rows, whichever is more.

        The partition column is `split_by`, falling back to the table's key and then to the first
        column the database can sort. The ranges cover every row, including those with null keys.

        Args:
            balanced: For an integer key, first read only the key and split it at its quantiles
                instead of into equal-width ranges. Useful when the key has large gaps.
        """
        relation, schema = self._resolve(scan)
        if not split_by:
            keys = () if scan.query else self.describe(scan.table).keys
            split_by = keys[0].columns[0] if keys else schema.names[0]
        (split_col,) = resolve_columns([split_by], schema.names)

        def read_ranges(predicates: list[str]) -> DataFrame:
            reader = self._reader().options(fetchsize=fetch_size)
            return reader.jdbc(self._url, relation, predicates=predicates)

        row_count = int(self.run(f"SELECT COUNT(*) FROM {relation}")[0])
        num_ranges = min(max(readers, -(-row_count // self.ROWS_PER_RANGE)), row_count)
        candidates = sorted(
            schema, key=lambda f: (f.name != split_col, not _is_integer(f.dataType))
        )
        for field in candidates if num_ranges > 1 else ():
            key = self.dialect.quote(field.name)
            if not _is_integer(field.dataType):
                bounds = self._cuts_by_stepping(
                    relation, field, row_count // num_ranges
                )[: num_ranges - 1]
            elif (
                bounds := self._cuts_by_width(relation, key, num_ranges)
            ) and balanced:
                df = KeyRanges(
                    read_ranges, _build_range_predicates(key, bounds), readers
                ).whole()
                bounds = sorted(
                    set(
                        df.agg(
                            approx_quantile_boundaries(field.name, num_ranges)
                        ).first()[0]
                    )
                )
            if bounds:
                return KeyRanges(
                    read_ranges, _build_range_predicates(key, bounds), readers
                )
        if row_count > self.ROWS_PER_RANGE:
            raise JobRefused(
                f"{scan.table} has {row_count} rows and no column to split them on"
            )
        return KeyRanges(read_ranges, ["1 = 1"], readers)

    def current_schema(self) -> str | None:
        """Return the schema used to resolve unqualified names, falling back to the database."""
        with self._connect() as connection:
            return self.schema or connection.getSchema() or connection.getCatalog()

    def describe(
        self, table: str, keys_ignore_case: bool | None = None
    ) -> TableDefinition:
        """Read a table's columns, keys and constraints from the database catalog.

        Args:
            keys_ignore_case: Whether string keys are case-insensitive. Defaults to the dialect's
                usual behavior.
        """
        schema = self._resolve(Scan(table))[1]
        with self._connect() as connection:
            metadata = connection.getMetaData()
            table_ref = (
                connection.getCatalog(),
                self.schema or connection.getSchema(),
                table,
            )
            pk_rows = _iter_result_set(
                metadata.getPrimaryKeys(*table_ref), "KEY_SEQ", "COLUMN_NAME"
            )
            primary_key = tuple(
                name for _, name in sorted(pk_rows, key=lambda row: int(row[0]))
            )
            indexes = _parse_unique_indexes(
                metadata.getIndexInfo(*table_ref, True, True), schema
            )
            fields = (
                "TABLE_NAME",
                "COLUMN_NAME",
                "DATA_TYPE",
                "COLUMN_SIZE",
                "IS_NULLABLE",
            )
            column_rows = _iter_result_set(
                metadata.getColumns(*table_ref, None), *fields
            )
            column_specs = [row[1:] for row in column_rows if row[0] == table]

        ignore_case = (
            self.dialect.keys_ignore_case
            if keys_ignore_case is None
            else keys_ignore_case
        )
        pk_has_string = any(
            isinstance(schema[n].dataType, StringType) for n in primary_key
        )
        return TableDefinition(
            schema,
            primary_key,
            unique_keys=tuple(
                UniqueKey(cols, ignore_case)
                for cols in indexes
                if cols != primary_key or (ignore_case and pk_has_string)
            ),
            required=tuple(
                name for name, _, _, nullable in column_specs if nullable == "NO"
            ),
            max_lengths={
                n: int(size)
                for n, jdbc_type, size, _ in column_specs
                if jdbc_type in _BOUNDED_TEXT_JDBC_TYPES
            },
        )

    def create_if_missing(self, table: str, definition: TableDefinition) -> None:
        """Create the table if missing, with the definition's primary key and Spark's JDBC types."""
        try:
            self._resolve(Scan(table))
        except SQL_ERRORS:
            name = self.qualified(table)
            key = definition.primary_key
            fields = [
                StructField(f.name, f.dataType, f.name not in key)
                for f in definition.schema
            ]
            empty_df = create_small_df(self.spark, [], StructType(fields))
            empty_df.write.options(**self._properties).jdbc(self._url, name)
            if key:
                self.run(
                    f"ALTER TABLE {name} ADD PRIMARY KEY ({self.dialect.listed(key)})"
                )

    def append(self, table: str, df: DataFrame, batch_size: int) -> None:
        """Insert rows using one transaction per task and `batch_size` rows per statement."""
        writer = df.write.options(batchsize=batch_size, **self._properties)
        writer.jdbc(self._url, self.qualified(table), mode="append")

    @contextmanager
    def staging_table(self, template: str, cols: Sequence[str]) -> Iterator[str]:
        """Create a keyless staging table with `cols` from the `template` table; drop it on exit."""
        stage = f"stage_{uuid.uuid4().hex[:20]}"
        self.run(
            self.dialect.create_empty_copy(
                self.qualified(stage), self.qualified(template), cols
            )
        )
        try:
            yield stage
        finally:
            self.run(f"DROP TABLE {self.qualified(stage)}")

    def _cuts_by_width(self, relation: str, key: str, num_ranges: int) -> list[int]:
        """Return the inner boundaries of `num_ranges` equal-width ranges of an integer column."""
        min_max = self.run(f"SELECT MIN({key}), MAX({key}) FROM {relation}")
        if min_max[0] == min_max[1]:
            return []
        low, high = map(int, min_max)
        return sorted(
            {low + (high - low) * i // num_ranges for i in range(1, num_ranges)}
        )

    def _cuts_by_stepping(
        self, relation: str, field: StructField, step: int
    ) -> list[str]:
        """Return every `step`th value of a column as a SQL literal, in the database's sort order.

        Uses keyset pagination, so an index is scanned only once. Returns an empty list if the
        database cannot sort the column.
        """
        key, bounds = self.dialect.quote(field.name), []
        if not isinstance(
            field.dataType, (StringType, DecimalType, DateType, *_TIMESTAMP_TYPES)
        ):
            return bounds
        while True:
            predicate = f"{key} > {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
            query = f"SELECT {key} FROM {relation} WHERE {predicate} ORDER BY {key}"
            try:
                (value,) = self.run(self.dialect.row_at(query, step - 1))
            except SQL_ERRORS as error:
                if not is_permanent_error(error):
                    raise
                return []
            if (
                value is None
                or (bound := self._constant(value, field.dataType)) in bounds[-1:]
            ):
                return bounds
            bounds.append(bound)

    def _constant(self, text: str, data_type: DataType) -> str:
        if isinstance(data_type, DateType):
            return f"{{d '{text}'}}"
        if isinstance(data_type, _TIMESTAMP_TYPES):
            return self.dialect.time_constant(text)
        return (
            self.dialect.text_constant(text)
            if isinstance(data_type, StringType)
            else text
        )

    def _resolve(self, scan: Scan) -> tuple[str, StructType]:
        """Return a scan's FROM clause, in the database's SQL dialect, and its schema."""
        query = scan.query.strip().rstrip(";")
        relation = f"({query}) q" if query else self.qualified(scan.table)
        if scan.where:
            relation = f"(SELECT * FROM {relation} WHERE {scan.where}) w"
        try:
            return relation, self._reader().jdbc(self._url, relation).schema
        except SQL_ERRORS:
            parts = _SELECT_LIST.fullmatch(query)
            if not (scan.where and parts):
                raise
        # The filter may reference a column the query does not select, so apply the projection last.
        relation = f"(SELECT {parts['items']} FROM (SELECT * FROM {parts['rest']}) q"
        relation += f" WHERE {scan.where}) w"
        return relation, self._reader().jdbc(self._url, relation).schema

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(preferTimestampNTZ=True, **self._properties)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


def is_permanent_error(error: Exception) -> bool:
    """Return whether the error or any of its causes has a non-retryable SQLSTATE."""
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith(
            _PERMANENT_SQLSTATE_PREFIXES
        ):
            return True
        cause = cause.getCause()
    return False


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database, yield its URL and drop it on exit.

    It opens no port and is visible only to this process, so it works only in local mode.
    """
    if not is_local_mode(spark):
        raise RowferryError(
            "name a database that every executor reaches; none was given"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as a closed connection.
            if error.java_exception.getSQLState() != "08006":
                raise


def _iter_result_set(result_set: Any, *fields: str | int) -> Iterator[list[str | None]]:
    while result_set.next():
        yield [result_set.getString(field) for field in fields]


def _parse_unique_indexes(result_set: Any, schema: StructType) -> list[tuple[str, ...]]:
    """Return the columns of each unique index, excluding partial and expression indexes."""
    index_cols = defaultdict(list)
    for index, name, condition in _iter_result_set(
        result_set, "INDEX_NAME", "COLUMN_NAME", "FILTER_CONDITION"
    ):
        index_cols[index].append(None if condition else name)
    return sorted(
        {tuple(cols) for cols in index_cols.values() if set(cols) <= set(schema.names)}
    )


def _build_range_predicates(key: str, bounds: Sequence[int | str]) -> list[str]:
    inner_predicates = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} <= {bounds[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} > {bounds[-1]}",
    ]


def _is_integer(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale == 0 and data_type.precision <= 18
    return isinstance(data_type, IntegralType)
