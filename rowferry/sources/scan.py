"""Read or query a directory of Parquet tables."""

import re
import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import JobRefused
from rowferry.filesystem import Location
from rowferry.functions.columns import columns
from rowferry.operators.mapping import resolve_columns
from rowferry.sources.stored import StoredTable

_SUFFIX = ".parquet"
_temp_view_lock = threading.Lock()


@dataclass(frozen=True)
class Scan:
    """A job's input: either a table and column list or a SQL query, with an optional filter.

    The filter applies to the whole result. It may reference columns that are not selected,
    unless the query's aggregation drops them.
    """

    table: str = ""
    columns: tuple[str, ...] = ()
    where: str = ""
    query: str = ""


class TableFolder:
    """A directory used as a database. Table NAME resolves to NAME.parquet or stored table NAME."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def parquet_path(self, name: str) -> str:
        return f"{self.path}/{name}{_SUFFIX}"

    def __getitem__(self, name: str) -> DataFrame:
        if Location(self.spark, self.parquet_path(name)).exists():
            return self.spark.read.parquet(self.parquet_path(name))
        return StoredTable(self.spark, f"{self.path}/{name}").read()

    def read(self, scan: Scan) -> DataFrame:
        df = self.filtered(scan)
        if scan.query:
            return df
        return df.select(columns(resolve_columns(scan.columns, df.columns)))

    def filtered(self, scan: Scan) -> DataFrame:
        """Return the scan's filtered rows before column projection."""
        if not scan.query and not scan.table:
            raise JobRefused("a scan needs a table or a query")
        df = self._query(scan.query) if scan.query else self[scan.table]
        return df.filter(scan.where) if scan.where else df

    def _query(self, query: str) -> DataFrame:
        tokens = set(re.findall(r"\w+", query.lower()))
        names = {
            name.removesuffix(_SUFFIX)
            for name in Location(self.spark, self.path).names()
        }
        return query_tables(
            self.spark, query, {n: self[n] for n in names if n.lower() in tokens}
        )


def query_tables(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve a SQL query against named DataFrames, then restore any shadowed temp views."""
    with _temp_view_lock:
        shadowed_views = {}
        for name, df in tables.items():
            existing_df = spark.table(name) if spark.catalog.tableExists(name) else None
            if spark.catalog.dropTempView(name):
                shadowed_views[name] = existing_df
            df.createTempView(name)
        try:
            return spark.sql(query)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)
