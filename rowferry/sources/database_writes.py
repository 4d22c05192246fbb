"""Exactly-once bulk loading of database tables in size-limited transactions."""

import logging
import threading
import time
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowferry.errors import IntegrityError
from rowferry.filesystem import ScratchFolder
from rowferry.functions.columns import quoted_col
from rowferry.monitoring.entries import Batch
from rowferry.session import run_concurrently
from rowferry.sources.database import SQL_ERRORS, Database, is_permanent_error
from rowferry.sources.scan import Scan
from rowferry.workspace import get_checkpoint_dir

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3


class _TransactionChunk(NamedTuple):
    """A staged file to load in one transaction, with the SQL predicate for its key range."""

    path: str
    rows: int
    condition: str


def bulk_load_table(
    database: Database,
    table: str,
    df: DataFrame,
    max_writers: int,
    batch_size: int,
    key: str = "",
) -> list[Batch]:
    """Load `df` into an empty table with no other writers, and return one batch per transaction.

    Rows are range-partitioned by `key`, falling back to the first integer column, and each range
    is split into transactions of at most `Database.ROWS_PER_RANGE` rows. `max_writers` only limits
    concurrency. A failed transaction is retried individually unless the error is permanent.

    A task lost after committing writes duplicates when it reruns, so any range with a row count
    mismatch is deleted and reloaded individually. Without an integer column, that range is the
    whole table. If the load still fails, the table is left empty.
    """
    spark = database.spark
    attempts = Counter()
    aborted = threading.Event()

    def count_loaded(predicate: str = "") -> int:
        return database.count(Scan(table, where=predicate))

    def write_chunk(chunk: _TransactionChunk) -> Batch | None:
        while not aborted.is_set():
            attempts[chunk] += 1
            start_time = time.monotonic()
            try:
                chunk_df = spark.read.schema(df.schema).parquet(chunk.path).coalesce(1)
                database.append(table, chunk_df, batch_size)
            except SQL_ERRORS as error:
                if not is_permanent_error(error) and attempts[chunk] < MAX_ATTEMPTS:
                    log.warning("a write to %s failed and is repeated", table)
                    continue
                # The error may be a key violation from retrying a task that already committed.
                if count_loaded(chunk.condition) < expected_counts[chunk.condition]:
                    aborted.set()
                    raise
            return Batch(
                chunk.rows,
                attempts[chunk],
                round(1000 * (time.monotonic() - start_time)),
            )
        return None

    with ScratchFolder(spark, get_checkpoint_dir(spark)) as scratch:
        pending = chunks = _stage_chunks(
            database, df, key, max_writers, f"{scratch.path}/units"
        )
        expected_counts, batches = Counter(), {}
        for chunk in chunks:
            expected_counts[chunk.condition] += chunk.rows
        try:
            for _ in range(MAX_ATTEMPTS):
                batches.update(
                    zip(
                        pending,
                        run_concurrently(spark, write_chunk, pending, max_writers),
                    )
                )
                if (count := count_loaded()) == expected_counts.total():
                    return list(batches.values())
                mismatched = {
                    where
                    for where, expected in expected_counts.items()
                    if count_loaded(where) != expected
                }
                for predicate in mismatched:
                    database.run(
                        f"DELETE FROM {database.qualified(table)} WHERE {predicate}"
                    )
                pending = [chunk for chunk in chunks if chunk.condition in mismatched]
            raise IntegrityError(
                f"{table} holds {count} rows after writing {expected_counts.total()}"
            )
        except (*SQL_ERRORS, IntegrityError):
            database.run(f"DELETE FROM {database.qualified(table)}")
            raise


def _stage_chunks(
    database: Database, df: DataFrame, key: str, max_writers: int, folder: str
) -> list[_TransactionChunk]:
    """Stage `df` as Parquet, with one file per transaction."""
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    key = key if key in integer_cols else next(iter(integer_cols), "")
    num_ranges = max(max_writers, -(-df.count() // database.ROWS_PER_RANGE))
    partitioned_df = (
        df.repartitionByRange(num_ranges, quoted_col(key))
        if key
        else df.repartition(num_ranges)
    )
    staging_df = partitioned_df.withColumn("_range", F.spark_partition_id())
    staging_df.write.option("maxRecordsPerFile", database.ROWS_PER_RANGE).parquet(
        folder
    )

    key_col = quoted_col(key) if key else F.lit(0)
    file_stats = (
        database.spark.read.schema(staging_df.schema)
        .parquet(folder)
        .select("_range", "_metadata.file_name", key_col.alias("key"))
        .groupBy("_range", "file_name")
        .agg(F.count("*"), F.min("key"), F.max("key"), F.some(F.col("key").isNull()))
        .collect()
    )
    range_bounds = defaultdict(list)
    ranges_with_nulls = {
        range_id for range_id, *_, has_nulls in file_stats if has_nulls
    }
    for range_id, _, _, low, high, _ in file_stats:
        range_bounds[range_id] += [] if low is None else [low, high]

    def build_predicate(range_id: int) -> str:
        quoted_key = database.dialect.quote(key)
        bounds = range_bounds[range_id]
        clauses = (
            [f"{quoted_key} BETWEEN {min(bounds)} AND {max(bounds)}"] if bounds else []
        )
        return " OR ".join(
            clauses + [f"{quoted_key} IS NULL"] * (range_id in ranges_with_nulls)
        )

    return [
        _TransactionChunk(
            f"{folder}/{name}", row_count, build_predicate(range_id) if key else "1 = 1"
        )
        for range_id, name, row_count, *_ in sorted(file_stats)
    ]
