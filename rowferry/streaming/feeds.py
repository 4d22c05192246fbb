"""Read Parquet files as a stream and pass each micro-batch to a sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from rowferry.errors import JobRefused
from rowferry.filesystem import Location
from rowferry.functions.columns import all_of, any_of, quoted_col, columns
from rowferry.functions.values import exact_text, parse_literal
from rowferry.operators.skew import skew_join
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize, scratch_scope

Sink = Callable[[DataFrame], None]
"""A callable that processes one micro-batch."""

MAX_FILES_PER_TRIGGER = 10_000
_MAX_OUTLIERS = 32

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Return a streaming DataFrame over a directory of Parquet files or a single file."""
    location = Location(spark, path)
    if not location.exists():
        raise JobRefused(f"there is no feed at {path}")
    if not location.is_folder():
        # Spark can only stream a single file if its path is a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start_stream(
    stream_df: DataFrame, sink: Sink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint.

    `every` is the trigger interval. If omitted, the query processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            sink(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def process_available(stream_df: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Process all input that has arrived since the checkpoint, blocking until done."""
    start_stream(stream_df, sink, checkpoint).awaitTermination()


def find_matching_rows(
    table: StoredTable, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the table rows that match the micro-batch on `join_keys`.

    The batch's key ranges are pushed down to the scan to skip files from older batches. The
    `_MAX_OUTLIERS` smallest keys are matched individually so a few late rows do not widen a range.
    """
    if not table.files():
        return table.read()
    keys_df = batch_df.select(columns(join_keys)).dropna().distinct()
    table_df = table.read()
    if len(table.files()) > 1:
        keys_df = materialize(keys_df)
        table_df = table_df.filter(
            all_of(_build_pushdown_filter(keys_df, field) for field in keys_df.schema)
        )
    return skew_join(table_df, keys_df, join_keys, "left_semi")


def _build_pushdown_filter(keys_df: DataFrame, field: StructField) -> Column:
    """Build a predicate that covers all of a column's values and can use Parquet statistics."""
    col = quoted_col(field.name)
    data_type = field.dataType
    smallest_df = keys_df.select(col).distinct().orderBy(col).limit(_MAX_OUTLIERS + 1)
    bounds_df = (
        smallest_df.union(keys_df.agg(F.max(col)))
        .orderBy(col)
        .select(exact_text(col, data_type))
    )
    literals = [parse_literal(text, data_type) for (text,) in bounds_df.collect()]
    in_range = col.between(literals[-2:][0], literals[-1])
    return in_range | any_of(col == outlier for outlier in literals[:-2])
