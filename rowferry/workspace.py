"""Materialize intermediate results to a directory shared by all executors.

Materializing a DataFrame truncates its lineage, makes its rows stable across actions, gives Spark
accurate size statistics, and protects it against executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import RowferryError
from rowferry.filesystem import ScratchFolder
from rowferry.session import is_local_mode

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir.

    Only a local session may do without one. It gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RowferryError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rowferry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the directory for a job's tables: `work_dir` to resume earlier work, or a new path."""
    return work_dir or f"{get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized inside the block when the block exits.

    Yields a function that materializes a DataFrame in the enclosing scope so it outlives the block.
    """
    outer_dir = _scratch.get() or get_checkpoint_dir(spark)
    with ScratchFolder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scratch.set(scratch_dir.path)
        try:
            yield lambda df: _store([df], outer_dir)
        finally:
            _scratch.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared directory and read it back."""
    return materialize_sequentially(df.sparkSession, [df])


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Materialize one or more DataFrames, one at a time, and return their union."""
    return _store(dfs, _scratch.get() or get_checkpoint_dir(spark))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, which needs only Parquet metadata."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def _store(dfs: Iterable[DataFrame], parent_dir: str) -> DataFrame:
    out_dir = f"{parent_dir}/rows-{uuid.uuid4().hex}"
    for i, df in enumerate(dfs):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.mode("append" if i else "error").parquet(out_dir)
    return df.sparkSession.read.schema(df.schema).parquet(out_dir)
