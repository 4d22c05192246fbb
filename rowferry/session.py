"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A local session runs many short queries for a single user, so minimize per-query overhead.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the session that spark-submit provides."""
    config = {**_LOCAL_SETTINGS, "spark.driver.memory": memory, **(settings or {})}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("rowferry")
    spark = builder.config(map=config).getOrCreate()
    if _SHUFFLE_PARTITIONS_KEY not in config:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, sharing its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for shuffle stages."""
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config for actions run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so small Spark jobs can use idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
