"""Jobs that plan batches, key ranges and writer assignments."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.batching import (
    assign_key_batches,
    assign_batches_by_bytes,
    assign_keys_to_writers,
    summarize_batches,
)
from rowferry.operators.ranges import (
    compute_balanced_ranges,
    compute_equal_width_ranges,
)
from rowferry.operators.sizing import (
    DEFAULT_PACKET_BYTES,
    packet_budget,
    plan_batches,
    plan_statements,
)
from rowferry.sources.scan import TableFolder

SOURCE_TABLES = (
    "src_users",
    "user_changes",
    "legacy_users",
    "consumers",
    "orders",
    "lineitem",
    "nation",
)


def batch_by_key(
    spark: SparkSession, data_dir: str, batch_size: int = 1_000
) -> DataFrame:
    """Batch the change feed by user id, keeping each user's changes in the same batch."""
    batches_df = assign_key_batches(
        TableFolder(spark, data_dir)["user_changes"], "id", batch_size
    )
    summary_df = summarize_batches(batches_df, "id")
    return summary_df.withColumnsRenamed(
        {"first_key": "first_id", "last_key": "last_id"}
    )


def batch_by_bytes(
    spark: SparkSession, data_dir: str, packet_bytes: int = DEFAULT_PACKET_BYTES
) -> DataFrame:
    """Group documents into batches of about one packet each, even when row sizes are skewed."""
    documents_df = TableFolder(spark, data_dir)["documents"]
    return assign_batches_by_bytes(documents_df, "doc_id", packet_budget(packet_bytes))


def plan_equal_width_ranges(
    spark: SparkSession, data_dir: str, num_readers: int = 24
) -> DataFrame:
    """Report each reader's load if consumers are partitioned into equal-width `cust_id` ranges."""
    return compute_equal_width_ranges(
        TableFolder(spark, data_dir)["consumers"], "cust_id", num_readers
    )


def plan_balanced_ranges(
    spark: SparkSession, data_dir: str, num_readers: int = 24
) -> DataFrame:
    """Compute `cons_id` ranges that give each reader about the same number of consumers."""
    return compute_balanced_ranges(
        TableFolder(spark, data_dir)["consumers"], "cons_id", num_readers
    )


def assign_writers(
    spark: SparkSession, data_dir: str, num_writers: int = 4
) -> DataFrame:
    """Assign each user in the change feed to a single writer, balancing load across writers."""
    changes_df = (
        TableFolder(spark, data_dir)["user_changes"].select("id", "seq").distinct()
    )
    return assign_keys_to_writers(changes_df, "id", num_writers)


def plan_batch_sizes(
    spark: SparkSession, data_dir: str, num_cores: int = 8, memory_mb: int = 4_096
) -> DataFrame:
    """Recommend read and write batch sizes for each source table based on its row count."""
    tables = TableFolder(spark, data_dir)
    return plan_batches(
        {name: tables[name] for name in SOURCE_TABLES}, num_cores, memory_mb
    )


def plan_statement_sizes(
    spark: SparkSession, data_dir: str, packet_bytes: int = DEFAULT_PACKET_BYTES
) -> DataFrame:
    """Estimate rows per INSERT for each table, both heuristically and from measured row sizes."""
    tables = TableFolder(spark, data_dir)
    table_names = ("src_users", "legacy_users", "documents")
    return plan_statements({name: tables[name] for name in table_names}, packet_bytes)
