"""Synthetic user generation and post-load sanity checks."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.paging import get_page_by_offset
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.sources.synthetic import DEFAULT_USER_COUNT, synthetic_users
from rowferry.workspace import resolve_work_dir

log = logging.getLogger(__name__)


def populate_user_table(
    spark: SparkSession, path: str, count: int = DEFAULT_USER_COUNT, seed: int = 0
) -> DataFrame:
    """Overwrite the table at `path` with synthetic users and log their counts by status."""
    users_df = StoredTable.holding(synthetic_users(spark, count, seed), path).read()
    log.info(
        "generated users: %s", users_df.agg(*_status_count_exprs()).first().asDict()
    )
    return users_df


def generate_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate a user table for load tests with the same row count as the source."""
    count = TableFolder(spark, data_dir)["src_users"].count()
    return populate_user_table(
        spark, f"{resolve_work_dir(spark, work_dir)}/users", count
    )


def verify_user_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts and the `created_at` range for the source and target user tables."""
    tables = TableFolder(spark, data_dir)
    source_stats_df, target_stats_df = (
        tables[name].agg(
            F.lit(name).alias("table_name"),
            *_status_count_exprs(),
            F.min("created_at").alias("earliest_record"),
            F.max("created_at").alias("latest_record"),
        )
        for name in ("src_users", "dst_users")
    )
    return source_stats_df.union(target_stats_df)


def get_first_users(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the users with the lowest ids."""
    users_df = TableFolder(spark, data_dir)["src_users"]
    page_df = get_page_by_offset(
        users_df.select("id", "username", "email", "full_name", "status"),
        ["id"],
        0,
        count,
    )
    return page_df.withColumn("position", F.col("position").cast("int"))


def _status_count_exprs() -> list[Column]:
    return [
        F.count("*").alias("total_records"),
        F.count_if(F.col("status") == 1).alias("active_users"),
        F.count_if(F.col("status") == 0).alias("inactive_users"),
    ]
