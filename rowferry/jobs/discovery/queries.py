"""Jobs that discover keys and column mappings from job files, catalogs and data profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.catalog import select_pagination_keys
from rowferry.operators.profiling import (
    estimate_cardinality,
    find_minimal_keys,
    profile_columns,
)
from rowferry.plans.fleet import resolve_mappings, validate_jobs
from rowferry.sources.scan import TableFolder

CONSUMER_KEY_CANDIDATES = (
    "cons_id",
    "cust_id",
    "cons_no",
    "cust_query_no",
    "build_date",
    "status_code",
    "org_no",
    "mr_sect_no",
)


def validate_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation rule that each job file violates, without running any job."""
    return validate_jobs(TableFolder(spark, data_dir)["job_files"])


def resolve_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand wildcards in each job's column lists and check that source and target align."""
    tables = TableFolder(spark, data_dir)
    return resolve_mappings(tables["job_files"], tables["catalog_columns"])


def discover_paging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a declared key to use as the pagination key for each table in the catalog."""
    tables = TableFolder(spark, data_dir)
    return select_pagination_keys(tables["catalog_columns"], tables["catalog_indexes"])


def profile_candidate_keys(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("src_users", "consumers"),
) -> DataFrame:
    """Report each column's null and distinct counts, and whether it is a candidate key."""
    tables = TableFolder(spark, data_dir)
    profiles = [
        profile_columns(tables[n]).select(F.lit(n).alias("table_name"), "*")
        for n in table_names
    ]
    return reduce(DataFrame.union, profiles)


def discover_composite_keys(
    spark: SparkSession,
    data_dir: str,
    candidate_cols: Sequence[str] = CONSUMER_KEY_CANDIDATES,
) -> DataFrame:
    """Find all minimal combinations of the candidate columns that uniquely identify a consumer."""
    return find_minimal_keys(TableFolder(spark, data_dir)["consumers"], candidate_cols)


def estimate_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each change feed column in a single pass."""
    return estimate_cardinality(TableFolder(spark, data_dir)["user_changes"])
