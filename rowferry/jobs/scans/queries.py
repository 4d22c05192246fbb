"""Table scans, source queries and pagination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.paging import (
    with_page_numbers,
    get_page_after_cursor,
    get_page_by_offset,
)
from rowferry.operators.sizing import count_rows_per_table
from rowferry.operators.tie_audit import audit_tie_losses
from rowferry.sources.scan import Scan, TableFolder

ACCOUNT_COLUMNS = ("org_no", "cons_id", "cons_no", "contract_cap", "build_date")
NEW_OR_OVERLOADED_FILTER = (
    "status_code <> '9' and (build_date >= '2023-01-01' or run_cap > contract_cap)"
)

ACCOUNTS_WITH_OWNERS_SQL = """
    select c.cons_id, c.cust_id, c.status_code, c.contract_cap, u.username, u.email
    from consumers c left join src_users u on u.id = c.cust_id
    where c.status_code = '0' or c.status_code = '1'
"""
# With two distinct counts plus other aggregates, Spark expands each row into three wide copies.
# Two narrower copies suffice, and pre-aggregating by value spreads skewed user ids across tasks.
CHANGES_PER_USER_SQL = """
    with seq_or_email as (
        select id, null as seq, email, 1 as deliveries, updated_at from user_changes
        union all
        select id, seq, null as email, 0 as deliveries, null as updated_at from user_changes
    ), per_value as (
        select id, seq, email, sum(deliveries) as deliveries, max(updated_at) as updated_at
        from seq_or_email
        group by id, seq, email
    )
    select id, sum(deliveries) as deliveries, count(seq) as changes,
           count(email) as emails, max(updated_at) as last_updated_at
    from per_value
    group by id
"""


def scan_columns_where(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ACCOUNT_COLUMNS,
    where: str = NEW_OR_OVERLOADED_FILTER,
) -> DataFrame:
    """Read consumers, pushing the column selection and filter down to the Parquet scan."""
    return TableFolder(spark, data_dir).read(Scan("consumers", tuple(columns), where))


def scan_join_query(
    spark: SparkSession,
    data_dir: str,
    query: str = ACCOUNTS_WITH_OWNERS_SQL,
    where: str = "contract_cap >= 8",
) -> DataFrame:
    """Read a join query as a source: by default, high-capacity open accounts and their owners."""
    return TableFolder(spark, data_dir).read(Scan(query=query, where=where))


def scan_grouped_query(
    spark: SparkSession,
    data_dir: str,
    query: str = CHANGES_PER_USER_SQL,
    where: str = "changes > 1",
) -> DataFrame:
    """Read an aggregate query as a source: by default, users with more than one change."""
    return TableFolder(spark, data_dir).read(Scan(query=query, where=where))


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change feed rows read by table and query scans, with and without a filter."""
    tables = TableFolder(spark, data_dir)
    query = "select distinct id, status from user_changes"
    active_filter = "status = 1"
    scans = {
        "table": Scan("user_changes"),
        "table_where": Scan("user_changes", where=active_filter),
        "query": Scan(query=query),
        "query_where": Scan(query=query, where=active_filter),
    }
    sources = {kind: tables.read(scan) for kind, scan in scans.items()}
    return count_rows_per_table(sources, "source_kind", "row_count")


def page_by_offset(
    spark: SparkSession, data_dir: str, offset: int = 100, page_size: int = 100
) -> DataFrame:
    """Return a page of consumers sorted by office. Account id breaks ties for stable pagination."""
    consumers_df = TableFolder(spark, data_dir)["consumers"]
    projected_df = consumers_df.select("cons_id", "org_no", "cons_no", "cons_name")
    return get_page_by_offset(projected_df, ["org_no", "cons_id"], offset, page_size)


def page_by_cursor(
    spark: SparkSession,
    data_dir: str,
    last_id: int | None = 100_000,
    page_size: int = 1_000,
) -> DataFrame:
    """Return the page of non-disabled users after `last_id`, with the next cursor value."""
    scan = Scan(
        "src_users",
        ("id", "username", "email", "status"),
        "status = 1 or status is null",
    )
    return get_page_after_cursor(
        TableFolder(spark, data_dir).read(scan), "id", last_id, page_size
    )


def assign_page_numbers(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Assign row and page numbers to distinct changes, ordered by user id and sequence number."""
    keys_df = TableFolder(spark, data_dir)["user_changes"].select("seq", "id")
    return with_page_numbers(keys_df.distinct(), ["id", "seq"], page_size, like=keys_df)


def count_skipped_cursor_ties(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Count the users each page would skip due to ties if `created_at` were the cursor."""
    return audit_tie_losses(
        TableFolder(spark, data_dir)["src_users"], "created_at", page_size
    )
