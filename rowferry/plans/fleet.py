"""Bulk validation of job files, given as a DataFrame of job_id and JSON body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions import json_values as js
from rowferry.functions.columns import all_of, any_of, case_when, is_true
from rowferry.operators.catalog import TABLE_KEY, list_table_columns
from rowferry.operators.mapping import WILDCARD
from rowferry.operators.skew import skew_join
from rowferry.plans import validation as rules
from rowferry.session import session_setting
from rowferry.workspace import materialize

_CONTENT = "$.job.content"
_DATABASE_KEYS = ("database", "service", "serviceName")


def validate_jobs(job_files_df: DataFrame) -> DataFrame:
    """Return whether each database-to-database job is valid, and its first failed rule if not."""
    document = F.col("document")
    has_single_entry = is_true(F.size(js.get_array(document, _CONTENT)) == 1)
    cases = [
        (~js.is_object(document), "json"),
        (~(has_single_entry & js.is_object(document, f"{_CONTENT}[0]")), "content"),
    ]
    for side in rules.SIDES:
        name = js.get_string(document, f"{_CONTENT}[0].{side}.name")
        is_supported = name.isin([kind + side for kind in rules.SERVER_KINDS])
        checks = (
            (name == kind + side, _has_invalid_parameters(side, kind))
            for kind in rules.SERVER_KINDS
        )
        cases.append((~is_true(is_supported), f"{side}_name"))
        cases.append((case_when(checks), f"{side}_parameter"))
    for path, bounds in rules.SETTING_BOUNDS.items():
        value = js.get_number(document, "$.job.setting." + ".".join(path))
        cases.append((_is_out_of_range(value, *bounds), "setting"))
    results_df = _evaluate_job_documents(
        job_files_df, case_when(cases).alias("problem")
    )
    return results_df.select(
        "job_id", F.col("problem").isNull().alias("valid"), "problem"
    )


def resolve_mappings(job_files_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Expand each job's column wildcards from the catalog and compare source and target columns.

    Returns:
        A DataFrame with job_id; status (unreadable, query, unknown_table, width_mismatch or ok);
        source_columns and target_columns, where resolved; and renamed, the number of positions
        at which the column names differ.
    """
    refs_df = _evaluate_job_documents(
        job_files_df, F.inline(F.array(*[_extract_table_ref(s) for s in rules.SIDES]))
    )
    is_explicit = is_true(F.size("listed") > 0) & ~is_true(
        F.array_contains("listed", WILDCARD)
    )
    column_names = F.when(is_explicit, F.col("listed")).otherwise(F.col("column_names"))
    jobs_df = (
        skew_join(
            refs_df, list_table_columns(catalog_df), TABLE_KEY, spread_by=["job_id"]
        )
        .groupBy("job_id")
        .agg(
            F.some(any_of(F.col(name).isNull() for name in TABLE_KEY)).alias(
                "unreadable"
            ),
            F.some("has_query").alias("query"),
            F.some(F.col("column_names").isNull()).alias("unknown_table"),
            *[
                F.max(F.when(F.col("side") == side, column_names)).alias(side)
                for side in rules.SIDES
            ],
        )
        .withColumn("width_mismatch", F.size("reader") != F.size("writer"))
    )
    issues = ("unreadable", "query", "unknown_table", "width_mismatch")
    status = case_when(((F.col(issue), issue) for issue in issues), "ok")
    is_resolved = status.isin("ok", "width_mismatch")
    name_mismatches = F.zip_with(
        "reader", "writer", lambda a, b: ~F.lower(a).eqNullSafe(F.lower(b))
    )
    return jobs_df.select(
        "job_id",
        status.alias("status"),
        F.when(is_resolved, F.array_join("reader", ",")).alias("source_columns"),
        F.when(is_resolved, F.array_join("writer", ",")).alias("target_columns"),
        F.when(status == "ok", F.size(F.array_remove(name_mismatches, False))).alias(
            "renamed"
        ),
    )


def _evaluate_job_documents(job_files_df: DataFrame, expr: Column) -> DataFrame:
    """Select job_id and an expression over the parsed document and its reader and writer parameters.

    The result is materialized while duplicate JSON keys are allowed in the session, so that Spark
    keeps the last value of each key, as the job loader does.
    """
    with session_setting(
        job_files_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        parsed_df = job_files_df.withColumn(
            "document", js.parse_json_document(F.col("body"))
        ).withColumns(
            {
                side: js.get_value(F.col("document"), f"{_CONTENT}[0].{side}.parameter")
                for side in rules.SIDES
            }
        )
        return materialize(parsed_df.select("job_id", expr))


def _has_invalid_parameters(side: str, kind: str) -> Column:
    params = F.col(side)
    has_required = all_of(
        any_of(js.has(params, f"$.{name}") for name in alternatives)
        for alternatives in rules.REQUIRED_PARAMETERS[kind]
    )
    violations = [~has_required]
    if kind not in rules.KINDS_WITHOUT_VALUE_RULES:
        violations.append(
            _is_out_of_range(js.get_number(params, "$.port"), *rules.PORTS)
        )
        violations.append(js.get_number(params, "$.batchSize") <= 0)
        if side == "writer":
            violations.append(
                ~js.get_string(params, "$.writeMode").isin(*rules.WRITE_MODES)
            )
    return any_of(violations)


def _is_out_of_range(value: Column, min_value: int, max_value: int | None) -> Column:
    return (
        value < min_value if max_value is None else ~value.between(min_value, max_value)
    )


def _extract_table_ref(side: str) -> Column:
    params = F.col(side)
    query = js.get_string(params, "$.selectSql") if side == "reader" else F.lit("")
    return F.struct(
        F.lit(side).alias("side"),
        F.coalesce(
            *[js.get_string(params, f"$.{key}") for key in _DATABASE_KEYS]
        ).alias("db_name"),
        js.get_string(params, "$.table").alias("table_name"),
        js.get_array(params, "$.columns", "string").alias("listed"),
        is_true(query != "").alias("has_query"),
    )
