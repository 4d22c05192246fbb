"""Parsing and validation of CSV lines, with per-file error limit checks.

`lines_df` has file_id, line_no and line. Line 1 of each file is its header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.definition import TableDefinition
from rowferry.functions.csv_records import split_record, unquote
from rowferry.operators.limits import ErrorLimits, over_record_limit, exceeds_error_rate
from rowferry.operators.screening import (
    COLUMN,
    REASON,
    ValidationRule,
    rejected,
    validate_rows,
)

LINE_KEY = ("file_id", "line_no")


def validate_lines(lines_df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Split each line after the header into string fields and check them with `validate_rows`.

    Lines are parsed independently, so an unbalanced quote only rejects its own line.
    """
    fields = F.col("_fields")
    split_df = lines_df.filter("line_no <> 1").withColumn(
        "_fields", split_record(F.col("line"))
    )
    parsed_df = split_df.withColumns(
        {
            name: unquote(F.get(fields, index))
            for index, name in enumerate(definition.columns)
        }
    )
    format_rules = [
        ValidationRule("malformed", None, fields.isNull()),
        ValidationRule("field_count", None, F.size(fields) != len(definition.columns)),
    ]
    return validate_rows(parsed_df, definition, first=format_rules).drop("_fields")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return rejected(validated_df).select(*LINE_KEY, "line", REASON, COLUMN)


def check_file_error_limits(
    lines_df: DataFrame, validated_df: DataFrame, limits: ErrorLimits
) -> DataFrame:
    """Check each file against the error limits, including header-only files.

    Returns:
        file_id, good_rows, error_rows, first_error_line and tripped (a limit was exceeded).
    """
    line_status_df = validated_df.select(
        *LINE_KEY, F.col(REASON).isNotNull().alias("bad")
    )
    headers_df = lines_df.filter("line_no = 1").select(*LINE_KEY)
    valid_count = F.count_if(~F.col("bad"))
    error_count = F.count_if(F.col("bad"))
    too_many_errors = over_record_limit(error_count, F.lit(limits.records))
    return (
        line_status_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            valid_count.alias("good_rows"),
            error_count.alias("error_rows"),
            F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_error_line"),
            (
                too_many_errors
                | exceeds_error_rate(error_count, valid_count, F.lit(limits.share))
            ).alias("tripped"),
        )
    )
