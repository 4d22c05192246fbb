"""Read and write RFC 4180 CSV files with lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from rowferry.errors import IntegrityError
from rowferry.filesystem import Location, publish_directory
from rowferry.functions.columns import quoted_col
from rowferry.functions.csv_records import is_valid_record, join_record, quote
from rowferry.functions.values import exact_text
from rowferry.operators.ordering import with_row_numbers, with_running_totals
from rowferry.operators.skew import skew_join
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize

CORRUPT_RECORD = "unreadable_record"
MAX_RECORD_LINES = 10_000
_LINE_END = "\r\n"
_FILE_ORDER = ["file_block_start", "read_order"]

# Values can contain line breaks, so files are not splittable and their size must be capped.
_MAX_ROWS_PER_FILE = 1_000_000


class CsvTable(StoredTable):
    """A stored table backed by CSV `files`, for CSV-only tools. Binary values are hex-encoded."""

    def _write_rows(self, rows: DataFrame, folder: str) -> None:
        write_csv(rows, folder)

    def _read_rows(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return _read_written_csv(self.spark, paths, schema)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with `rows` as .csv files, and return the data read back from it.

    The files are published only after their row count has been verified.
    """
    spark = rows.sparkSession

    def write_and_verify(folder: str) -> None:
        write_csv(rows, folder)
        expected = rows.count()
        actual = _read_written_csv(spark, [folder], rows.schema).count()
        if actual != expected:
            raise IntegrityError(
                f"the export reads back as {actual} rows instead of {expected}"
            )

    publish_directory(spark, path, write_and_verify)
    return _read_written_csv(spark, [path], rows.schema)


def write_csv(
    rows: DataFrame, folder: str, rows_per_file: int = _MAX_ROWS_PER_FILE
) -> None:
    """Write UTF-8 CSV files, each with a header, to a new directory without a shuffle."""
    header = join_record([quote(F.lit(name)) for name in rows.columns])
    record = join_record([_format_csv_field(field) for field in rows.schema])
    # The lower 33 bits of monotonically_increasing_id are the row index within a partition. Without
    # the explode, Spark would number a local relation's rows at planning time, before partitioning.
    records_df = rows.select(F.explode(F.array(record)).alias("record"))
    is_first_in_file = F.monotonically_increasing_id() % 2**33 % rows_per_file == 0
    text_df = records_df.select(
        F.concat_ws(_LINE_END, F.when(is_first_in_file, header), "record")
    )
    text_df.write.option("maxRecordsPerFile", rows_per_file).text(
        folder, lineSep=_LINE_END
    )
    Location(rows.sparkSession, folder).change_suffixes(".txt", ".csv")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with headers, returning valid rows and malformed lines (in `CORRUPT_RECORD`).

    Without a schema, columns are strings named by the header. `options` are Spark's CSV options.
    By default each line is one record, so an unbalanced quote corrupts only that line. With the
    multiLine option, a quoted value may span up to `MAX_RECORD_LINES` lines, and each line of a
    malformed record is reported as an error. In both modes, large files are read in parallel.
    """
    merged_opts = {**_read_options(), **(options or {})}
    opts = {name.lower(): str(value) for name, value in merged_opts.items()}
    multi_line, header = (
        opts.pop(key, "").lower() == "true" for key in ("multiline", "header")
    )
    schema_reader = spark.read.options(**opts, header=header, multiLine=multi_line)
    fields = list(schema or schema_reader.csv(path).schema)
    separator = opts.get("sep", opts.get("delimiter", ","))
    quote_char = opts.get("quote") or '"'
    escape = opts["escape"]

    line_end = opts.pop("linesep", "\n" if multi_line else None)
    lines_df = _scan_lines(
        spark, path, line_end, opts.pop("encoding", opts.pop("charset", None))
    )
    records_df = (
        _joined(lines_df, quote_char, escape)
        if multi_line
        else lines_df.withColumn("whole", F.lit(True))
    )
    if header:
        first_blocks = lines_df.filter("file_block_start = 0").groupBy("file_path")
        headers_df = first_blocks.agg(F.min("read_order").alias("read_order"))
        records_df = records_df.join(materialize(headers_df), "read_order", "left_anti")
    line = F.col("line")
    if comment := opts.pop("comment", None):
        records_df = records_df.filter(~line.startswith(comment))
    if len(fields) > 1:
        records_df = records_df.filter(line != "")

    permissive_schema = StructType([*fields, StructField(CORRUPT_RECORD, StringType())])
    row = F.from_csv(
        line,
        permissive_schema.toDDL(),
        {**opts, "columnNameOfCorruptRecord": CORRUPT_RECORD},
    )
    is_valid = (
        is_valid_record(line, separator, quote_char, escape)
        & F.col("row")[CORRUPT_RECORD].isNull()
    )
    corrupt_record = F.when(~(F.col("whole") & is_valid) & (line != ""), line).alias(
        CORRUPT_RECORD
    )
    parsed_df = materialize(
        records_df.withColumn("row", row).select("row", corrupt_record)
    )
    valid_df = (
        parsed_df.filter(F.col(CORRUPT_RECORD).isNull())
        .select("row.*")
        .drop(CORRUPT_RECORD)
    )
    return valid_df, parsed_df.select(
        F.explode(F.split(CORRUPT_RECORD, "\n")).alias(CORRUPT_RECORD)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files into the columns file_id, line_no, line and file_path.

    Files are numbered in path order. Large files are read in parallel.
    """
    lines_df = _scan_lines(spark, folder)
    files_df = with_row_numbers(
        lines_df.select("file_path").distinct(), ["file_path"], "file_id"
    )
    joined_df = skew_join(
        lines_df,
        materialize(files_df),
        ["file_path"],
        "inner",
        spread_by=["read_order"],
    )
    numbered_df = with_row_numbers(
        joined_df, _FILE_ORDER, "line_no", ["file_path"], like=lines_df
    )
    return numbered_df.select("file_id", "line_no", "line", "file_path")


def _scan_lines(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read each line along with its file_path and the `_FILE_ORDER` columns."""
    line = (
        F.decode(F.col("value").cast("binary"), encoding)
        if encoding
        else F.col("value")
    )
    return materialize(
        spark.read.text(path, lineSep=line_end).select(
            line.alias("line"),
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id().alias("read_order"),
        )
    )


def _joined(lines_df: DataFrame, mark: str, escape: str) -> DataFrame:
    """Reassemble multi-line records by concatenating lines while a quote (`mark`) is open.

    Each record takes the read_order of its first line. Records longer than `MAX_RECORD_LINES` are
    left as separate lines, with `whole` set to false.
    """
    stripped_line = F.col("line")
    if escape != mark:
        stripped_line = F.replace(
            F.replace(stripped_line, F.lit(escape * 2)), F.lit(escape + mark)
        )
    quote_count = F.length(stripped_line) - F.length(
        F.replace(stripped_line, F.lit(mark))
    )
    counted_df = materialize(
        with_running_totals(
            lines_df, _FILE_ORDER, {"quotes": quote_count}, ["file_path"]
        )
    )
    starts_record = ((F.col("quotes") - quote_count) % 2 == 0).cast("int")
    numbered_df = materialize(
        with_running_totals(
            counted_df, _FILE_ORDER, {"record": starts_record}, ["file_path"]
        )
    )

    record_key = ["file_path", "record"]
    oversized_df = (
        numbered_df.groupBy(record_key)
        .count()
        .filter(F.col("count") > MAX_RECORD_LINES)
    )
    flagged_df = skew_join(
        numbered_df, materialize(oversized_df), record_key, spread_by=["read_order"]
    )
    split_key = F.when(F.col("count").isNotNull(), F.col("read_order")).alias("apart")
    sorted_lines = F.sort_array(F.collect_list(F.struct(*_FILE_ORDER, "line")))
    return (
        flagged_df.groupBy(*record_key, split_key)
        .agg(sorted_lines.alias("lines"))
        .select(
            F.regexp_replace(F.array_join("lines.line", "\n"), r"\r\z", "").alias(
                "line"
            ),
            F.col("lines")[0]["read_order"].alias("read_order"),
            F.col("apart").isNull().alias("whole"),
        )
    )


def _read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files produced by `write_csv`."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # A single-column null is a blank line, which Spark skips unless CR is the field separator.
    separators = (
        {"lineSep": _LINE_END} if len(schema) > 1 else {"sep": "\r", "lineSep": "\n"}
    )
    raw_df = spark.read.options(**_read_options(), **separators, multiLine=True).csv(
        list(paths), string_schema
    )

    def cast_field(field: StructField) -> Column:
        text = quoted_col(field.name)
        is_binary = isinstance(field.dataType, BinaryType)
        return (F.unhex(text) if is_binary else text.cast(field.dataType)).alias(
            field.name
        )

    return raw_df.select([cast_field(field) for field in schema])


def _read_options() -> dict[str, str]:
    """Return the default CSV reader options.

    Spark reads an unquoted empty field as `nullValue`; a random one keeps `""` an empty string.
    """
    return {"header": "true", "escape": '"', "nullValue": uuid.uuid4().hex}


def _format_csv_field(field: StructField) -> Column:
    text = exact_text(quoted_col(field.name), field.dataType)
    skip_quoting = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    )
    return text if skip_quoting else quote(text)
