"""Jobs that import and export user data via CSV files and databases."""

from collections.abc import Mapping
from contextlib import nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import JobRefused
from rowferry.jobs.tables import CSV_USER_DEFINITION, USERS_BY_ID
from rowferry.operators.csv_lines import LINE_KEY, get_rejected_lines, validate_lines
from rowferry.operators.limits import ErrorLimits
from rowferry.operators.mapping import truncate_timestamps
from rowferry.operators.merging import get_latest_per_key
from rowferry.operators.screening import accepted
from rowferry.plans.batches import load_passing_files
from rowferry.plans.job import load_job
from rowferry.plans.quarantine import quarantine_rows
from rowferry.plans.runner import require_done, run_job
from rowferry.plans.validation import FILE_KINDS
from rowferry.sources.csv_files import export_csv
from rowferry.sources.database import Database, embedded_database
from rowferry.sources.scan import Scan, TableFolder
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize, resolve_work_dir

JOB_FILES_DIR = Path(__file__).parent / "files"
FILE_ERROR_LIMITS = ErrorLimits(records=-1, share=0.02)
_DATABASE_CONF_PREFIX = "spark.rowferry.database"


def import_users_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV lines into a typed table, keeping the latest valid line per user."""
    base_dir = resolve_work_dir(spark, work_dir)
    lines_df = TableFolder(spark, data_dir)["user_csv_lines"]
    validation_df = materialize(validate_lines(lines_df, CSV_USER_DEFINITION))
    valid_df = accepted(validation_df, CSV_USER_DEFINITION).drop("line")
    lines_read = lines_df.filter("line_no <> 1").count()
    quarantine_rows(
        get_rejected_lines(validation_df),
        valid_df,
        lines_read,
        f"{base_dir}/quarantine",
    )
    target = StoredTable.open_or_create(
        spark, f"{base_dir}/target", CSV_USER_DEFINITION
    )
    target.merge(get_latest_per_key(valid_df, ["id"], LINE_KEY))
    return target.read()


def publish_files_gated(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limits: ErrorLimits = FILE_ERROR_LIMITS,
) -> DataFrame:
    """Load only the incoming CSV files within the error limits, and report on every file."""
    lines_df = TableFolder(spark, data_dir)["user_csv_lines"]
    return load_passing_files(
        lines_df, CSV_USER_DEFINITION, limits, resolve_work_dir(spark, work_dir)
    )


def export_users_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export users as CSV to `<work_dir>/export` and return the rows read back from the files."""
    users_df = truncate_timestamps(TableFolder(spark, data_dir)["src_users"])
    return export_csv(users_df, f"{resolve_work_dir(spark, work_dir)}/export")


def database_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload a database's user table with parallel writers, and read it back in key ranges.

    Configure the connection with spark.rowferry.database.url, .username and .password. If no URL
    is set, a local session falls back to an embedded database.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    credentials = {
        name: spark.conf.get(f"{_DATABASE_CONF_PREFIX}.{name}", "")
        for name in ("username", "password")
    }
    configured_url = spark.conf.get(f"{_DATABASE_CONF_PREFIX}.url", None)
    with (
        nullcontext(configured_url) if configured_url else embedded_database(spark)
    ) as url:
        variables = {"source": data_dir, "target": base_dir, "url": url, **credentials}
        export_job = load_job(JOB_FILES_DIR / "users_to_database.json", variables)
        import_job = load_job(JOB_FILES_DIR / "users_from_database.json", variables)
        database = Database.from_parameter(
            spark, export_job.writer.kind, export_job.writer.parameter
        )
        database.create_if_missing(export_job.writer.table, USERS_BY_ID)
        require_done(run_job(spark, export_job, base_dir))
        require_done(run_job(spark, import_job, base_dir))
    return StoredTable(spark, f"{base_dir}/{import_job.writer.table}").read()


def copy_across_dialects(
    spark: SparkSession,
    job_file: str | Path,
    variables: Mapping[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Copy a table or query result between the databases in a job file and return the target rows.

    Source and target each use their own SQL dialect. `JOB_FILES_DIR` contains jobs for MySQL to
    PostgreSQL, Oracle to MySQL, and any pair of JDBC URLs.
    """
    job = load_job(job_file, variables)
    if job.reader.kind in FILE_KINDS or job.writer.kind in FILE_KINDS:
        raise JobRefused("both ends of the job must be databases")
    require_done(run_job(spark, job, work_dir))
    target = Database.from_parameter(spark, job.writer.kind, job.writer.parameter)
    return materialize(
        target.read(Scan(job.writer.table), job.channels, job.reader.batch_size)
    )
