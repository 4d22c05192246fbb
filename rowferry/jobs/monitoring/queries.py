"""Reports on past runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.monitoring import batches, costs, runs
from rowferry.sources.scan import TableFolder
from rowferry.workspace import materialize

log = logging.getLogger(__name__)


def compute_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts, batch counts, timings and throughput for each run."""
    return runs.statistics(*_read_runs_and_log(spark, data_dir))


def compute_run_progress(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5
) -> DataFrame:
    """Reconstruct each run's progress at every reporting interval."""
    return runs.compute_progress(*_read_runs_and_log(spark, data_dir), interval_seconds)


def check_run_error_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run ended above its configured error limits."""
    return runs.check_error_limits(*_read_runs_and_log(spark, data_dir))


def check_run_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's counts from source to target. Mismatches only log a warning."""
    results_df = materialize(runs.check_integrity(*_read_runs_and_log(spark, data_dir)))
    if issue_counts := dict(
        results_df.filter("verdict <> 'ok'").groupBy("verdict").count().collect()
    ):
        log.warning("runs whose counts cannot be confirmed: %s", issue_counts)
    return results_df


def classify_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch's final state after retries, identifying lost and duplicated batches."""
    return batches.classify_batch_outcomes(TableFolder(spark, data_dir)["batch_log"])


def find_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each unfinished run can resume without losing or repeating a batch."""
    return batches.resume_points(TableFolder(spark, data_dir)["batch_log"])


def compute_write_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write throughput quantiles by target type and batch size."""
    return costs.compute_throughput_quantiles(*_read_runs_and_log(spark, data_dir))


def fit_write_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed cost per batch and the cost per value for each target type."""
    return costs.fit_write_cost_regression(*_read_runs_and_log(spark, data_dir))


def predict_run_duration(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-24 00:00:00"
) -> DataFrame:
    """Predict write time for runs starting at or after `cutoff`, training on earlier runs."""
    runs_df, log_df = _read_runs_and_log(spark, data_dir)
    runs_with_totals_df = runs_df.filter(F.col("total_records").isNotNull())
    is_before_cutoff = F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")
    training_df = costs.with_write_time(
        runs_with_totals_df.filter(is_before_cutoff), log_df
    )
    return costs.forecast_write_time(
        training_df, runs_with_totals_df.filter(~is_before_cutoff)
    )


def _read_runs_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableFolder(spark, data_dir)
    return tables["sync_runs"], tables["batch_log"]
