"""Write performance reports: throughput, per-writer cost regression and duration forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.monitoring.entries import (
    WRITTEN,
    is_kind,
    deduplicate_entries,
    join_writes_to_runs,
)
from rowferry.operators.skew import skew_join
from rowferry.workspace import materialize

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 2_000

# Grid search candidates for the fixed per-batch cost, as multiples of the cost of one value.
_BATCH_COST_CANDIDATES = [0.0] + [100.0 * 2**step for step in range(12)]
_MIN_RUNS_PER_WRITER = 10


def compute_throughput_quantiles(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Estimate records-per-second quantiles of successful writes by writer_name and batch_size."""
    run_configs = runs.select("run_id", "writer_name", "batch_size")
    throughput = F.col("records") * 1000.0 / F.col("duration_ms")
    quantiles = F.percentile_approx(
        throughput, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_writes_to_runs(
            log.filter("duration_ms > 0"), run_configs, ["records", "duration_ms"]
        )
        .groupBy("writer_name", "batch_size")
        .agg(
            F.count("*").alias("writes"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def fit_write_cost_regression(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Fit a least-squares regression of write duration on value count for each writer_name."""
    widths = runs.filter("column_count IS NOT NULL").select(
        "run_id", "writer_name", "column_count"
    )
    duration = F.col("duration_ms")
    value_count = F.col("records").cast("long") * F.col("column_count")

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    return (
        join_writes_to_runs(
            log.filter(duration.isNotNull()), widths, ["records", "duration_ms"]
        )
        .groupBy("writer_name")
        .agg(
            F.count("*").alias("writes"),
            F.when(
                has_variance(value_count), F.regr_intercept(duration, value_count)
            ).alias("fixed_ms"),
            F.when(
                has_variance(value_count), F.regr_slope(duration, value_count)
            ).alias("ms_per_value"),
            F.when(
                has_variance(value_count) & has_variance(duration),
                F.regr_r2(duration, value_count),
            ).alias("r_squared"),
        )
    )


def with_write_time(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Add write_ms, the total duration of each run's successful writes."""
    writes = deduplicate_entries(log.filter(is_kind(WRITTEN)), "duration_ms")
    totals = writes.groupBy("run_id").agg(F.sum("duration_ms").alias("write_ms"))
    return runs.join(totals, "run_id", "left").fillna(0, ["write_ms"])


def forecast_write_time(past_runs: DataFrame, planned_runs: DataFrame) -> DataFrame:
    """Return predicted_ms for planned runs, fitted on past runs from `with_write_time`.

    Work is modeled as a run's value count plus a fixed cost per batch. It is multiplied by the
    median time per unit of work for the writer type, or for all runs if that type has too few.
    Medians are robust to stalled and aborted runs. Falls back to a flat per-record rate if that
    fits the past runs at least as well.
    """
    past_runs = materialize(past_runs)
    records = F.greatest(F.col("total_records").cast("double"), F.lit(0.0))
    width = F.when(F.col("column_count") > 0, F.col("column_count"))
    batch_size = F.when(F.col("batch_size") > 0, F.col("batch_size"))
    ms_per_record, median_width, avg_batch_size = past_runs.agg(
        F.zeroifnull(F.try_divide(F.sum("write_ms"), F.sum(records))),
        F.coalesce(F.percentile_approx(width, 0.5), F.lit(1)),
        F.try_divide(
            F.sum(F.when(batch_size > 0, records)), F.sum(F.ceil(records / batch_size))
        ),
    ).first()

    batch_count = F.ceil(records / F.coalesce(batch_size, F.lit(avg_batch_size or 1.0)))
    work = records * F.coalesce(width, F.lit(median_width)) + batch_count * F.col(
        "batch_cost"
    )
    models = materialize(_fit_cost_models(past_runs.filter(records > 0), work))
    global_model = (
        models.filter("writer_name IS NULL").select("batch_cost", "pace").first()
    )
    writer_models = models.filter(F.col("writer_name").isNotNull())

    def with_model_params(runs: DataFrame) -> DataFrame:
        joined = skew_join(runs, writer_models, ["writer_name"], spread_by=["run_id"])
        return joined.fillna(
            global_model.asDict() if global_model else {"batch_cost": 0.0, "pace": 0.0}
        )

    fitted = F.col("pace") * work
    baseline = records * ms_per_record
    errors = [
        F.zeroifnull(F.sum(F.abs(pred - F.col("write_ms"))))
        for pred in (fitted, baseline)
    ]
    fitted_error, baseline_error = with_model_params(past_runs).agg(*errors).first()
    prediction = F.greatest(
        fitted if fitted_error < baseline_error else baseline, F.lit(0.0)
    )
    return with_model_params(planned_runs).select(
        "run_id", prediction.alias("predicted_ms")
    )


def _fit_cost_models(past_runs: DataFrame, work: Column) -> DataFrame:
    """Select the batch_cost and pace with the lowest absolute error for each writer_name.

    The row with a null writer_name is the global model, fitted on all runs.
    """
    trials = past_runs.withColumn(
        "batch_cost", F.explode(F.lit(_BATCH_COST_CANDIDATES))
    ).select(
        "run_id",
        F.explode(F.array(F.array("writer_name"), F.array())).alias("scope"),
        "batch_cost",
        work.alias("work"),
        "write_ms",
    )
    median_pace = F.percentile_approx(F.col("write_ms") / F.col("work"), 0.5)
    candidate_models = materialize(
        trials.groupBy("scope", "batch_cost")
        .agg(median_pace.alias("pace"), F.count("*").alias("runs"))
        .filter((F.size("scope") == 0) | (F.col("runs") >= _MIN_RUNS_PER_WRITER))
    )
    return (
        skew_join(
            trials, candidate_models, ["scope", "batch_cost"], "inner", ["run_id"]
        )
        .groupBy("scope", "batch_cost", "pace")
        .agg(F.sum(F.abs(F.expr("pace * work - write_ms"))).alias("error"))
        .groupBy("scope")
        .agg(F.min(F.struct("error", "batch_cost", "pace")).alias("best"))
        .select(F.get("scope", 0).alias("writer_name"), "best.batch_cost", "best.pace")
    )
