"""The steps of a single transfer, from counting source rows to verifying the target."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType

from rowferry.definition import TableDefinition
from rowferry.errors import ErrorLimitExceededError, HookError, IntegrityError
from rowferry.functions.columns import columns
from rowferry.monitoring.entries import Batch
from rowferry.operators.mapping import truncate_timestamps, map_by_position
from rowferry.operators.merging import find_superseded_positions
from rowferry.operators.profiling import is_unique_non_null
from rowferry.operators.screening import (
    COLUMN,
    REASON,
    ValidationRule,
    cast_to_target_types,
    find_duplicate_keys,
    rejected,
    validate_rows,
)
from rowferry.plans.hooks import get_mutating_statements, leaves_table_empty, run_hooks
from rowferry.plans.job import Job
from rowferry.plans.meter import RunMetricsCollector
from rowferry.plans.readers import CURSOR, WATERMARK, POSITION, open_source
from rowferry.plans.report import RunReport
from rowferry.plans.writers import open_target
from rowferry.sources.stored import StoredTable
from rowferry.workspace import (
    materialize,
    materialize_with_count,
    materialize_sequentially,
)

log = logging.getLogger(__name__)


class Transfer:
    """A single run of a job.

    The constructor opens the source and target and maps the columns, but modifies nothing.
    Rejected rows and their reasons are written to the `quarantine` table in the run directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        run_dir: str,
        report: RunReport,
        metrics: RunMetricsCollector,
    ):
        self.spark = spark
        self.job = job
        self.folder = run_dir
        self.report, self.meter = report, metrics
        self.quarantine = StoredTable(spark, f"{run_dir}/quarantine")
        self.source = open_source(spark, job)
        self.target = open_target(spark, job, self.source, run_dir)
        definition = self.target.definition
        mappable_columns = [
            name for name in definition.columns if name != job.writer.batch_column
        ]
        self._mapped = map_by_position(
            self.source.columns, job.writer.columns, mappable_columns
        )
        self._wanted: Column | None = None
        self.rows = self._shaped(self.source.rows)
        self._keys = definition.keys_within(self._mapped)
        self.mode = job.writer.mode if self._keys else "insert"
        # Inserts must not reuse an existing key value; updates must not reuse another row's.
        self._guarded = {"insert": self._keys, "update": self._keys[1:], "replace": []}[
            self.mode
        ]

    @cached_property
    def keyed(self) -> bool:
        """Whether the order column is unique. Checks the data unless a catalog guarantees it."""
        if self.source.live or not self.source.keyed:
            return self.source.keyed
        if not (is_unique := is_unique_non_null(self.rows, CURSOR)):
            key_name = self.job.reader.primary_key
            log.warning(
                "%s: %s is not unique, and only orders the rows",
                self.job.name,
                key_name,
            )
        return is_unique

    @property
    def ordered_as_read(self) -> bool:
        """Whether `extract` can skip materializing rows to assign their positions."""
        if not self._keys:
            return True
        return self.keyed and isinstance(
            self.rows.schema[CURSOR].dataType, IntegralType
        )

    def narrow(self, condition: Column) -> None:
        """Filter the source by a condition on `WATERMARK`. Must be called before the run."""
        self._wanted = condition
        self.rows = self._shaped(self.source.rows)

    def run(self) -> None:
        """Transfer all rows in a single load."""
        report = self.report
        with self.target.transaction():
            report.target_rows = self.target.count()
            valid_df = self.admit(self.rows, extract=True)
            deduplicated_df = self.settle(valid_df)
            if deduplicated_df is None and not self.target.hooks_roll_back:
                self.judge_duplicates(valid_df)
            report.target_before = self.prepare_target(
                expect_empty=deduplicated_df is not None
            )
            valid_count = report.source_rows - report.error_rows
            if deduplicated_df is None:
                self.load(valid_df, valid_count)
            else:
                write = (
                    self.target.fill if self._emptied_by_hooks else self.target.insert
                )
                with self.meter.writing(valid_count, report.displaced_rows) as batches:
                    batches += write(deduplicated_df)
            self.finish()

    def extract(self, df: DataFrame) -> DataFrame:
        """Snapshot a live source and assign load positions as needed, so both stay stable."""
        if self.source.live:
            chunks = map(self._shaped, self.source.waves()) if df is self.rows else [df]
            df = materialize_sequentially(self.spark, chunks)
        return self._with_position(df) if self._keys else df

    def admit(
        self,
        df: DataFrame,
        priority_rules: Sequence[ValidationRule] = (),
        processed_before: int | None = None,
        extract: bool = False,
    ) -> DataFrame:
        """Count and validate the rows, quarantine the invalid ones, and return the valid ones.

        Args:
            processed_before: In a resumed run, the number of rows already loaded. Previously
                quarantined rows are then kept, and both count towards this run's totals.
            extract: Whether to call `extract` on the rows first.
        """
        with self.meter.reading() as batches:
            df = self.extract(df) if extract else df
            validated_df = validate_rows(df, self._rules(), priority_rules)
            by_partition = validated_df.select(REASON).groupBy(F.spark_partition_id())
            counts = sorted(by_partition.agg(F.count("*"), F.count(REASON)).collect())
            batches += [Batch(row_count) for _, row_count, _ in counts]
        rejected_df = rejected(validated_df)
        total_count = sum(row_count for _, row_count, _ in counts)
        error_count = sum(errors for *_, errors in counts)
        if processed_before is None:
            if (unparsed_df := self.source.unreadable) is not None:
                malformed_df = unparsed_df.withColumn(REASON, F.lit("malformed"))
                rejected_df = rejected_df.unionByName(
                    malformed_df, allowMissingColumns=True
                )
                malformed_count = malformed_df.count()
                total_count = total_count + malformed_count
                error_count = error_count + malformed_count
            StoredTable.create(
                self.spark, self.quarantine.path, TableDefinition(rejected_df.schema)
            )

        report = self.report
        report.processed_rows, report.error_rows = (
            processed_before or 0,
            self.quarantine.count(),
        )
        report.source_rows = report.processed_rows + report.error_rows + total_count
        self._choose_batch_size()
        self._reject(rejected_df, error_count)
        return _get_valid_rows(validated_df) if error_count else df

    def admit_again(self, condition: Column) -> tuple[DataFrame, int]:
        """Re-extract and revalidate part of a live source; return its valid rows and their count."""
        validated_df = validate_rows(
            self.extract(self.rows.filter(condition)), self._rules()
        )
        total_count, error_count = validated_df.agg(
            F.count("*"), F.count(REASON)
        ).first()
        self.report.error_rows -= self.quarantine.delete_where(condition)
        self._reject(rejected(validated_df), error_count)
        return _get_valid_rows(validated_df), total_count - error_count

    def settle(self, df: DataFrame) -> DataFrame | None:
        """Return the deduplicated rows if the target will be empty at load time, otherwise None.

        The result does not depend on existing target data, so all errors are found and the error
        limits enforced before a database table is irreversibly truncated.
        """
        stays_empty = self.report.target_rows == 0 and not get_mutating_statements(
            self.job.writer.pre_sql
        )
        if not (stays_empty or self._emptied_by_hooks):
            return None
        typed_df, _ = self._without_duplicates(df, target=None)
        dedup_keys = {"insert": [], "update": self._keys[:1], "replace": self._keys}[
            self.mode
        ]
        superseded_df = (
            find_superseded_positions(typed_df, dedup_keys, self._position)
            if dedup_keys
            else None
        )
        if superseded_df is None:
            self.report.displaced_rows = 0
            return typed_df
        superseded_df, self.report.displaced_rows = materialize_with_count(
            superseded_df.distinct()
        )
        return typed_df.join(superseded_df, self._position, "left_anti")

    def judge_duplicates(self, df: DataFrame, extract: bool = False) -> None:
        """Fail before any hook modifies the target if source duplicates exceed the error limits.

        Args:
            extract: Whether the rows still need extracting. Only their keys are extracted.
        """
        if not (self._guarded and get_mutating_statements(self.job.writer.pre_sql)):
            return
        if extract:
            key_columns = dict.fromkeys(
                name for key in self._keys for name in key.columns
            )
            df = self.extract(df.select(*columns(key_columns), CURSOR))
        duplicates_df, duplicate_count = self._refusals(self._typed(df), target=None)
        error_count = self.report.error_rows + duplicate_count
        if self.job.limits.passed_by(
            error_count, self.report.source_rows - error_count
        ):
            self._reject(df.join(duplicates_df, self._position), duplicate_count)

    def prepare_target(self, expect_empty: bool) -> int:
        """Run the pre-load hooks and return the resulting target row count."""
        remaining_count = self._run_hooks("pre", self.report.target_rows)
        if expect_empty and remaining_count:
            raise HookError(
                f"the pre-load hooks were to empty the target, but left {remaining_count} rows"
            )
        return remaining_count

    def load(self, df: DataFrame, row_count: int) -> None:
        """Write `row_count` valid rows in the job's mode, quarantining unique key violations."""
        existing_df = (
            self.target.read() if self._guarded and self.target.count() else None
        )
        typed_df, duplicate_count = self._without_duplicates(df, existing_df)
        with self.meter.writing(row_count - duplicate_count) as batches:
            if self.mode == "insert":
                batches += self.target.insert(typed_df)
            else:
                merge = (
                    self.target.replace
                    if self.mode == "replace"
                    else self.target.update
                )
                merge(typed_df, self._position)
                batches.append(Batch(row_count - duplicate_count))

    def finish(self) -> None:
        """Reconcile row counts before post-load hooks can change them, then run the hooks."""
        report = self.report
        report.target_after = self.target.count()
        row_count_delta = report.target_after - report.target_before
        if report.displaced_rows is None:
            is_merge = self.mode != "insert"
            report.displaced_rows = (
                max(report.processed_rows - row_count_delta, 0) if is_merge else 0
            )
        counts_match = report.processed_rows + report.error_rows == report.source_rows
        if (
            not counts_match
            or row_count_delta != report.processed_rows - report.displaced_rows
        ):
            report.integrity = "target_mismatch"
        else:
            report.integrity = "under_count" if report.error_rows else "ok"
        if report.integrity != "ok":
            message = (
                f"{report.source_rows} source rows, {report.processed_rows} processed, and the "
                f"target went from {report.target_before} to {report.target_after} rows"
            )
            if self.job.fail_on_mismatch:
                raise IntegrityError(message)
            log.warning("%s: %s", self.job.name, message)
        report.target_rows = self._run_hooks("post", report.target_after)

    @cached_property
    def _emptied_by_hooks(self) -> bool:
        return leaves_table_empty(
            self.job.writer.pre_sql, self.job.writer.table, self.target.schema_name
        )

    @cached_property
    def _position(self) -> str:
        """The name of the column that holds the load order.

        A unique bigint key that is stored unchanged is reused, and needs no duplicate check.
        """
        source_to_target = dict(zip(map(str.lower, self.source.columns), self._mapped))
        key_name = source_to_target.get(self.job.reader.primary_key.lower())
        schemas = self.rows.schema, self.target.definition.schema
        is_bigint = key_name and all(
            isinstance(schema[key_name].dataType, LongType) for schema in schemas
        )
        return key_name if is_bigint and self.keyed else POSITION

    def _shaped(self, source_df: DataFrame) -> DataFrame:
        """Rename source columns to their target names and apply the watermark filter, if any."""
        df = source_df.toDF(*self._mapped, *source_df.columns[len(self._mapped) :])
        return df if self._wanted is None else df.filter(self._wanted).drop(WATERMARK)

    def _with_position(self, df: DataFrame) -> DataFrame:
        """Add unique positions that increase with the job's order column, or else in read order."""
        if self.ordered_as_read:
            return df.withColumn(self._position, F.col(CURSOR).cast("long"))
        if CURSOR in df.columns:
            # Salt the sort key so that a skewed value is spread across many tasks.
            salted_df = df.withColumn(POSITION, F.xxhash64("*", F.spark_partition_id()))
            df = salted_df.orderBy(CURSOR, POSITION)
        return materialize(df.withColumn(POSITION, F.monotonically_increasing_id()))

    def _choose_batch_size(self) -> None:
        report, sizing = self.report, self.job.sizing
        report.column_count = len(self._mapped)
        report.batch_size = self.job.writer.batch_size or sizing.write_size(
            report.source_rows
        )
        report.statement_limit = sizing.statement_limit(report.column_count)
        self.target.batch_size = report.applied_size

    def _rules(self) -> TableDefinition:
        """Return the target's constraints. In update mode, the merge key is also required."""
        definition = self.target.definition
        merge_key_columns = self._keys[0].columns if self.mode == "update" else ()
        return replace(definition, required=definition.required + merge_key_columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        return truncate_timestamps(
            cast_to_target_types(df, self.target.definition), keep=[CURSOR]
        )

    def _refusals(
        self, typed_df: DataFrame, target: DataFrame | None
    ) -> tuple[DataFrame | None, int]:
        """Return the positions and reasons of unique key violations, and their count."""
        if target is None and all(
            self._position in key.columns for key in self._guarded
        ):
            return None, 0
        merge_key = self._keys[0] if self.mode == "update" else None
        duplicates_df = find_duplicate_keys(
            typed_df, self._guarded, self._position, target, merge_key
        )
        return materialize_with_count(duplicates_df)

    def _without_duplicates(
        self, df: DataFrame, target: DataFrame | None
    ) -> tuple[DataFrame, int]:
        """Quarantine duplicates; return the rest cast to target types, and the duplicate count."""
        typed_df = self._typed(df)
        duplicates_df, duplicate_count = self._refusals(typed_df, target)
        if not duplicate_count:
            return typed_df, 0
        self._reject(df.join(duplicates_df, self._position), duplicate_count)
        return (
            typed_df.join(duplicates_df, self._position, "left_anti"),
            duplicate_count,
        )

    def _reject(self, df: DataFrame, row_count: int) -> None:
        report = self.report
        if row_count:
            column_names = self.quarantine.definition.columns
            missing_columns = {
                name: F.lit(None) for name in column_names if name not in df.columns
            }
            report.error_rows += self.quarantine.append(df.withColumns(missing_columns))
        error_count = report.error_rows
        total_count = report.source_rows
        if self.job.limits.passed_by(error_count, total_count - error_count):
            raise ErrorLimitExceededError(
                f"{error_count} of {total_count} rows were rejected"
            )

    def _run_hooks(self, phase: str, count_before: int) -> int:
        """Run a phase's hooks and return the resulting target row count."""
        statements = (
            self.job.writer.pre_sql if phase == "pre" else self.job.writer.post_sql
        )
        for result in run_hooks(phase, statements, self.target.execute):
            self.report.hooks.append(result)
        needs_recount = any(
            hook.phase == phase and hook.action != "count" for hook in self.report.hooks
        )
        return self.target.count() if needs_recount else count_before


def _get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REASON).isNull()).drop(REASON, COLUMN)
