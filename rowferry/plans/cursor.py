"""Resumable transfers that commit in batches ordered by a cursor column.

Batches are planned from the cursor column, and each commit then reads its own key range from the
source. The first commit contains one batch, and the batch count doubles with each commit up to the
job's `batchesPerCommit`. This gives every run an early checkpoint while avoiding one Spark job per
batch on large runs.

The stored table `batches` in the run directory is a write-ahead log: each batch is recorded before
its commit and confirmed afterwards. If the run is interrupted in between, a replace or update is
replayed. For an insert, the target's row count shows whether the commit succeeded, assuming there
are no other writers.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.definition import TableDefinition
from rowferry.errors import JobRefused
from rowferry.functions.columns import int_div
from rowferry.functions.values import exact_text, parse_literal
from rowferry.operators.batching import assign_key_batches, summarize_batches
from rowferry.operators.screening import DUPLICATE_KEY, REASON, ValidationRule
from rowferry.operators.skew import skew_join
from rowferry.plans.readers import CURSOR
from rowferry.plans.transfer import Transfer
from rowferry.sources.stored import StoredTable
from rowferry.workspace import materialize, scratch_scope


class CursorRun:
    """Runs a `Transfer` as a series of commits, resuming an unfinished run or starting a new one."""

    def __init__(self, transfer: Transfer):
        job = transfer.job
        if job.reader.order_column.lower() not in map(
            str.lower, transfer.source.columns
        ):
            raise JobRefused(f"the cursor column {job.reader.order_column} is not read")
        if job.writer.batch_column not in ("", *transfer.target.definition.columns):
            raise JobRefused(f"the target has no column {job.writer.batch_column}")
        self._transfer = transfer
        self._cursor_type = transfer.rows.schema[CURSOR].dataType
        self._ledger = StoredTable(transfer.spark, f"{transfer.folder}/batches")
        self._signature = repr(
            (job.reader.scan, job.reader.order_column, job.writer.table)
        )
        self._last_key: str | None = None

    def run(self) -> None:
        transfer, ledger = self._transfer, self._ledger
        with transfer.target.transaction():
            transfer.report.target_rows = transfer.target.count()
        if ledger.exists() and ledger.state.get("running"):
            (valid_df, row_offset), deduped_df = self._resume(), None
        else:
            (valid_df, deduped_df), row_offset = self._start(), 0
        transfer.report.target_before = ledger.state["target_before"]
        self._commit_all(valid_df, deduped_df, row_offset)
        with transfer.target.transaction():
            transfer.finish()
        ledger.set_state(running=None)

    def _start(self) -> tuple[DataFrame, DataFrame | None]:
        """Validate the source, prepare the target and initialize the ledger.

        Returns the valid rows, and their deduplicated form from `Transfer.settle` if it can be
        computed without copying the source.
        """
        transfer, ledger = self._transfer, self._ledger
        null_cursor_rule = ValidationRule(
            "null_cursor", transfer.job.reader.order_column, F.col(CURSOR).isNull()
        )
        valid_df = transfer.admit(transfer.rows, [null_cursor_rule])
        deduped_df = None
        if not transfer.source.live and transfer.ordered_as_read:
            deduped_df = transfer.settle(transfer.extract(valid_df))
        if deduped_df is None:
            transfer.judge_duplicates(valid_df, extract=True)
        with transfer.target.transaction():
            target_count = transfer.prepare_target(expect_empty=deduped_df is not None)
        schema = StructType.fromDDL("batch_id bigint, row_count bigint")
        schema.add("first_key", self._cursor_type).add("last_key", self._cursor_type)
        StoredTable.create(transfer.spark, ledger.path, TableDefinition(schema))
        ledger.set_state(
            running=self._signature, confirmed=0, target_before=target_count
        )
        return valid_df, deduped_df

    def _resume(self) -> tuple[DataFrame, int]:
        """Resume an interrupted run, resolving any unconfirmed commit.

        Returns the valid rows after the last recorded key, and the row offset to continue from.
        """
        transfer, ledger = self._transfer, self._ledger
        if ledger.state["running"] != self._signature:
            raise JobRefused(
                f"{transfer.folder} holds an unfinished run of a different job"
            )
        uncommitted = ledger.state.get("rows_before_commit") == transfer.target.count()
        if uncommitted or transfer.mode != "insert":
            ledger.delete_where(F.col("batch_id") > ledger.state["confirmed"])
        checkpoint_df = ledger.read().agg(
            F.zeroifnull(F.max("batch_id")),
            F.zeroifnull(F.sum("row_count")),
            exact_text(F.max("last_key"), self._cursor_type),
        )
        last_batch_id, committed_count, self._last_key = checkpoint_df.first()
        ledger.set_state(confirmed=last_batch_id, rows_before_commit=None)

        transfer.quarantine.delete_where(self._remaining())
        duplicate_count = (
            transfer.quarantine.read().filter(F.col(REASON) == DUPLICATE_KEY).count()
        )
        remaining_df = transfer.rows.filter(self._remaining())
        valid_df = transfer.admit(
            remaining_df, processed_before=committed_count - duplicate_count
        )
        # Never reopen a partial last batch, even if the source has grown since.
        return valid_df, max(
            committed_count, last_batch_id * transfer.job.reader.batch_size
        )

    def _commit_all(
        self, valid_df: DataFrame, deduped_df: DataFrame | None, row_offset: int
    ) -> None:
        """Commit all batches. Equal cursor values share a batch so that a restart skips no rows."""
        transfer, ledger = self._transfer, self._ledger
        cursors_df = (
            materialize(valid_df.select(CURSOR)) if transfer.source.live else valid_df
        )
        keys_df = materialize(
            assign_key_batches(
                cursors_df, CURSOR, transfer.job.reader.batch_size, row_offset
            )
        )
        batches_df = materialize(summarize_batches(keys_df, CURSOR))
        commits = self._commits(batches_df)
        for commit in commits:
            in_commit = F.col("batch_id").between(commit.first, commit.last)
            with ledger.transaction():
                ledger.append(batches_df.filter(in_commit))
                ledger.set_state(rows_before_commit=transfer.target.count())
            with scratch_scope(transfer.spark), transfer.target.transaction():
                self._store(
                    commit,
                    keys_df.filter(in_commit),
                    valid_df,
                    deduped_df,
                    commit is commits[-1],
                )
            ledger.set_state(confirmed=commit.last, rows_before_commit=None)
            self._last_key = commit.last_key

    def _store(
        self,
        commit: Row,
        keys_df: DataFrame,
        valid_df: DataFrame,
        deduped_df: DataFrame | None,
        is_last: bool,
    ) -> None:
        """Read a commit's key range using predicate pushdown and write the rows to the target."""
        transfer = self._transfer
        in_range = self._remaining() & (F.col(CURSOR) <= self._key(commit.last_key))
        if deduped_df is not None:
            superseded_count = transfer.report.displaced_rows if is_last else 0
            with transfer.meter.writing(commit.rows, superseded_count) as batches:
                tagged_df = self._marked(
                    deduped_df.filter(in_range), keys_df, commit.last
                )
                batches += transfer.target.insert(tagged_df)
            return
        if transfer.source.live:
            df, row_count = transfer.admit_again(in_range)
        else:
            df = transfer.extract(valid_df.filter(in_range))
            row_count = commit.rows
        transfer.load(self._marked(df, keys_df, commit.last), row_count)

    def _marked(
        self, df: DataFrame, keys_df: DataFrame, last_batch_id: int
    ) -> DataFrame:
        """Add the batch column, if configured. Late-arriving keys are assigned to the last batch."""
        if not (batch_column := self._transfer.job.writer.batch_column):
            return df
        batch_ids_df = keys_df.select(CURSOR, F.col("batch_id").alias("_batch"))
        if self._transfer.keyed:
            joined_df = df.join(batch_ids_df, CURSOR, "left")
        else:
            joined_df = skew_join(df, batch_ids_df, [CURSOR])
        return joined_df.withColumn(
            batch_column, F.coalesce("_batch", F.lit(last_batch_id))
        ).drop("_batch")

    def _commits(self, batches_df: DataFrame) -> list[Row]:
        """Return the first batch, last batch, row count and last key of each commit, in order."""
        max_batches = self._transfer.job.writer.batches_per_commit
        batch_id = F.col("batch_id")
        ramp_up_end = 1 << max_batches.bit_length() - 1
        fixed_size_commit_id = ramp_up_end + int_div(
            batch_id - ramp_up_end, max_batches
        )
        commit_id = F.when(batch_id < ramp_up_end, F.length(F.bin(batch_id))).otherwise(
            fixed_size_commit_id
        )
        commits_df = batches_df.groupBy(commit_id.alias("commit")).agg(
            F.min(batch_id).alias("first"),
            F.max(batch_id).alias("last"),
            F.sum("row_count").alias("rows"),
            exact_text(F.max("last_key"), self._cursor_type).alias("last_key"),
        )
        return sorted(commits_df.collect())

    def _remaining(self) -> Column:
        cursor = F.col(CURSOR)
        return (
            cursor.isNotNull()
            if self._last_key is None
            else cursor > self._key(self._last_key)
        )

    def _key(self, text: str) -> Column:
        return parse_literal(text, self._cursor_type)
