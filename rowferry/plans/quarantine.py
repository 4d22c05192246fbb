"""Quarantine rejected rows so that every input row is accounted for, and reprocess them later."""

import logging

from pyspark.sql import DataFrame

from rowferry.definition import TableDefinition
from rowferry.errors import IntegrityError
from rowferry.operators.screening import (
    COLUMN,
    REASON,
    accepted,
    rejected,
    validate_rows,
)
from rowferry.plans.loading import upsert_if_newer
from rowferry.sources.stored import StoredTable

log = logging.getLogger(__name__)


def quarantine_rows(
    rejected_df: DataFrame, valid_df: DataFrame, input_count: int, path: str
) -> dict[str, int]:
    """Write rejected rows to a table, reconcile row counts, and return the counts by reason."""
    quarantined_df = StoredTable.holding(rejected_df, path).read()
    counts_by_reason = dict(quarantined_df.groupBy(REASON).count().collect())
    valid_count = valid_df.count()
    rejected_count = sum(counts_by_reason.values())
    if valid_count + rejected_count != input_count:
        raise IntegrityError(
            f"{valid_count} good and {rejected_count} rejected rows of {input_count} read"
        )
    log.info("%d good rows; rejected: %s", valid_count, counts_by_reason)
    return counts_by_reason


def load_or_quarantine(
    target: StoredTable,
    changes_df: DataFrame,
    rules: TableDefinition,
    position_col: str,
    path: str,
) -> StoredTable:
    """Upsert valid changes and overwrite the quarantine table at `path` with the rejected ones.

    The target stores `position_col`, so an older change never overwrites a newer one. The
    quarantine is written last; rerunning after a failure between the two writes is idempotent.
    """
    validated_df = validate_rows(changes_df, rules)
    upsert_if_newer(
        target,
        accepted(validated_df, rules).select(target.definition.columns),
        [position_col],
    )
    return StoredTable.holding(rejected(validated_df).distinct(), path)


def reload_quarantine(
    target: StoredTable,
    quarantine: StoredTable,
    rules: TableDefinition,
    position_col: str,
) -> None:
    """Load the quarantined changes that pass the new rules, keeping only the rest in quarantine."""
    quarantined_df = quarantine.read().drop(REASON, COLUMN)
    load_or_quarantine(target, quarantined_df, rules, position_col, quarantine.path)
