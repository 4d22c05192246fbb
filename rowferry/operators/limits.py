"""Error limits: how many rejected rows a load tolerates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.columns import is_true


@dataclass(frozen=True)
class ErrorLimits:
    """Error thresholds that trigger only when strictly exceeded.

    Attributes:
        records: Maximum error count; 0 allows none and a negative value disables the check.
        share: Maximum ratio of errors to valid rows; disabled at 0 or if there are no valid rows.
    """

    records: int = 0
    share: float = 0.0

    def passed_by(self, error_count: int, valid_count: int) -> bool:
        return 0 <= self.records < error_count or (
            valid_count > 0 and 0 < self.share < error_count / valid_count
        )


NO_LIMITS = ErrorLimits(records=-1)


def over_record_limit(error_count: Column, limit: Column) -> Column:
    """Return the `ErrorLimits.records` check as a column expression. A null limit counts as 0."""
    return (F.zeroifnull(limit) >= 0) & (error_count > F.zeroifnull(limit))


def exceeds_error_rate(
    error_count: Column, valid_count: Column, limit: Column
) -> Column:
    """Return the `ErrorLimits.share` check as a column expression. A null limit counts as 0."""
    return is_true(
        (limit > 0)
        & (valid_count > 0)
        & (F.try_divide(error_count, valid_count) > limit)
    )
