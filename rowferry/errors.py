"""Exceptions raised when a transfer fails."""


class RowferryError(Exception):
    """Base class for rowferry exceptions."""


class JobRefused(RowferryError):
    """The job cannot run as configured. The target was not modified."""


class ErrorLimitExceededError(RowferryError):
    """Rejected rows exceeded the job's error limit."""


class HookError(RowferryError):
    """A pre-load or post-load statement failed."""


class IntegrityError(RowferryError):
    """The data written does not reconcile with the data read."""


class ConcurrentWriteError(RowferryError):
    """Another writer modified the table first. No changes from this write are visible."""
