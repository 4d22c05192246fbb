"""SQL hooks that run on the target before and after a load."""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.sql import functions as F

from rowferry.errors import HookError
from rowferry.sources.database import SQL_ERRORS
from rowferry.sources.scan import query_tables
from rowferry.sources.stored import StoredTable

log = logging.getLogger(__name__)

HOOK_SCHEMA = "phase string, step int, action string, row_count bigint"

_TABLE_PATTERN = (
    r'(?:[`"]?\w+[`"]?\.)??(?:[`"]?(?P<schema>\w+)[`"]?\.)?[`"]?(?P<table>\w+)[`"]?'
)
_TRUNCATE_OPTIONS = (
    "restart|continue|identity|cascade|restrict|drop|reuse|all|storage|immediate"
)
_ACTION_PATTERNS = {
    "count": r"select\s+count\s*\(.*",
    "select": r"(?:select|with)\b.*",
    "truncate": r"truncate\b.*",
    "delete": r"delete\b.*",
}
_REMOVAL_PATTERNS = [
    rf"truncate\s+(?:table\s+)?{_TABLE_PATTERN}(?:\s+(?:{_TRUNCATE_OPTIONS}))*",
    rf"delete\s+from\s+{_TABLE_PATTERN}(?:\s+where\b(?P<condition>.+))?",
]


class HookResult(NamedTuple):
    """The result of one hook. `row_count` is the number it returned or the affected row count."""

    phase: str
    step: int
    action: str
    row_count: int | None


def classify_statement(statement: str) -> str:
    return next(
        (
            action
            for action, pattern in _ACTION_PATTERNS.items()
            if _match(pattern, statement)
        ),
        "execute",
    )


def substitute_table_name(statement: str, table_name: str) -> str:
    """Replace `@table` with the target's name, so jobs need no dialect-specific quoting."""
    return re.sub(r"(?<=\s)@table\b", lambda _: table_name, statement)


def get_mutating_statements(statements: Sequence[str]) -> list[str]:
    """Return the statements that do not start with SELECT and so may modify data."""
    return [
        statement for statement in statements if not _match(r"select\b.*", statement)
    ]


def leaves_table_empty(
    statements: Sequence[str], table_name: str, schema: str | None = None
) -> bool:
    """Return whether the last mutating statement removes all rows from the table.

    If `schema` is given, a statement qualified with another schema refers to a different table.
    """
    mutations = get_mutating_statements(statements)
    removal = (
        _parse_removal(table_name, substitute_table_name(mutations[-1], table_name))
        if mutations
        else None
    )
    if removal is None or removal.get("condition"):
        return False
    return (
        not (schema and removal["schema"])
        or removal["schema"].lower() == schema.lower()
    )


def run_hooks(
    phase: str, statements: Sequence[str], execute: Callable[[str], Any]
) -> Iterator[HookResult]:
    """Run each statement once, in order, stopping at the first failure."""
    for step, statement in enumerate(statements, 1):
        try:
            output = str(execute(statement))
        except (*SQL_ERRORS, HookError) as error:
            raise HookError(f"{phase} hook {step} failed: {error}") from error
        row_count = int(output) if re.fullmatch(r"-?[0-9]+", output) else None
        result = HookResult(phase, step, classify_statement(statement), row_count)
        log.info("%s hook %d, %s: %s", *result)
        yield result


def execute_on_stored_table(table: StoredTable, table_name: str, statement: str) -> Any:
    """Run a SELECT, TRUNCATE or DELETE on the stored table, referenced in SQL as `table_name`."""
    if classify_statement(statement) in ("count", "select"):
        first_row = query_tables(
            table.spark, statement, {table_name: table.read()}
        ).first()
        return first_row[0] if first_row else None
    if (removal := _parse_removal(table_name, statement)) is None:
        raise HookError(
            f"a stored table takes only SELECT, TRUNCATE and DELETE on {table_name} itself"
        )
    condition = removal.get("condition")
    return table.delete_where(F.expr(condition)) if condition else table.truncate()


def _parse_removal(table_name: str, statement: str) -> dict[str, str | None] | None:
    """Parse a TRUNCATE or DELETE on the given table. Return None for any other statement."""
    match = next(
        filter(None, (_match(pattern, statement) for pattern in _REMOVAL_PATTERNS)),
        None,
    )
    return (
        match.groupdict()
        if match and match["table"].lower() == table_name.lower()
        else None
    )


def _match(pattern: str, statement: str) -> re.Match | None:
    return re.fullmatch(
        pattern, statement.strip().rstrip("; "), re.IGNORECASE | re.DOTALL
    )
