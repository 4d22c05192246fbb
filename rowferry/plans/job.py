"""Parsing of JSON job files, each defining one reader, one writer and their settings."""

import json
import re
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from pathlib import Path
from typing import Any

from rowferry.errors import JobRefused
from rowferry.operators.limits import NO_LIMITS, ErrorLimits
from rowferry.operators.sizing import DEFAULT_READ_SIZE, SizingConfig
from rowferry.plans.validation import FILE_KINDS, WRITE_MODES, find_first_issue
from rowferry.sources.scan import Scan

DEFAULT_CHANNELS = 4
DEFAULT_BATCHES_PER_COMMIT = 1_024
DEFAULT_CURSOR = "id"
_VARIABLE = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class ReaderConfig:
    """Source configuration for a job.

    Attributes:
        parameter: Source connection parameters. Hidden from repr as they may contain a password.
        primary_key: A column assumed to be unique and non-null. Determines the load order.
        order_by: The load order if there is no primary key. Later rows replace earlier ones.
        use_cursor: Commit in batches in load order, so that an interrupted run can resume.
        balanced: Scan a database's keys first to partition them into ranges of equal row count.
        incremental: A watermark column that increases with every change. Each run reads only the
            rows above the previous run's maximum value.
    """

    kind: str
    parameter: Mapping[str, Any] = field(repr=False)
    scan: Scan
    batch_size: int = DEFAULT_READ_SIZE
    primary_key: str = ""
    order_by: str = ""
    use_cursor: bool = False
    balanced: bool = False
    incremental: str = ""

    @property
    def order_column(self) -> str:
        return (
            self.primary_key
            or self.order_by
            or (DEFAULT_CURSOR if self.use_cursor else "")
        )


@dataclass(frozen=True)
class WriterConfig:
    """Target configuration for a job.

    Attributes:
        columns: Target columns, mapped to source columns by position; all if empty or `*`.
        batch_size: Rows per statement; 0 to derive it from the source row count.
        batch_column: In a cursor run, a target column that records each row's batch ID.
        batches_per_commit: In a cursor run, the maximum number of batches per commit.
        publish_to: A plain directory that a stored target is exported to after each completed run.
    """

    kind: str
    parameter: Mapping[str, Any] = field(repr=False)
    table: str
    columns: tuple[str, ...] = ()
    mode: str = "insert"
    pre_sql: tuple[str, ...] = ()
    post_sql: tuple[str, ...] = ()
    batch_size: int = 0
    batch_column: str = ""
    batches_per_commit: int = DEFAULT_BATCHES_PER_COMMIT
    publish_to: str = ""


@dataclass(frozen=True)
class Job:
    """Configuration for a single transfer.

    Attributes:
        channels: The number of parallel connections to each database.
        fail_on_mismatch: Fail instead of warning if row counts do not match after the load.
    """

    name: str
    reader: ReaderConfig
    writer: WriterConfig
    limits: ErrorLimits = ErrorLimits()
    channels: int = DEFAULT_CHANNELS
    fail_on_mismatch: bool = False
    sizing: SizingConfig = SizingConfig()

    def __post_init__(self) -> None:
        if self.writer.mode not in WRITE_MODES:
            raise JobRefused(f"writeMode must be one of {', '.join(WRITE_MODES)}")
        if min(self.reader.batch_size, self.writer.batch_size or 1, self.channels) < 1:
            raise JobRefused("batch sizes and channels must be positive")
        if min(self.writer.batches_per_commit, *astuple(self.sizing)) < 1:
            raise JobRefused(
                "batchesPerCommit and the values of sizing must be positive"
            )
        if self.reader.incremental and self.reader.use_cursor:
            raise JobRefused("incrementalColumn and useCursor exclude each other")
        if self.writer.publish_to and self.writer.kind not in FILE_KINDS:
            raise JobRefused("publishTo needs a Parquet or CSV writer")
        if self.writer.batch_column and not self.reader.use_cursor:
            raise JobRefused("batchColumn needs a reader with useCursor")

    def redact(self, text: str) -> str:
        """Mask this job's passwords and URLs in `text`, since URLs can also contain credentials."""
        for params in (self.reader.parameter, self.writer.parameter):
            for secret in filter(None, (params.get("url"), params.get("password"))):
                text = text.replace(str(secret), "***")
        return text


def load_job(path: str | Path, variables: Mapping[str, str] | None = None) -> Job:
    """Read and validate a job file. The job is named after the file."""
    try:
        text = Path(path).read_text(encoding="utf-8-sig")
    except (OSError, UnicodeError) as error:
        raise JobRefused(f"cannot read the job file: {error}") from None
    return parse_job(text, Path(path).stem, variables)


def parse_job(text: str, name: str, variables: Mapping[str, str] | None = None) -> Job:
    """Parse and validate a job's JSON, substituting `${NAME}` variables in string values."""
    try:
        document = json.loads(text, parse_constant=_reject_json_constant)
    except json.JSONDecodeError as error:
        raise JobRefused(f"the job file is not JSON: {error}") from None
    if issue := find_first_issue(document):
        raise JobRefused(issue.message)

    root = _Section(
        _substitute_variables(document, variables or {}), "the job file", "job"
    )
    job = root.section("job", "content", "setting")
    content = _Section(job.get("content", [])[0], "job.content", "reader", "writer")
    setting = job.section("setting", "speed", "errorLimit", "failOnMismatch", "sizing")
    return Job(
        name,
        _reader(content.section("reader", "name", "parameter")),
        _parse_writer(content.section("writer", "name", "parameter")),
        _parse_error_limits(
            setting.section("errorLimit", "record", "percentage", "enabled")
        ),
        setting.section("speed", "channel", "bytes").get("channel", 0)
        or DEFAULT_CHANNELS,
        setting.get("failOnMismatch", False),
        _parse_sizing(setting.section("sizing", "cores", "memoryMb", "packetBytes")),
    )


class _Section:
    """A JSON object in a job file. Rejects keys outside `allowed_keys`, if given, to catch typos."""

    def __init__(self, values: Mapping[str, Any], label: str, *allowed_keys: str):
        if allowed_keys and (unknown_keys := values.keys() - set(allowed_keys)):
            raise JobRefused(
                f"{label} has unknown keys: {', '.join(sorted(unknown_keys))}"
            )
        self.values = values
        self._label = label

    def get(self, key: str, default: Any) -> Any:
        """Return the value for `key`, or `default` if unset. Its type must match the default's."""
        value = self.values.get(key)
        if value is None:
            return default
        if type(value) is not type(default) and (type(value), type(default)) != (
            int,
            float,
        ):
            raise JobRefused(
                f"{self._label}.{key} must be of type {type(default).__name__}"
            )
        return value

    def section(self, key: str, *allowed_keys: str) -> "_Section":
        return _Section(self.get(key, {}), key, *allowed_keys)

    def texts(self, key: str) -> tuple[str, ...]:
        items = self.get(key, [])
        if not all(isinstance(item, str) for item in items):
            raise JobRefused(f"{self._label}.{key} must be a list of texts")
        return tuple(items)


def _reader(section: _Section) -> ReaderConfig:
    params = section.section("parameter")
    return ReaderConfig(
        kind=section.get("name", "").removesuffix("reader"),
        parameter=params.values,
        scan=Scan(
            table=params.get("table", ""),
            columns=params.texts("columns"),
            where=params.get("where", "").strip(),
            query=params.get("selectSql", "").strip(),
        ),
        batch_size=params.get("batchSize", 0) or DEFAULT_READ_SIZE,
        primary_key=params.get("primaryKey", ""),
        order_by=params.get("orderBy", ""),
        use_cursor=params.get("useCursor", False),
        balanced=params.get("balancedRanges", False),
        incremental=params.get("incrementalColumn", ""),
    )


def _parse_writer(section: _Section) -> WriterConfig:
    params = section.section("parameter")
    return WriterConfig(
        kind=section.get("name", "").removesuffix("writer"),
        parameter=params.values,
        table=params.get("table", ""),
        columns=params.texts("columns"),
        mode=params.get("writeMode", "").lower() or "insert",
        pre_sql=params.texts("preSql"),
        post_sql=params.texts("postSql"),
        batch_size=params.get("batchSize", 0),
        batch_column=params.get("batchColumn", ""),
        batches_per_commit=params.get("batchesPerCommit", 0)
        or DEFAULT_BATCHES_PER_COMMIT,
        publish_to=params.get("publishTo", ""),
    )


def _parse_sizing(section: _Section) -> SizingConfig:
    return SizingConfig(
        section.get("cores", SizingConfig.cores),
        section.get("memoryMb", SizingConfig.memory_mb),
        section.get("packetBytes", SizingConfig.packet_bytes),
    )


def _parse_error_limits(section: _Section) -> ErrorLimits:
    if not section.get("enabled", True):
        return NO_LIMITS
    return ErrorLimits(section.get("record", 0), section.get("percentage", 0.0))


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    def resolve_variable(match: re.Match) -> str:
        if match[1] not in variables:
            raise JobRefused(f"no value was given for {match[0]}")
        return variables[match[1]]

    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    return _VARIABLE.sub(resolve_variable, value) if isinstance(value, str) else value


def _reject_json_constant(name: str) -> None:
    raise JobRefused(f"the job file is not JSON: it holds {name}")
