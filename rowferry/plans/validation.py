"""Validation rules for job files."""

from collections.abc import Collection
from typing import Any, NamedTuple

SERVER_KINDS = ("mysql", "postgresql", "oracle")
FILE_KINDS = ("parquet", "csv")
SIDES = ("reader", "writer")
WRITE_MODES = ("insert", "replace", "update")
PORTS = (1, 65_535)

# Required parameters for each kind of reader or writer. Any one name in each tuple is sufficient.
_COMMON_SERVER_PARAMETERS = [
    ("host",),
    ("port",),
    ("username",),
    ("password",),
    ("table",),
]
REQUIRED_PARAMETERS = {
    "mysql": [*_COMMON_SERVER_PARAMETERS, ("database",)],
    "postgresql": [*_COMMON_SERVER_PARAMETERS, ("database",)],
    "oracle": [*_COMMON_SERVER_PARAMETERS, ("service", "serviceName")],
    "jdbc": [("url",), ("table",)],
    "parquet": [("path",), ("table",)],
    "csv": [("path",), ("table",)],
}
KINDS_WITHOUT_VALUE_RULES = ("oracle",)

# Inclusive (min, max) bounds for each setting; None means unbounded.
SETTING_BOUNDS = {
    ("speed", "channel"): (0, None),
    ("speed", "bytes"): (0, None),
    ("errorLimit", "record"): (0, None),
    ("errorLimit", "percentage"): (0, 1),
}


class ValidationIssue(NamedTuple):
    """A rule violation. The message includes keys but never their values, which may be secrets."""

    rule: str
    message: str


def find_first_issue(
    document: Any, kinds: Collection[str] = tuple(REQUIRED_PARAMETERS)
) -> ValidationIssue | None:
    """Return the first rule violation in a parsed job file, or None if it is valid.

    See `fleet.validate_jobs` for validating job files at scale.
    """
    if not isinstance(document, dict):
        return ValidationIssue("json", "a job file holds one JSON object")
    content = _get_nested(document, "job", "content")
    if not (
        isinstance(content, list) and len(content) == 1 and isinstance(content[0], dict)
    ):
        return ValidationIssue(
            "content", "job.content must be a list of exactly one object"
        )
    for side in SIDES:
        allowed_names = [kind + side for kind in kinds]
        name = _get_nested(content[0], side, "name")
        if name not in allowed_names:
            return ValidationIssue(
                f"{side}_name", f"{side}.name must be one of {', '.join(allowed_names)}"
            )
        params = _get_nested(content[0], side, "parameter")
        if error := _find_parameter_error(params, name.removesuffix(side), side):
            return ValidationIssue(f"{side}_parameter", f"{side}.parameter {error}")
    for path, (min_value, max_value) in SETTING_BOUNDS.items():
        if _is_out_of_range(
            _get_nested(document, "job", "setting", *path), min_value, max_value
        ):
            return ValidationIssue(
                "setting", f"job.setting.{'.'.join(path)} is out of range"
            )
    return None


def _find_parameter_error(params: Any, kind: str, side: str) -> str | None:
    if not isinstance(params, dict):
        return "must be an object"
    for aliases in REQUIRED_PARAMETERS[kind]:
        if params.keys().isdisjoint(aliases):
            return f"lacks {' or '.join(aliases)}"
    if kind in KINDS_WITHOUT_VALUE_RULES:
        return None
    if _is_out_of_range(params.get("port"), *PORTS):
        return "has a port outside {} to {}".format(*PORTS)
    if _is_number(batch_size := params.get("batchSize")) and batch_size <= 0:
        return "has a batchSize that is not positive"
    mode = params.get("writeMode")
    if side == "writer" and isinstance(mode, str) and mode not in WRITE_MODES:
        return f"has a writeMode other than {', '.join(WRITE_MODES)}"
    return None


def _get_nested(value: Any, *path: str) -> Any:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _is_out_of_range(value: Any, min_value: int, max_value: int | None) -> bool:
    return _is_number(value) and (
        value < min_value or (max_value is not None and value > max_value)
    )
