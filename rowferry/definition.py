"""Target table definitions: columns, keys, constraints and defaults."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowferry.functions.columns import all_of, quoted_col
from rowferry.functions.text import fold_case
from rowferry.functions.values import exact_text

LOAD_TIME = "LOAD_TIME"
"""Sentinel for a column that defaults to the load timestamp."""


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint. If `folded` is set, comparisons ignore case and trailing spaces."""

    columns: tuple[str, ...]
    folded: bool = False

    @property
    def name(self) -> str:
        return ",".join(self.columns)

    def parts(self, schema: StructType) -> list[Column]:
        """Return the expression to compare for each key column, preserving its data type."""
        strings = [
            name
            for name in self.columns
            if isinstance(schema[name].dataType, StringType)
        ]
        to_fold = strings if self.folded else []
        return [
            fold_case(quoted_col(n)) if n in to_fold else quoted_col(n)
            for n in self.columns
        ]

    def value(self, schema: StructType) -> Column:
        """Serialize the key to a string that is equal for conflicting rows.

        The result is null, and so never conflicts, if any key column is null.
        """
        data_types = [schema[name].dataType for name in self.columns]
        parts = list(map(exact_text, self.parts(schema), data_types))
        if len(parts) == 1:
            return parts[0]
        return F.when(
            all_of(part.isNotNull() for part in parts), F.to_json(F.array(*parts))
        )


@dataclass(frozen=True)
class TableDefinition:
    """The schema and constraints of a target table, as in a CREATE TABLE statement.

    Attributes:
        primary_key: Non-nullable columns that identify a row, compared exactly.
        unique_keys: Additional unique constraints.
        required: NOT NULL columns.
        max_lengths: Maximum length of each string column, in code points.
        formats: Regex that a string must match before it is cast to the column's type.
        defaults: SQL expression, or `LOAD_TIME`, used when a load omits the column.
        identity: Auto-increment bigint column, generated when a load omits it.
    """

    schema: StructType
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[UniqueKey, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    identity: str | None = None

    def __post_init__(self) -> None:
        referenced_cols = {name for key in self.keys for name in key.columns}
        referenced_cols.update(
            self.required, self.max_lengths, self.formats, self.defaults
        )
        referenced_cols.update([self.identity] if self.identity else [])
        if unknown := referenced_cols - set(self.columns):
            raise ValueError(
                f"the definition names unknown columns: {', '.join(sorted(unknown))}"
            )

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def keys(self) -> tuple[UniqueKey, ...]:
        """All unique keys, starting with the primary key."""
        primary = (UniqueKey(self.primary_key),) if self.primary_key else ()
        return primary + self.unique_keys

    def keys_within(self, column_names: Collection[str]) -> list[UniqueKey]:
        """Return the unique keys whose columns are all in `column_names`."""
        return [key for key in self.keys if set(key.columns) <= set(column_names)]

    def to_json(self) -> dict[str, Any]:
        return {
            "columns": self.schema.jsonValue(),
            "primaryKey": list(self.primary_key),
            "uniqueKeys": [asdict(key) for key in self.unique_keys],
            "required": list(self.required),
            "maxLengths": dict(self.max_lengths),
            "formats": dict(self.formats),
            "defaults": dict(self.defaults),
            "identity": self.identity,
        }

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> "TableDefinition":
        """Deserialize `to_json` output. Only `columns` is required, and it may be a DDL string."""
        if unknown := set(document) - set(cls(StructType()).to_json()):
            raise ValueError(
                f"the definition has unknown keys: {', '.join(sorted(unknown))}"
            )
        raw_schema = document["columns"]
        parse_schema = (
            StructType.fromDDL if isinstance(raw_schema, str) else StructType.fromJson
        )
        return cls(
            schema=parse_schema(raw_schema),
            primary_key=tuple(document.get("primaryKey", ())),
            unique_keys=tuple(
                UniqueKey(tuple(key["columns"]), key.get("folded", False))
                for key in document.get("uniqueKeys", ())
            ),
            required=tuple(document.get("required", ())),
            max_lengths=document.get("maxLengths", {}),
            formats=document.get("formats", {}),
            defaults=document.get("defaults", {}),
            identity=document.get("identity"),
        )
