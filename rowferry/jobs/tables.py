"""Schemas, keys and constraints for the service's tables."""

from dataclasses import replace

from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.definition import LOAD_TIME, TableDefinition, UniqueKey
from rowferry.sources.scan import TableFolder
from rowferry.sources.stored import StoredTable

USER_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("password", StringType()),
        StructField("full_name", StringType()),
        StructField("phone", StringType()),
        StructField("status", ByteType()),
        StructField("age", IntegerType()),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)
USER_CHANGE_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in ("seq", "run_id", "batch_id")),
        *USER_SCHEMA,
    ]
)
CSV_LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
LOG_ENTRY_SCHEMA = (
    "log_id bigint, run_id bigint, batch_id bigint, kind string, records int,"
    " logged_at timestamp_ntz"
)

LOGIN_KEYS = (UniqueKey(("username",), folded=True), UniqueKey(("email",), folded=True))
LEGACY_KEYS = (
    UniqueKey(("id",)),
    UniqueKey(("name",), folded=True),
    UniqueKey(("email",), folded=True),
)
AGE_PATTERN = "[0-9]{1,9}"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def select_user_schema(*column_names: str) -> StructType:
    return StructType([USER_SCHEMA[name] for name in column_names])


USERS_BY_ID = TableDefinition(USER_SCHEMA, primary_key=("id",))
USERS_BY_LOGIN = replace(USERS_BY_ID, unique_keys=LOGIN_KEYS)
USER_DEFAULTS = {"status": "1", "created_at": LOAD_TIME, "updated_at": LOAD_TIME}
USERS_WITH_CONSTRAINTS = replace(
    USERS_BY_ID,
    required=("username", "email", "password", "created_at", "updated_at"),
    max_lengths={
        "username": 50,
        "email": 100,
        "password": 255,
        "full_name": 100,
        "phone": 20,
    },
)
CSV_USER_DEFINITION = TableDefinition(
    select_user_schema("id", "username", "email", "full_name", "age", "updated_at"),
    primary_key=("id",),
    required=("username", "email", "updated_at"),
    max_lengths={"username": 50, "email": 100, "full_name": 100},
    formats={"id": "[0-9]{1,18}", "age": AGE_PATTERN, "updated_at": TIMESTAMP_PATTERN},
)


def with_lineage_columns(
    definition: TableDefinition, *column_names: str
) -> TableDefinition:
    """Return a copy of the definition with bigint lineage columns appended to its schema."""
    lineage_fields = [StructField(name, LongType()) for name in column_names]
    return replace(definition, schema=StructType([*definition.schema, *lineage_fields]))


def create_working_copy(
    tables: TableFolder,
    table_name: str,
    path: str,
    definition: TableDefinition | None = None,
    table_cls: type[StoredTable] = StoredTable,
) -> StoredTable:
    """Open or create a target seeded from an input table. The input is never modified.

    If no definition is given, the target uses the input schema and has no key.
    """
    definition = definition or TableDefinition(tables[table_name].schema)
    return table_cls.open_or_create(
        tables.spark, path, definition, tables.parquet_path(table_name)
    )
