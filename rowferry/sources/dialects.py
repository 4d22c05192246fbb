"""Database-specific SQL and connection settings not covered by Spark's JDBC reader and writer."""

from collections.abc import Mapping, Sequence
from typing import Any

# Default JDBC connect and read timeouts. A job's `properties` override both.
CONNECT_TIMEOUT_SECONDS = 60
READ_TIMEOUT_SECONDS = 3_600


class Dialect:
    """Standard SQL dialect, used as the fallback for JDBC URLs with no dedicated subclass."""

    scheme = ""
    quote_mark = '"'
    keys_ignore_case = False
    properties: Mapping[str, str] = {}

    def url(self, config: Mapping[str, Any]) -> str:
        return config["url"]

    def schema(self, config: Mapping[str, Any]) -> str | None:
        return config.get("schema")

    def quote(self, identifier: str) -> str:
        quote_char = self.quote_mark
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def listed(self, cols: Sequence[str], prefix: str = "") -> str:
        return ", ".join(prefix + self.quote(col) for col in cols)

    def text_constant(self, value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    def time_constant(self, value: str) -> str:
        """Return a JDBC timestamp escape, which the driver translates to native syntax."""
        return f"{{ts '{value}'}}"

    def row_at(self, query: str, offset: int) -> str:
        return f"{query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"

    def create_empty_copy(self, target: str, source: str, cols: Sequence[str]) -> str:
        return f"CREATE TABLE {target} AS SELECT {self.listed(cols)} FROM {source} WHERE 1 = 0"

    def insert_from(self, table: str, staging: str, cols: Sequence[str]) -> str:
        select_list = self.listed(cols, "s.")
        return f"INSERT INTO {table} ({self.listed(cols)}) SELECT {select_list} FROM {staging} s"

    def delete_matching(self, table: str, staging: str, key_cols: Sequence[str]) -> str:
        condition = self._pairs(key_cols, "s.", f"{table}.", " AND ")
        return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {condition})"

    def upsert_from(
        self, table: str, staging: str, cols: Sequence[str], key_cols: Sequence[str]
    ) -> str:
        set_clause = self._pairs(
            [col for col in cols if col not in key_cols], "t.", "s."
        )
        return (
            f"MERGE INTO {table} t USING {staging} s ON ({self._pairs(key_cols, 't.', 's.', ' AND ')})"
            + (f" WHEN MATCHED THEN UPDATE SET {set_clause}" if set_clause else "")
            + f" WHEN NOT MATCHED THEN INSERT ({self.listed(cols)})"
            + f" VALUES ({self.listed(cols, 's.')})"
        )

    def _pairs(
        self, cols: Sequence[str], left: str, right: str, separator: str = ", "
    ) -> str:
        return separator.join(
            f"{left}{self.quote(c)} = {right}{self.quote(c)}" for c in cols
        )


class MySql(Dialect):
    scheme = "mysql"
    quote_mark = "`"
    keys_ignore_case = True
    properties = {
        "driver": "com.mysql.cj.jdbc.Driver",
        "rewriteBatchedStatements": "true",
        "useCursorFetch": "true",
        "tinyInt1isBit": "false",
        "connectTimeout": str(CONNECT_TIMEOUT_SECONDS * 1_000),
        "socketTimeout": str(READ_TIMEOUT_SECONDS * 1_000),
    }

    def url(self, config: Mapping[str, Any]) -> str:
        return "jdbc:mysql://{host}:{port}/{database}".format_map(config)

    def schema(self, config: Mapping[str, Any]) -> None:
        """Return None, since MySQL has no schema separate from the database in the URL."""
        return None

    def text_constant(self, value: str) -> str:
        """Return a hex string literal, which is unaffected by the server's backslash escaping."""
        return f"_utf8mb4 X'{value.encode().hex()}'"

    def row_at(self, query: str, offset: int) -> str:
        return f"{query} LIMIT 1 OFFSET {offset}"

    def delete_matching(self, table: str, staging: str, key_cols: Sequence[str]) -> str:
        """Build the DELETE with a join, since older servers run a subquery once per target row."""
        return f"DELETE t FROM {table} t JOIN {staging} s ON {self._pairs(key_cols, 't.', 's.', ' AND ')}"

    def upsert_from(
        self, table: str, staging: str, cols: Sequence[str], key_cols: Sequence[str]
    ) -> str:
        set_clause = self._pairs(
            [col for col in cols if col not in key_cols] or key_cols, "", "s."
        )
        return f"{self.insert_from(table, staging, cols)} ON DUPLICATE KEY UPDATE {set_clause}"


class PostgreSql(Dialect):
    scheme = "postgresql"
    properties = {
        "driver": "org.postgresql.Driver",
        "reWriteBatchedInserts": "true",
        "stringtype": "unspecified",
        "connectTimeout": str(CONNECT_TIMEOUT_SECONDS),
        "socketTimeout": str(READ_TIMEOUT_SECONDS),
    }

    def url(self, config: Mapping[str, Any]) -> str:
        return "jdbc:postgresql://{host}:{port}/{database}".format_map(config)

    def schema(self, config: Mapping[str, Any]) -> str:
        return config.get("schema") or "public"

    def time_constant(self, value: str) -> str:
        """Return an untyped literal, so it takes the column's type and keeps its zone offset."""
        return self.text_constant(value)

    def upsert_from(
        self, table: str, staging: str, cols: Sequence[str], key_cols: Sequence[str]
    ) -> str:
        set_clause = self._pairs(
            [col for col in cols if col not in key_cols], "", "EXCLUDED."
        )
        action = f"DO UPDATE SET {set_clause}" if set_clause else "DO NOTHING"
        return f"{self.insert_from(table, staging, cols)} ON CONFLICT ({self.listed(key_cols)}) {action}"


class Oracle(Dialect):
    scheme = "oracle"
    properties = {
        "driver": "oracle.jdbc.OracleDriver",
        "oracle.net.CONNECT_TIMEOUT": str(CONNECT_TIMEOUT_SECONDS * 1_000),
        "oracle.jdbc.ReadTimeout": str(READ_TIMEOUT_SECONDS * 1_000),
    }

    def url(self, config: Mapping[str, Any]) -> str:
        service = config.get("service") or config["serviceName"]
        return (
            f"jdbc:oracle:thin:@//{config['host']}:{config['port']}/{service.upper()}"
        )

    def schema(self, config: Mapping[str, Any]) -> str | None:
        return config.get("schema") or (config.get("username") or "").upper() or None


class Derby(Dialect):
    scheme = "derby"

    def create_empty_copy(self, target: str, source: str, cols: Sequence[str]) -> str:
        return super().create_empty_copy(target, source, cols) + " WITH NO DATA"


_DIALECTS = {
    dialect.scheme: dialect() for dialect in (MySql, PostgreSql, Oracle, Derby)
}


def get_dialect_for_scheme(scheme: str) -> Dialect:
    """Return the dialect for `jdbc:<scheme>:` URLs."""
    return _DIALECTS.get(scheme.lower(), Dialect())


def get_dialect_for_url(url: str) -> Dialect:
    return get_dialect_for_scheme(url.removeprefix("jdbc:").partition(":")[0])
