"""Copy-on-write target tables backed by plain Parquet files.

Parquet has no MERGE or DELETE, and overwriting a directory in place breaks concurrent readers.
Each write therefore goes to a new directory and commits a small JSON manifest listing the table's
data files. Only files containing affected rows are rewritten. Readers see a snapshot from before
or after a load, never a partial one, and existing files are never modified or deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowferry.definition import TableDefinition
from rowferry.errors import ConcurrentWriteError, JobRefused
from rowferry.filesystem import Location, publish_directory
from rowferry.functions.columns import quoted_col, columns, is_true
from rowferry.operators.skew import skew_join
from rowferry.session import create_small_df
from rowferry.workspace import materialize

_DATA_FOLDER_PREFIX = "rows-"


class DataFile(NamedTuple):
    """Metadata for a data file. All keys in the file hash to `bucket`, modulo `buckets`."""

    path: str
    rows: int
    bucket: int = 0
    buckets: int = 1

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]


@dataclass(frozen=True)
class _Version:
    number: int
    definition: TableDefinition
    files: tuple[DataFile, ...] = ()
    state: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table with a definition, atomic commits and a small key-value state.

    Assumes a single writer at a time.
    """

    MAX_FOLDERS = 64
    # Up to this many files, reading footers directly is faster than launching a Spark job.
    MAX_FOOTERS = 32

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._seen: _Version | None = None
        self._draft: _Version | None = None

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        definition: TableDefinition,
        source_path: str | None = None,
    ) -> Self:
        """Open the table at `path`, or create it empty or as a shallow clone of `source_path`.

        A shallow clone references the source Parquet files read-only, without copying any data.
        Those files must not change for as long as the table lists them in `files`.
        """
        table = cls(spark, path)
        if not table.exists():
            files = (
                table._shared_files(source_path, definition.schema)
                if source_path
                else ()
            )
            table._publish(_Version(1, definition, files))
        return table

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, definition: TableDefinition
    ) -> Self:
        """Create an empty table, replacing any existing table at `path` with a new version."""
        table = cls(spark, path)
        table._publish(
            _Version(table._version().number + 1 if table.exists() else 1, definition)
        )
        return table

    @classmethod
    def holding(cls, df: DataFrame, path: str) -> Self:
        """Open or create a table with no primary key at `path` and overwrite it with `df`."""
        table = cls.open_or_create(df.sparkSession, path, TableDefinition(df.schema))
        table.overwrite(df)
        return table

    def exists(self) -> bool:
        return self._seen is not None or self._version_file(1).exists()

    @property
    def definition(self) -> TableDefinition:
        return self._version().definition

    @property
    def state(self) -> Mapping[str, Any]:
        return self._version().state

    def files(self) -> tuple[DataFile, ...]:
        """Return the active data files, which are non-empty and hold exactly the table's rows."""
        return self._version().files

    def folders(self) -> list[str]:
        """Return the directories that contain active data files."""
        return list(dict.fromkeys(file.folder for file in self.files()))

    def unused_folders(self) -> list[str]:
        """Return the table's own unreferenced data directories, which retention may delete."""
        active = {
            file.path.removeprefix(f"{self.path}/").partition("/")[0]
            for file in self.files()
        }
        names = set(Location(self.spark, self.path).names()) - active
        return [
            f"{self.path}/{name}"
            for name in sorted(names)
            if name.startswith(_DATA_FOLDER_PREFIX)
        ]

    def files_near(self, keys_df: DataFrame) -> tuple[DataFile, ...]:
        """Return the files that may contain the given primary keys, based on the table layout."""
        return self.files()

    def files_holding(self, lookup_df: DataFrame) -> tuple[DataFile, ...]:
        """Return a superset of the files with rows that match `lookup_df` on its columns."""
        return tuple(self._hits(lookup_df))

    def read(
        self,
        files: Sequence[DataFile] | None = None,
        extra_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given files. Later writes do not affect it."""
        paths = [file.path for file in (self.files() if files is None else files)]
        schema = StructType([*self.definition.schema, *extra_fields]).toNullable()
        return (
            self._read_rows(paths, schema)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def count(self) -> int:
        return _sum_row_counts(self.files())

    def export(self, path: str) -> None:
        """Export the current snapshot to a plain directory that other tools can read."""
        publish_directory(
            self.spark, path, lambda out_dir: self._write_rows(self.read(), out_dir)
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises."""
        if self._draft is not None:
            yield
            return
        self._draft = base_version = self._version()
        try:
            yield
            if self._draft != base_version:
                self._publish(replace(self._draft, number=base_version.number + 1))
        finally:
            self._draft = None

    def set_state(self, **values: Any) -> None:
        """Persist JSON values, such as a watermark that must be committed with the table's data."""
        with self.transaction():
            self._draft = replace(self._draft, state={**self._draft.state, **values})

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written. Their primary keys must not already exist."""
        return _sum_row_counts(self.append_files(df))

    def append_files(self, df: DataFrame) -> tuple[DataFile, ...]:
        """Like `append`, but return the newly written data files."""
        with self.transaction():
            if len(self.folders()) >= self.MAX_FOLDERS:
                self._join_small_folders()
            return self.rewrite((), df)

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows and return the new row count. `df` may be derived from this table."""
        with self.transaction():
            return _sum_row_counts(self.rewrite(self.files(), df))

    def truncate(self) -> int:
        """Delete all rows and return the number deleted."""
        with self.transaction():
            deleted_count = self.count()
            self._swap(self.files(), ())
            return deleted_count

    def delete_where(self, condition: Column) -> int:
        """Delete the rows where `condition` is true and return the number deleted.

        Only partially matched files are rewritten.
        """
        with self.transaction():
            matched_df = self.read().filter(condition)
            match_counts = (
                self._tally(matched_df.select(_file_name())) if self.files() else {}
            )
            if files_to_rewrite := _get_partially_matched_files(match_counts):
                self.rewrite(
                    files_to_rewrite,
                    self.read(files_to_rewrite).filter(~is_true(condition)),
                )
            self._swap(match_counts, ())
            return sum(match_counts.values())

    def merge(self, df: DataFrame, delete_keys_df: DataFrame | None = None) -> None:
        """Delete the given primary keys, then upsert `df`, which must be unique by primary key."""
        keys_df = self._conform(df).select(columns(self.definition.primary_key))
        self.replace_keys(
            keys_df if delete_keys_df is None else keys_df.unionByName(delete_keys_df),
            df,
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the primary keys in `keys_df` and insert `df` in a single write.

        Keys in `df` must not conflict with the remaining rows. For files found to match in full,
        only the key columns are read.
        """
        with self.transaction():
            key_cols = list(self.definition.primary_key)
            if not key_cols:
                raise JobRefused("merging into a stored table needs a primary key")
            if len(self.files()) > 1:
                keys_df = materialize(keys_df)
            if match_counts := self._hits(keys_df):
                retained_df = self.read(
                    _get_partially_matched_files(match_counts)
                ).join(keys_df, key_cols, "left_anti")
                self.rewrite(
                    tuple(match_counts), self._conform(df).unionByName(retained_df)
                )
            else:
                self.append(df)

    def rewrite(
        self,
        files: Sequence[DataFile],
        df: DataFrame,
        extra_fields: Sequence[StructField] = (),
    ) -> tuple[DataFile, ...]:
        """Replace `files` with the rows of `df` and return the new data files.

        Args:
            extra_fields: Additional columns to store in the new files. `read` returns them only
                when requested.
        """
        with self.transaction():
            new_files = self._write_files(
                self._conform(df, extra_fields), self._new_folder()
            )
            self._swap(files, new_files)
            return new_files

    def _read_rows(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_rows(self, df: DataFrame, out_dir: str) -> None:
        df.write.parquet(out_dir)

    def _write_files(self, df: DataFrame, out_dir: str) -> tuple[DataFile, ...]:
        """Write `df` and return its data files, with row counts read back from the output."""
        self._write_rows(df, out_dir)
        counts = self._count_files(out_dir, df.schema)
        return tuple(DataFile(f"{out_dir}/{name}", count) for _, name, count in counts)

    def _count_files(self, root: str, schema: StructType) -> list[tuple[str, str, int]]:
        """Return (parent name, file name, row count) for each non-empty file under `root`."""
        location = Location(self.spark, root)
        names = [name for name in location.names() if not name.startswith(("_", "."))]
        if len(names) <= self.MAX_FOOTERS and all(
            name.endswith(".parquet") for name in names
        ):
            paths = (
                [f"{root}/{name}" for name in names] if location.is_folder() else [root]
            )
            row_counts = {
                path: Location(self.spark, path).parquet_rows() for path in paths
            }
            return [
                (*path.split("/")[-2:], count)
                for path, count in row_counts.items()
                if count
            ]
        counts = _count_rows_per_file(
            self._read_rows([root], schema).select(_file_name())
        )
        return sorted((*name.split("/"), count) for name, count in counts.items())

    def _shared_files(
        self, source_path: str, schema: StructType
    ) -> tuple[DataFile, ...]:
        location = Location(self.spark, source_path)
        source_path = location.absolute()
        counts = self._count_files(source_path, schema)
        if not location.is_folder():
            return tuple(DataFile(source_path, count) for _, _, count in counts)
        if any("=" in name for name in location.names()):
            # Partition columns are not stored in the data files, so copy a partitioned source.
            df = self._read_rows([source_path], schema)
            return StoredTable._write_files(self, df, self._new_folder())
        return tuple(
            DataFile(f"{source_path}/{name}", count) for _, name, count in counts
        )

    def _hits(self, lookup_df: DataFrame) -> dict[DataFile, int]:
        """Map each candidate file to its number of rows known to match `lookup_df`."""
        files = self.files()
        if len(files) < 2:
            return dict.fromkeys(files, 0)
        existing_df = self.read().select(*columns(lookup_df.columns), _file_name())
        if set(lookup_df.columns) == set(self.definition.primary_key):
            return self._tally(
                existing_df.join(lookup_df, lookup_df.columns, "left_semi")
            )
        return self._tally(
            skew_join(existing_df, lookup_df, lookup_df.columns, "left_semi")
        )

    def _tally(self, file_names_df: DataFrame) -> dict[DataFile, int]:
        """Count the given rows per data file, omitting files with none."""
        by_name = {"/".join(file.path.split("/")[-2:]): file for file in self.files()}
        return {
            by_name[name]: count
            for name, count in _count_rows_per_file(file_names_df).items()
        }

    def _join_small_folders(self) -> None:
        """Compact the smallest directories so frequent appends do not accumulate small files."""
        rows_per_dir = Counter()
        for file in self.files():
            rows_per_dir[file.folder] += file.rows
        small_dirs = set(
            sorted(rows_per_dir, key=rows_per_dir.get)[: len(rows_per_dir) // 2 + 1]
        )
        files = [file for file in self.files() if file.folder in small_dirs]
        self.rewrite(files, self.read(files).hint("rebalance"))

    def _conform(
        self, df: DataFrame, extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        schema = [*self.definition.schema, *extra_fields]
        if [(f.name, f.dataType) for f in df.schema] == [
            (f.name, f.dataType) for f in schema
        ]:
            return df
        return df.select(
            [quoted_col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        )

    def _swap(
        self, old_files: Iterable[DataFile], new_files: Sequence[DataFile]
    ) -> None:
        removed_files = set(old_files)
        retained_files = (
            file for file in self._draft.files if file not in removed_files
        )
        self._draft = replace(self._draft, files=(*retained_files, *new_files))

    def _new_folder(self) -> str:
        return f"{self.path}/{_DATA_FOLDER_PREFIX}{uuid.uuid4().hex}"

    def _version(self) -> _Version:
        if self._draft is not None:
            return self._draft
        version_number = self._latest_number()
        if self._seen is None or self._seen.number != version_number:
            manifest = json.loads(self._version_file(version_number).read_text())
            own_files = (
                DataFile(f"{self.path}/{name}", *rest)
                for name, *rest in manifest["own"]
            )
            files = (*(DataFile(*file) for file in manifest["shared"]), *own_files)
            definition = TableDefinition.from_json(manifest["definition"])
            self._seen = _Version(version_number, definition, files, manifest["state"])
        return self._seen

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since version numbers are contiguous."""
        if not self.exists():
            raise JobRefused(f"there is no table at {self.path}")
        version_number = self._seen.number if self._seen else 1
        step = 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number

    def _publish(self, version: _Version) -> None:
        """Commit the manifest. Owned files use relative paths so the table can be moved or copied."""
        prefix = f"{self.path}/"
        manifest = {"definition": version.definition.to_json(), "state": version.state}
        manifest |= {"own": [], "shared": []}
        for file in version.files:
            entries = manifest["own" if file.path.startswith(prefix) else "shared"]
            entries.append(file._replace(path=file.path.removeprefix(prefix)))
        try:
            self._version_file(version.number).create(json.dumps(manifest).encode())
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from None
        self._seen = version

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version_number:010d}.json")


def _file_name() -> Column:
    """Return each row's source file as `<parent>/<name>`, which is unique within a table."""
    return F.substring_index("_metadata.file_path", "/", -2).alias("_file")


def _count_rows_per_file(df: DataFrame) -> dict[str, int]:
    return {
        unquote(name): count for name, count in df.groupBy("_file").count().collect()
    }


def _get_partially_matched_files(
    match_counts: Mapping[DataFile, int],
) -> list[DataFile]:
    return [file for file, count in match_counts.items() if count < file.rows]


def _sum_row_counts(files: Sequence[DataFile]) -> int:
    return sum(file.rows for file in files)
