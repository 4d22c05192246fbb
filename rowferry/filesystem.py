"""Small-file I/O and directory listing on any file system that Spark supports."""

import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rowferry.errors import JobRefused
from rowferry.session import run_concurrently

_MAX_CONCURRENT_RENAMES = 8


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, without dot segments or duplicate slashes."""
        return self._files.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Read the row count from this Parquet file's footer."""
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(reader_class.open(self._files.getConf(), self._path)) as reader:
            return reader.getRecordCount()

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raises FileExistsError if it already exists."""
        temp = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp.rename(self.path)

    def rename(self, path: str) -> None:
        """Rename this file or directory. Raises FileExistsError if the destination exists."""
        target = Location(self._spark, path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(path)

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Change file extensions here to match the actual format. Spark's writer can't set them."""

        def rename_file(name: str) -> None:
            file = Location(self._spark, f"{self.path}/{name}")
            file.rename(file.path.removesuffix(old_suffix) + new_suffix)

        file_names = [name for name in self.names() if name.endswith(old_suffix)]
        run_concurrently(self._spark, rename_file, file_names, _MAX_CONCURRENT_RENAMES)


class ScratchFolder(Location):
    """A randomly named temporary directory, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}")

    def __enter__(self) -> "ScratchFolder":
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)


def publish_directory(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` with a staging directory, then swap that directory in at `path`.

    Readers never see a mix of old and new files. The previous version is archived with a timestamp
    in `<path>.history`. If `path` exists but was not published by this function, it is left
    untouched and JobRefused is raised.
    """
    current, history = (
        Location(spark, path.rstrip("/") + suffix) for suffix in ("", ".history")
    )
    if current.exists() and not history.exists():
        raise JobRefused(f"{path} is there already and is not an earlier export")
    with ScratchFolder(spark, history.path) as scratch_dir:
        staging_dir = Location(spark, f"{scratch_dir.path}/draft")
        write_fn(staging_dir.path)
        if current.exists():
            current.rename(f"{history.path}/until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
        staging_dir.rename(current.path)
