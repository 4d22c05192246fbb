"""Stored tables hash-partitioned by primary key, optimized for frequent, small merges."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, columns
from rowferry.sources.stored import DataFile, StoredTable

_BUCKET = "key_bucket"


class BucketedTable(StoredTable):
    """A table with bucket pruning: a merge reads and writes only the buckets its keys hash to.

    The bucket count is a power of two that scales with the table size. A file written with a lower
    bucket count spans several current buckets, and is split the first time a merge touches it.
    """

    ROWS_PER_BUCKET = 250_000
    MAX_BUCKETS = 1 << 17
    MAX_FOLDERS = math.inf

    def files_near(self, keys_df: DataFrame) -> tuple[DataFile, ...]:
        files = self.files()
        bucket_counts = {file.buckets for file in files}
        if bucket_counts <= {1}:
            return files
        key_buckets = (
            keys_df.select(self._bucket(max(bucket_counts))).distinct().collect()
        )
        matched = {
            (bucket % count, count)
            for (bucket,) in key_buckets
            for count in bucket_counts
        }
        return tuple(file for file in files if (file.bucket, file.buckets) in matched)

    def _hits(self, values_df: DataFrame) -> dict[DataFile, int]:
        if set(self.definition.primary_key) <= set(values_df.columns):
            return dict.fromkeys(self.files_near(values_df), 0)
        return super()._hits(values_df)

    def _write_files(self, df: DataFrame, folder: str) -> tuple[DataFile, ...]:
        num_buckets = min(
            1 << (self.count() // self.ROWS_PER_BUCKET).bit_length(), self.MAX_BUCKETS
        )
        if num_buckets == 1:
            return super()._write_files(df, folder)
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            _BUCKET, *columns(self.definition.primary_key)
        )
        sorted_df.write.partitionBy(_BUCKET).parquet(folder)
        return tuple(
            DataFile(
                f"{folder}/{parent}/{name}",
                count,
                int(parent.partition("=")[2]),
                num_buckets,
            )
            for parent, name, count in self._count_files(folder, df.schema)
        )

    def _bucket(self, num_buckets: int) -> Column:
        schema = self.definition.schema
        key_cols = [
            quoted_col(name).cast(schema[name].dataType)
            for name in self.definition.primary_key
        ]
        return F.pmod(F.xxhash64(*key_cols), num_buckets)
