"""Synthetic user data for load tests."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_USER_COUNT = 5_000_000
ACTIVE_PERCENT = 90
PASSWORD_LENGTH = 12
_PASSWORD_ALPHABET = string.ascii_letters + string.digits
_ROWS_PER_TASK = 2_000_000


def synthetic_users(
    spark: SparkSession, num_users: int = DEFAULT_USER_COUNT, seed: int = 0
) -> DataFrame:
    """Generate users 1 to `num_users` with username, email, password, full name, phone and status.

    Random values are hashes of the seed and id, so they are the same regardless of partitioning.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), upper_bound).cast(
            "int"
        )

    def zero_pad(col: Column, width: int) -> Column:
        text = col.cast("string")
        return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")

    alphabet = F.split(F.lit(_PASSWORD_ALPHABET), "")
    password_chars = [
        F.get(alphabet, random_int(f"password {i}", len(_PASSWORD_ALPHABET)))
        for i in range(PASSWORD_LENGTH)
    ]
    padded_id = zero_pad(F.col("id"), 10)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_users // _ROWS_PER_TASK
    )
    return spark.range(1, num_users + 1, numPartitions=num_partitions).select(
        "id",
        F.concat(F.lit("user_"), padded_id).alias("username"),
        F.concat(F.lit("user_"), padded_id, F.lit("@example.com")).alias("email"),
        F.concat(*password_chars).alias("password"),
        F.concat(F.lit("User "), padded_id).alias("full_name"),
        F.concat(F.lit("138"), zero_pad(random_int("phone", 10**8), 8)).alias("phone"),
        (random_int("status", 100) < ACTIVE_PERCENT).cast("tinyint").alias("status"),
    )
