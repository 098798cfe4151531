"""Hot key detection and salting to mitigate data skew."""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from keyfold.operators.sketches import find_frequent_keys

# Less frequent keys are left to adaptive query execution. This also caps the hot keys at 20,000.
MIN_HOT_SHARE = 1e-4

PIECES_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a DataFrame's estimated size is within the session's broadcast threshold.

    ``max_bytes`` can lower that threshold, but not raise it.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if max_bytes is not None:
        threshold = min(threshold, max_bytes)
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key of a table. Any other key has a single bucket.

    Salt one side with :meth:`scatter`, expand the other with :meth:`replicate`, and join on key
    and salt: each matching pair of rows is produced exactly once. The choice of hot keys affects
    only load balancing, never the result.
    """

    key: str
    pieces: dict[Any, int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys and compute their salt bucket counts in one pass over the key column."""
        bucket_share = max(
            1 / (PIECES_PER_PARTITION * get_shuffle_partitions(df)), MIN_HOT_SHARE
        )
        bucket_counts = {
            row[key]: 2 ** math.ceil(math.log2(row.approx_share / bucket_share))
            for row in find_frequent_keys(df, key, bucket_share).collect()
        }
        return cls(key, bucket_counts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return col(self.key).isin(list(self.pieces)).eqNullSafe(True)

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row a salt bucket of its key. Null keys never match, so they take any salt.

        The salt hashes the input partition ID, so that identical rows also spread out, and the
        string and integer columns. Unlike floating-point sums, these are stable across task retries.
        """
        hash_cols = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, StringType | IntegralType)
        ]
        row_hash = F.hash(spark_partition_id(), *hash_cols)
        salt = when(col(self.key).isNull(), row_hash).otherwise(
            pmod(row_hash, self._n_pieces())
        )
        return df.withColumn(salt_col, salt)

    def divide(self, df: DataFrame, hash_col: str, salt_col: str) -> DataFrame:
        """Salt rows by hashing ``hash_col``, so a key's rows with equal values share a bucket."""
        return df.withColumn(salt_col, pmod(F.hash(hash_col), self._n_pieces()))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(salt_col, explode(sequence(lit(0), self._n_pieces() - 1)))

    def _n_pieces(self) -> Column:
        # Counts are powers of two, so a row needs only a few set lookups however many keys are hot.
        n_buckets = lit(1)
        for count in sorted(set(self.pieces.values()) - {1}):
            keys = [
                key
                for key, bucket_count in self.pieces.items()
                if bucket_count == count
            ]
            n_buckets = when(col(self.key).isin(keys), count).otherwise(n_buckets)
        return n_buckets


def distinct_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the distinct key-value pairs with a non-null key, clustered by key.

    Clustering halves their storage size and lets them combine map-side before later shuffles by key.
    """
    pairs = df.select(key, value).filter(col(key).isNotNull())
    salted = (
        HotKeys.of(pairs, key).divide(pairs, value, "_piece").repartition(key, "_piece")
    )
    return salted.distinct().drop("_piece").sortWithinPartitions(key, value)
