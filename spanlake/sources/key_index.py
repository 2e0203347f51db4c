"""A compact index that maps a table's keys to their current and former partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.schemas import LONG, struct_schema
from spanlake.sources import files

# Maximum number of keys to push down as an IN predicate, and to broadcast per join, respectively.
_LISTED_KEYS = 200
_BROADCAST_KEYS = 2_000_000
_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#key_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class KeyIndex:
    """An append-only index of 64-bit `key` hashes and their `partition` columns, in files sorted by hash.

    A stale entry or hash collision only costs an extra partition scan.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    partition: StructType

    def add(self, rows: DataFrame) -> None:
        """Append the key hash and partition values of each row to the index."""
        index_df = rows.select(
            F.xxhash64(*self.key).alias("key_hash"), *self.partition.names
        ).hint("rebalance")
        index_df.sortWithinPartitions("key_hash").write.options(
            **_BLOOM_FILTER
        ).parquet(self.path, mode="append")

    def partitions_of(self, keys: DataFrame) -> DataFrame:
        """Return the partition columns of all index entries matching `keys`. Triggers a count of `keys`.

        The index is never shuffled. For small key sets, predicate pushdown skips most of it. Larger sets are
        bucketed by hash range; each bucket is broadcast and joined only to that range of the sorted files.
        """
        index_df = files.read_parquet(
            self.spark, self.path, struct_schema(self.partition, key_hash=LONG)
        )
        hashes = keys.select(F.xxhash64(*self.key).alias("key_hash"))
        key_hash = F.col("key_hash")
        if (num_keys := keys.count()) <= _LISTED_KEYS:
            return index_df.filter(
                key_hash.isin([value for (value,) in hashes.collect()])
            ).drop("key_hash")
        num_buckets = -(-num_keys // _BROADCAST_KEYS)
        bounds = [
            -(2**63) + 2**64 * bucket // num_buckets
            for bucket in range(num_buckets + 1)
        ]
        filters = (key_hash.between(low, high - 1) for low, high in pairwise(bounds))
        matches = (
            index_df.filter(f).join(
                F.broadcast(hashes.filter(f)), "key_hash", "left_semi"
            )
            for f in filters
        )
        return reduce(DataFrame.union, matches).drop("key_hash")
