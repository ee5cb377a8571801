"""Tables partitioned into hash buckets by key, so that key lookups read only the relevant files.

The bucket count ``n`` is a power of two, and bucket IDs range from ``n`` to ``2 n - 1``. An ID therefore encodes the
bucket count, and a reader can compute a key's bucket IDs for every possible ``n`` at once.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import shuffle_partition_count
from riskframe.sources.workspace import new_scratch_path

BUCKET = "key_bucket"

# Session config key for the minimum bucket count of a new table. Defaults to the shuffle partition count.
BUCKETS_SETTING = "spark.riskframe.buckets"
MAX_BUCKETS = 1 << 16


def bucket_count(spark: SparkSession) -> int:
    """Return the session's bucket count for new tables, rounded up to a power of two and capped at ``MAX_BUCKETS``."""
    min_buckets = int(
        spark.conf.get(BUCKETS_SETTING, str(shuffle_partition_count(spark)))
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def _bucket_id(key: str, num_buckets: int) -> Column:
    return (
        num_buckets + F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(num_buckets))
    ).cast("int")


def collect_bucket_ids(df: DataFrame, key: str) -> set[int]:
    """Collect the bucket IDs of the keys in ``df`` for every bucket count (fewer than ``2 * MAX_BUCKETS`` IDs)."""
    finest_ids = df.select(_bucket_id(key, MAX_BUCKETS)).distinct().collect()
    return {
        (1 << bits) + bucket_id % (1 << bits)
        for (bucket_id,) in finest_ids
        for bits in range(MAX_BUCKETS.bit_length())
    }


def write_buckets(
    df: DataFrame, key: str, path: str, num_buckets: int | None = None
) -> None:
    """Overwrite ``path`` with one partition directory per bucket. Spark splits oversized buckets across tasks."""
    bucketed_df = df.withColumn(
        BUCKET, _bucket_id(key, num_buckets or bucket_count(df.sparkSession))
    )
    rebalanced_df = (
        bucketed_df if num_buckets == 1 else bucketed_df.hint("rebalance", BUCKET)
    )
    rebalanced_df.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def filter_buckets(
    bucketed_df: DataFrame, bucket_ids: Collection[int] | None
) -> DataFrame:
    """Return the rows in the given buckets, or all rows for ``None``. Partition pruning skips the other buckets."""
    if bucket_ids is not None:
        bucketed_df = bucketed_df.where(
            f"{BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        )
    return bucketed_df.drop(BUCKET)


@dataclass(frozen=True)
class BucketedCopy:
    """A bucketed copy of a table in shared scratch space, used for key lookups in streaming micro-batches."""

    stored: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BucketedCopy":
        """Write ``df`` to scratch space, bucketed by ``key``, and return the copy."""
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession, "look-up")
        write_buckets(df, key, path)
        return cls(
            spark.read.schema(df.withColumn(BUCKET, F.lit(0)).schema).parquet(path), key
        )

    def matching(
        self, batch_df: DataFrame, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return the rows whose key appears in ``batch_df``.

        Pass ``bucket_ids`` if :func:`collect_bucket_ids` has already been computed for the batch. The semi join lets
        Spark broadcast a small batch, which it cannot do when the batch is the left side of a left join.
        """
        pruned_df = filter_buckets(
            self.stored,
            (
                collect_bucket_ids(batch_df, self.key)
                if bucket_ids is None
                else bucket_ids
            ),
        )
        return pruned_df.join(
            batch_df.select(self.key).distinct(), self.key, "left_semi"
        )
