"""Skew detection: finding groups that are too large for one task.

A table is logically divided into equal-sized *slices*, a few per shuffle partition. A sample of about 32 rows per slice
identifies the keys that span two or more slices, and where to split them. The sample only affects partitioning: results
never depend on it, and its size is bounded by ``MAX_SLICES`` regardless of table size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from riskframe.session import shuffle_partition_count

# Session config: minimum rows per slice. One task handles this many easily, so nothing smaller is split.
MIN_SLICE_ROWS_SETTING = "spark.riskframe.minSliceRows"
MIN_SLICE_ROWS = 40_000
MAX_SLICES = 16_384
# Maximum number of narrow rows, such as scores, that one task should sort.
MAX_TASK_ROWS = 2_000_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Number of minimum-size slices per task in a memory-intensive stage.
_SLICES_PER_TASK = 12
# Maximum length of the string prefix stored in a range bound.
CUT_CHARACTERS = 128

# Maps the xxhash64 of each hot group's keys to the number of slices it spans.
HotGroups = Mapping[int, int]


def _slice_count(spark: SparkSession, rows: int) -> int:
    """Return the number of slices for this row count, or 1 if a single task is enough."""
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    return max(
        1,
        min(
            rows // min_slice_rows,
            _SLICES_PER_PARTITION * shuffle_partition_count(spark),
            MAX_SLICES,
        ),
    )


def groups_fit_one_task(
    spark: SparkSession, n_groups: int, rows_per_group: int
) -> bool:
    """Return whether groups of at most ``rows_per_group`` rows each fit in one task and span fewer than two slices."""
    return (
        rows_per_group <= MAX_TASK_ROWS
        and _slice_count(spark, n_groups * rows_per_group) < 2 * n_groups
    )


def split_into_batches[Item](
    spark: SparkSession, items: Sequence[Item], rows_per_item: int
) -> list[Sequence[Item]]:
    """Split ``items``, each producing ``rows_per_item`` rows, into batches small enough to sort in one shuffle."""
    batch_size = max(
        1, shuffle_partition_count(spark) * MAX_TASK_ROWS // max(rows_per_item, 1)
    )
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def slice_count_for_sort(rows: int) -> int:
    """Return the number of slices needed to sort this many narrow rows with one task per slice."""
    return max(1, min(math.ceil(rows / MAX_TASK_ROWS), MAX_SLICES))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and bounds the rows per task regardless of input size.

    The session's shuffle partition count is fixed, and AQE sizes tasks by compressed bytes rather than memory use.
    """
    max_rows_per_task = _SLICES_PER_TASK * int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / max_rows_per_task)
    )


def _slice_sample(df: DataFrame) -> DataFrame | None:
    n_rows = df.count()
    n_slices = _slice_count(df.sparkSession, n_rows)
    if n_slices == 1:
        return None
    return df.sample(fraction=min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)


def find_hot_groups(df: DataFrame, *groupings: Sequence[str]) -> list[HotGroups]:
    """Find the groups spanning two or more slices for each list of key columns, using one count and one sample."""
    hot_groups = [{} for _ in groupings]
    if (sample_df := _slice_sample(df)) is not None:
        hashes = F.posexplode(
            F.array(*(F.xxhash64(*keys) for keys in groupings))
        ).alias("at", "key")
        counts_df = sample_df.select(hashes).groupBy("at", "key").count()
        for index, key_hash, count in counts_df.where(
            F.col("count") >= 2 * _SAMPLES_PER_SLICE
        ).collect():
            hot_groups[index][key_hash] = count // _SAMPLES_PER_SLICE
    return hot_groups


def preaggregate_hot_groups(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to the groups that are too large for one task, so that ``df`` can be partitioned by key."""
    (hot_groups,) = find_hot_groups(df, [key])
    if not hot_groups:
        return df
    is_hot = F.xxhash64(key).isin(*hot_groups)
    return df.where(~is_hot).unionByName(aggregate(df.where(is_hot)))


@dataclass(frozen=True)
class RangeBounds:
    """Ascending bounds that split a table into slices. ``repeat`` is true if duplicates of one value fill a slice."""

    values: Column
    count: int
    repeat: bool


def _truncate_sort_keys(sort_keys_df: DataFrame) -> DataFrame:
    """Truncate string and binary fields to limit key size. Any ascending values are valid bounds, so prefixes suffice."""
    sort_key = F.col("position")
    for field in sort_keys_df.schema["position"].dataType:
        if isinstance(field.dataType, StringType | BinaryType):
            sort_key = sort_key.withField(
                field.name,
                F.substring(F.col("position")[field.name], 1, CUT_CHARACTERS),
            )
    return sort_keys_df.select(sort_key.alias("position"))


def compute_range_bounds(df: DataFrame, sort_key: Column) -> RangeBounds | None:
    """Compute the range bounds that split the hot groups of ``df``, or return ``None`` if there are none.

    ``sort_key`` is a struct that orders the table and whose first field, ``group``, identifies the group. A group is
    hot if it contains two consecutive slice boundaries. Other groups are not split, nor are longer strings that share
    their first ``CUT_CHARACTERS`` characters; rows are still sorted by the full string.
    """
    sample_df = _slice_sample(df)
    if sample_df is None:
        return None
    sort_keys_df = _truncate_sort_keys(sample_df.select(sort_key.alias("position")))
    all_bounds = f"filter(sort_array(collect_list(position)), (_, at) -> (at + 1) % {_SAMPLES_PER_SLICE} = 0)"
    hot_group_bounds = "filter(cuts, (cut, at) -> cut.group IN (get(cuts, at - 1).group, get(cuts, at + 1).group))"
    bounds_df = sort_keys_df.selectExpr(f"{all_bounds} AS cuts").selectExpr(
        f"{hot_group_bounds} AS cuts"
    )
    n_distinct_expr = "size(array_distinct(transform(cuts, cut -> xxhash64(cut))))"
    bounds_json, n_bounds, n_distinct = bounds_df.selectExpr(
        "to_json(cuts)", "size(cuts)", n_distinct_expr
    ).first()
    if not n_bounds:
        return None
    # Spark constant-folds this into one literal, which avoids building thousands of structs one call at a time.
    values = F.from_json(
        F.lit(bounds_json), ArrayType(sort_keys_df.schema["position"].dataType)
    )
    return RangeBounds(values, n_bounds, repeat=n_distinct < n_bounds)
