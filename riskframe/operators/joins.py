"""Join helpers that do not fan out rows, and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier
from riskframe.operators.skew import HotGroups, find_hot_groups

BROADCAST_BYTES = 8 << 20

_BYTES_PER_ROW = 48
_SALT_COL = "_salt"
_WIDE_TABLE_COLUMNS = 8


def join_all(spine: DataFrame, tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join tables with one row per ``key`` onto a spine of the same grain.

    Tables aggregated by that key are already partitioned by it, so at most the spine is shuffled. Wide tables are
    packed into a single struct, which each join copies as a block of bytes instead of column by column.
    """
    joined_df = spine
    output_cols = [quote_identifier(name) for name in spine.columns]
    for index, table in enumerate(tables):
        value_cols = [quote_identifier(name) for name in table.columns if name != key]
        if len(value_cols) >= _WIDE_TABLE_COLUMNS:
            table = table.selectExpr(
                quote_identifier(key),
                f"struct({', '.join(value_cols)}) AS _table_{index}",
            )
            value_cols = [f"_table_{index}.*"]
        joined_df = joined_df.join(table, key, "left")
        output_cols += value_cols
    return joined_df.selectExpr(*output_cols)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Join with salting, so that each hot key in ``left`` is spread across multiple tasks.

    The salt is derived from the row's source partition ID, which is stable across task retries. Hot keys are detected
    by row count, because adaptive query execution (AQE) uses compressed size and misses skew from duplicate rows.
    """
    if hot_groups is None:
        (hot_groups,) = find_hot_groups(left, keys)
    if not hot_groups:
        return left.join(right, list(keys), how)
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    hashes = ", ".join(f"{key}L" for key in hot_groups)
    slice_counts = ", ".join(map(str, hot_groups.values()))
    n_salts = f"IF({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({slice_counts}))[{key_hash}], 1)"
    salted_df = left.withColumn(_SALT_COL, F.expr(f"spark_partition_id() % {n_salts}"))
    # Cast the join keys to the left side's types: equal values only hash equally if their types match.
    cast_df = right.withColumns(
        {
            key: F.col(quote_identifier(key)).try_cast(left.schema[key].dataType)
            for key in keys
        }
    )
    replicated_df = cast_df.withColumn(
        _SALT_COL, F.expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per key onto ``df``, whose join keys may be skewed.

    ``df`` is counted and sampled to detect hot keys. If it is expensive to compute, pass its source's ``hot_groups``.
    """
    return salted_join(df, lookup_df, keys, "left", hot_groups)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``keys_df``. Handles key skew in ``df``."""
    return salted_join(df, keys_df, keys_df.columns, "left_semi")


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Like :func:`lookup_join`, but broadcast the lookup table if ``lookup_bytes`` is at most ``BROADCAST_BYTES``."""
    if lookup_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return lookup_join(df, lookup_df, keys)


def estimate_text_table_bytes(text_col: str) -> Column:
    """Return an aggregate that estimates the size in bytes of a table with one string and a few numeric columns."""
    return F.coalesce(F.sum(F.octet_length(text_col) + _BYTES_PER_ROW), F.lit(0))


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
