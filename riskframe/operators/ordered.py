"""Skew-tolerant row numbers and running totals within groups.

A plain window sends each group to one task. Here a large group is range-partitioned into slices by its sort order, the
window runs within each slice, and the totals of the preceding slices are added from a small broadcast table.

A sort order is a list of expressions, all ascending with nulls first; use :func:`newest_first` for most recent first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.identifiers import ColumnOrName, as_column
from riskframe.operators.joins import null_safe_left_join
from riskframe.operators.skew import RangeBounds, compute_range_bounds
from riskframe.sources.workspace import materialize

_SLICE_COL = "_slice"
_SORT_KEY_COL = "_position"
_ON_BOUNDARY_COL = "_on_edge"
_COPY_COL = "_copy"


def newest_first(offset: ColumnOrName) -> list[Column]:
    """Return sort expressions that order an integer day or month offset most recent first, with nulls last."""
    column = as_column(offset)
    return [column.isNull(), -column.cast("bigint")]


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame whose groups are ordered and split into slices. Successive running totals share one shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Assign rows to slices. This counts and samples ``df``, so materialize it first if it is expensive to compute.

        The order of rows that tie on ``order_by`` is unspecified.
        """
        sort_cols = [as_column(column) for column in order_by]
        bounds = compute_range_bounds(df, _global_sort_key(keys, sort_cols))
        if bounds and bounds.repeat:
            # Splitting duplicate sort keys needs a tiebreaker ID, materialized so that it is stable across retries.
            df = materialize(df.withColumn(_COPY_COL, F.monotonically_increasing_id()))
            sort_cols.append(F.col(_COPY_COL))
            bounds = compute_range_bounds(df, _global_sort_key(keys, sort_cols))
        if not bounds:
            return cls.uncut(df, keys, sort_cols)
        return cls(
            _with_slice(df, _global_sort_key(keys, sort_cols), bounds),
            tuple(keys),
            tuple(sort_cols),
            is_cut=True,
        )

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Build an unsliced instance for groups known to fit in one task each. Skips counting and sampling."""
        return cls(
            df.withColumn(_SLICE_COL, F.lit(0)),
            tuple(keys),
            tuple(map(as_column, order_by)),
            is_cut=False,
        )

    def accumulate(self, measures: Mapping[str, Column]) -> "OrderedGroups":
        """Add ``<name>_running`` (inclusive cumulative sum) and ``<name>_total`` (group total) for each measure."""
        slice_window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)
        windows = {
            "running": slice_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            ),
            "total": slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        sums = {
            f"{name}_{suffix}": F.sum(measure).over(window)
            for name, measure in measures.items()
            for suffix, window in windows.items()
        }
        result = self.sliced.withColumns(sums)
        if self.is_cut:
            result = (
                null_safe_left_join(
                    result,
                    F.broadcast(self._other_slices(measures)),
                    [*self.keys, _SLICE_COL],
                )
                .withColumns(
                    {
                        name: F.col(name) + F.coalesce(f"_other_{name}", F.lit(0))
                        for name in sums
                    }
                )
                .drop(*(f"_other_{name}" for name in sums))
            )
        return replace(self, sliced=result)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all accumulated columns and without the helper columns."""
        return self.sliced.drop(_SLICE_COL, _ON_BOUNDARY_COL, _COPY_COL)

    def _other_slices(self, measures: Mapping[str, Column]) -> DataFrame:
        """Sum each group's other slices. Only a slice's first and last groups can have any: at most two rows per slice."""
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.sliced.where(_ON_BOUNDARY_COL)
            .groupBy(*self.keys, _SLICE_COL)
            .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
            .select(
                *self.keys,
                _SLICE_COL,
                *(
                    F.sum(name).over(preceding_slices).alias(f"_other_{name}_running")
                    for name in measures
                ),
                *(
                    (F.sum(name).over(all_slices) - F.col(name)).alias(
                        f"_other_{name}_total"
                    )
                    for name in measures
                ),
            )
        )


def _global_sort_key(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Build a table-wide sort key. Groups only need to be contiguous, so their keys are replaced by a hash."""
    group_hash = F.xxhash64(F.lit(0), *keys).alias("group")
    return F.struct(
        group_hash,
        *(column.alias(f"order_{index}") for index, column in enumerate(order_by)),
    )


def _with_slice(df: DataFrame, sort_key: Column, bounds: RangeBounds) -> DataFrame:
    """Assign each row's slice ID by binary search, using one projection per step so that it stays in codegen."""
    row_key = F.col(_SORT_KEY_COL)
    slice_id = F.col(_SLICE_COL)
    df = df.withColumns({_SORT_KEY_COL: sort_key, _SLICE_COL: F.lit(0)})
    for bit in reversed(range(bounds.count.bit_length())):
        candidate = slice_id + (1 << bit)
        df = df.withColumn(
            _SLICE_COL,
            F.when(F.get(bounds.values, candidate - 1) < row_key, candidate).otherwise(
                slice_id
            ),
        )
    boundary_groups = [
        F.get(bounds.values, index)["group"] for index in (slice_id - 1, slice_id)
    ]
    # explode() blocks predicate pushdown, which would otherwise inline every search step into a filter on this flag.
    return df.withColumn(
        _ON_BOUNDARY_COL, F.explode(F.array(row_key["group"].isin(*boundary_groups)))
    ).drop(_SORT_KEY_COL)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as the bigint column ``output_col``."""
    numbered_df = (
        OrderedGroups.of(df, keys, order_by).accumulate({"_rows": F.lit(1)}).rows
    )
    return numbered_df.drop("_rows_total").withColumnRenamed(
        "_rows_running", output_col
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)
