"""Pearson correlation for every pair of columns, using pairwise-complete observations.

The input is read once and never shuffled: each task emits one set of moments per pair. Moments are always centred on
the means of the pair's own rows and merged following Chan, Golub and LeVeque (1979). Raw sums of squares would lose
precision when a small variance comes with a large offset, or with an outlier in a row that the pair does not use.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier, quote_literal
from riskframe.names import IDENTITY_COLUMNS, SAMPLE, TRAIN
from riskframe.operators.columns import numeric_columns
from riskframe.session import limit_codegen_method_size
from riskframe.sources.workspace import materialize

# A column whose range (max - min) is below this threshold is treated as constant.
MIN_RANGE = 1e-6

_SIDES = ("a", "b")
_OF_EACH_SIDE = ("mean", "squares", "lowest", "highest")


class _Moments(NamedTuple):
    """Square matrices whose entry ``[a, b]`` holds a statistic of column a over the rows where a and b are finite."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def empty(cls, n_cols: int) -> "_Moments":
        return cls(
            *(
                np.full((n_cols, n_cols), initial)
                for initial in (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
            )
        )

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        """Compute a batch's moments, blocking columns by missing-value mask to use one matrix product per block pair."""
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        columns_by_mask = defaultdict(list)
        moments = cls.empty(len(values))
        for column, mask in enumerate(is_finite):
            columns_by_mask[mask.tobytes()].append(column)
        blocks = [
            (np.array(columns), values[columns]) for columns in columns_by_mask.values()
        ]
        for (left, left_values), (right, right_values) in combinations_with_replacement(
            blocks, 2
        ):
            complete_rows = np.flatnonzero(is_finite[left[0]] & is_finite[right[0]])
            if len(complete_rows):
                indices = (left[:, None], right)
                transposed_indices = (right[:, None], left)
                left_centred = moments._describe(
                    indices, left_values.take(complete_rows, axis=1)
                )
                right_centred = moments._describe(
                    transposed_indices, right_values.take(complete_rows, axis=1)
                )
                products = left_centred @ right_centred.T
                moments.products[indices], moments.products[transposed_indices] = (
                    products,
                    products.T,
                )
        return moments

    def _describe(
        self, indices: tuple[np.ndarray, np.ndarray], values: np.ndarray
    ) -> np.ndarray:
        """Store the summary statistics of one side's ``values`` at ``indices`` and return the mean-centred values."""
        mean = values.mean(axis=1, keepdims=True)
        centred = values - mean
        self.n[indices], self.mean[indices] = values.shape[1], mean
        self.squares[indices] = np.einsum("cr,cr->c", centred, centred)[:, None]
        self.lowest[indices], self.highest[indices] = values.min(
            axis=1, keepdims=True
        ), values.max(axis=1, keepdims=True)
        return centred

    def merge(self, other: "_Moments") -> "_Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _Moments(
            n,
            self.products + other.products + self.n * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.n * weight * delta * delta,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def by_pair(self) -> pa.RecordBatch:
        """Return one row for each pair ``a < b`` with at least one complete observation."""
        a, b = np.nonzero(np.triu(self.n, 1))
        columns = {
            "a": a,
            "b": b,
            "n": self.n[a, b].astype(np.int64),
            "products": self.products[a, b],
        }
        for name in _OF_EACH_SIDE:
            columns |= {
                f"{name}_a": getattr(self, name)[a, b],
                f"{name}_b": getattr(self, name)[b, a],
            }
        return pa.record_batch(columns)


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], min_range: float = MIN_RANGE
) -> DataFrame:
    """Return ``n`` and ``correlation`` for each pair of numeric ``columns``, with ``feature_a < feature_b`` by name.

    ``n`` counts the rows where both values are finite, and may be 0. The correlation is null if either column's range
    on those rows is below ``min_range``, or if its sum of squares overflows a double.
    """
    names = sorted(set(columns))
    n_cols = len(names)
    if n_cols < 2:
        raise ValueError("correlations need at least two different columns")

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield reduce(
            _Moments.merge, map(_Moments.of, batches), _Moments.empty(n_cols)
        ).by_pair()

    stats_schema = ", ".join(
        f"{name}_{side} double" for name in _OF_EACH_SIDE for side in _SIDES
    )
    numeric_df = df.selectExpr(
        *(
            f"CAST({quote_identifier(name)} AS DOUBLE) AS x{i}"
            for i, name in enumerate(names)
        )
    )
    moments_df = numeric_df.mapInArrow(
        compute_partition_moments,
        f"a bigint, b bigint, n bigint, products double, {stats_schema}",
    )
    pairs_df = df.sparkSession.range(n_cols - 1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {n_cols - 1})) AS b"
    )
    names_array = f"array({', '.join(map(quote_literal, names))})"
    return pairs_df.join(
        _merge_moments(moments_df, min_range), list(_SIDES), "left"
    ).selectExpr(
        *(f"{names_array}[CAST({side} AS INT)] AS feature_{side}" for side in _SIDES),
        "coalesce(n, 0) AS n",
        "correlation",
    )


def train_correlations(mart: DataFrame) -> DataFrame:
    """Eagerly compute :func:`pairwise_correlations` for a mart's numeric features on its TRAIN rows."""
    features = [name for name in numeric_columns(mart) if name not in IDENTITY_COLUMNS]
    with limit_codegen_method_size(mart.sparkSession):
        return materialize(
            pairwise_correlations(mart.where(F.col(SAMPLE) == TRAIN), features)
        )


def _merge_moments(moments_df: DataFrame, min_range: float) -> DataFrame:
    """Merge partial moments (one row per pair and task) into ``n`` and ``correlation`` per pair."""
    n = F.col("n")
    pair_window = Window.partitionBy(*_SIDES)

    def mean_delta(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def pooled_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(F.col(moment) + n * F.col(f"step_{left}") * F.col(f"step_{right}"))

    norm_a, norm_b = (
        F.sqrt(pooled_moment(f"squares_{side}", side, side)) for side in _SIDES
    )
    smallest_range = F.least(
        *(F.max(f"highest_{side}") - F.min(f"lowest_{side}") for side in _SIDES)
    )
    denominator = norm_a * norm_b
    is_defined = (
        (smallest_range >= min_range) & (denominator > 0) & (denominator < float("inf"))
    )
    clipped = F.greatest(
        F.least(
            F.try_divide(pooled_moment("products", *_SIDES), denominator), F.lit(1)
        ),
        F.lit(-1),
    )
    return (
        moments_df.withColumns({f"step_{side}": mean_delta(side) for side in _SIDES})
        .groupBy(*_SIDES)
        .agg(F.sum(n).alias("n"), F.when(is_defined, clipped).alias("correlation"))
    )
