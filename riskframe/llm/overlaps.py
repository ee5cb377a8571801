"""Pairwise set intersection sizes, computed as the product of two blocks of a sparse incidence matrix."""

from dataclasses import dataclass, replace

import numpy as np

from riskframe.llm.ragged import Ragged, chunk_by_weight, concat_ranges, run_offsets

# Use dense multiplication for columns that contribute to more than 1 in this many output cells.
_DENSE_INVERSE_FREQUENCY = 256
_PANEL_CELLS = 1 << 22
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _Columns:
    """A block in compressed sparse column layout. The sets containing a member are ``rows[start:start + height]``."""

    members: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    rows: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, sets: Ragged) -> "_Columns":
        order = np.argsort(sets.values)
        members = sets.values[order]
        offsets = run_offsets(members)
        return cls(
            members[offsets[:-1]],
            offsets[:-1],
            offsets[1:] - offsets[:-1],
            sets.rows[order],
            len(sets),
        )

    def __getitem__(self, columns: np.ndarray) -> "_Columns":
        return replace(
            self,
            members=self.members[columns],
            starts=self.starts[columns],
            heights=self.heights[columns],
        )

    def dense(self) -> np.ndarray:
        panel = np.zeros((self.n_rows, len(self.starts)), np.float32)
        panel[
            self.rows[concat_ranges(self.starts, self.heights)],
            np.repeat(np.arange(len(self.starts)), self.heights),
        ] = 1
        return panel


def overlap_counts(left_sets: Ragged, right_sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, accumulated column by column.

    Rare members increment their output cells directly. Frequent members use dense matrix multiplication in panels.
    """
    left = right = _Columns.of(left_sets)
    if right_sets is not left_sets:
        right = _Columns.of(right_sets)
        _, left_idx, right_idx = np.intersect1d(
            left.members, right.members, assume_unique=True, return_indices=True
        )
        left, right = left[left_idx], right[right_idx]
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    pairs_per_column = left.heights * right.heights
    is_dense = pairs_per_column * _DENSE_INVERSE_FREQUENCY > counts.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense)
    panel_width = max(1, _PANEL_CELLS // max(counts.shape))
    for start in range(0, len(dense_columns), panel_width):
        columns = dense_columns[start : start + panel_width]
        counts += (left[columns].dense() @ right[columns].dense().T).astype(np.int64)
    if len(sparse_columns):
        for batch in chunk_by_weight(
            pairs_per_column[sparse_columns], _PAIR_BATCH_SIZE
        ):
            np.add.at(
                counts.reshape(-1),
                _flat_cell_indices(
                    left[sparse_columns[batch]], right[sparse_columns[batch]]
                ),
                1,
            )
    return counts


def _flat_cell_indices(left: _Columns, right: _Columns) -> np.ndarray:
    """Return the flat index of each output cell that these columns increment."""
    match_counts = np.repeat(right.heights, left.heights)
    left_rows = np.repeat(
        left.rows[concat_ranges(left.starts, left.heights)], match_counts
    )
    return (
        left_rows * right.n_rows
        + right.rows[concat_ranges(np.repeat(right.starts, left.heights), match_counts)]
    )
