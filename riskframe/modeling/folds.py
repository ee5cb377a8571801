"""Stratified folds, class weights, and the prepared training set shared by all fits in a job."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.modeling.encoding import VALUES_COL, FeatureEncoding
from riskframe.names import CLIENT_ID, FOLD, OOS, SAMPLE, SEED, TARGET, TRAIN
from riskframe.operators.ordered import with_row_number
from riskframe.sources.workspace import materialize

N_FOLDS = 5
# Enough rows for the work per tree level to outweigh the overhead of launching a task and merging its histograms.
ROWS_PER_FIT_TASK = 144_000
# Small fits are still split across a few tasks, as long as each gets roughly this many rows.
_SMALL_FIT_MAX_TASKS = 4
_ROWS_PER_SMALL_FIT_TASK = 8192

_SHUFFLE_RANK_COL = "_draw"


def _with_shuffle_rank(
    labelled_df: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Add a row number ordered by class, shuffling the rows within each class by a seeded hash of their keys."""
    return with_row_number(
        labelled_df,
        [],
        [TARGET, F.xxhash64(F.lit(seed), *keys), *keys],
        _SHUFFLE_RANK_COL,
    )


def _fold_index(n_folds: int) -> Column:
    return ((F.col(_SHUFFLE_RANK_COL) - 1) % n_folds).cast("int")


def assign_folds(
    labelled_df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    keys: Sequence[str] = (CLIENT_ID,),
) -> DataFrame:
    """Add a shuffled ``fold``. Fold sizes differ by at most one, per class and overall, regardless of row order."""
    return (
        _with_shuffle_rank(labelled_df, keys, seed)
        .withColumn(FOLD, _fold_index(n_folds))
        .drop(_SHUFFLE_RANK_COL)
    )


def class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return each row's class weight: the majority class size divided by the size of the row's class."""
    weight = F.lit(1.0)
    for label, size in class_sizes.items():
        weight = F.when(
            F.col(TARGET) == label, max(class_sizes.values()) / size
        ).otherwise(weight)
    return weight


def with_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances defaults and non-defaults."""
    class_sizes = (
        labelled_df.where(F.col(TARGET).isin(0, 1)).groupBy(TARGET).count().collect()
    )
    return labelled_df.withColumn("weight", class_weight(dict(class_sizes)))


def filter_sample(mart: DataFrame, sample: str) -> DataFrame:
    """Return the rows that belong to the given sample."""
    return mart.where(F.col(SAMPLE) == sample)


def fit_partition_count(n_rows: int) -> int:
    """Return the partition count for a fit. Partitions are large because every tree level launches and merges tasks.

    The count depends only on the data because MLlib samples per partition, so identical rows yield identical models.
    """
    min_partitions = min(
        math.ceil(n_rows / _ROWS_PER_SMALL_FIT_TASK), _SMALL_FIT_MAX_TASKS
    )
    return max(min_partitions, math.ceil(n_rows / ROWS_PER_FIT_TASK))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows that have been encoded, assigned to folds and checkpointed.

    Attributes:
        rows: The keys, ``target``, ``fold`` and the encoded values.
        sizes: The row count for each (fold, label) pair.
        vector_encoding: The encoding whose MLlib vector is also stored in the rows, if any.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    encoding: FeatureEncoding
    n_folds: int
    sizes: Mapping[tuple[int, int], int]
    vector_encoding: FeatureEncoding | None = None

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str],
        n_folds: int = N_FOLDS,
        seed: int = SEED,
        keys: Sequence[str] = (CLIENT_ID,),
    ) -> "TrainingSet":
        """Build a training set. ``labelled_df`` is scanned several times, so it should be materialized."""
        n_rows, n_unlabelled = labelled_df.selectExpr(
            "count(*)", f"count(*) - count_if({TARGET} IN (0, 1))"
        ).first()
        if not n_rows or n_unlabelled:
            raise ValueError(
                f"training needs at least one row, and a {TARGET} of 0 or 1 in each"
            )
        encoding = FeatureEncoding.learn(labelled_df, features)
        ranked = _with_shuffle_rank(
            encoding.encode(labelled_df).select(*keys, TARGET, VALUES_COL), keys, seed
        )
        rows = materialize(
            ranked.repartition(
                fit_partition_count(n_rows), _SHUFFLE_RANK_COL
            ).sortWithinPartitions(*keys)
        )
        return cls(rows, tuple(keys), encoding, n_folds, {}).refolded(n_folds)

    def refolded(self, n_folds: int) -> "TrainingSet":
        """Return the same rows reassigned to ``n_folds`` stratified folds."""
        rows = self.rows.withColumn(FOLD, _fold_index(n_folds))
        sizes = {
            (fold, label): count
            for fold, label, count in rows.groupBy(FOLD, TARGET).count().collect()
        }
        return replace(self, rows=rows, n_folds=n_folds, sizes=sizes)

    def without(self, fold: int) -> "TrainingSet":
        """Return the training split for ``fold``: the rows of all other folds."""
        sizes = {
            fold_and_label: count
            for fold_and_label, count in self.sizes.items()
            if fold_and_label[0] != fold
        }
        return replace(self, rows=self.rows.where(F.col(FOLD) != fold), sizes=sizes)

    def held_out(self, fold: int) -> DataFrame:
        """Return the held-out validation rows for ``fold``."""
        return self.rows.where(F.col(FOLD) == fold)

    @property
    def class_sizes(self) -> dict[int, int]:
        """The row count for each label present."""
        sizes = Counter()
        for (_, label), count in self.sizes.items():
            sizes[label] += count
        return dict(sizes)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values())

    @property
    def fold_size(self) -> int:
        """The number of rows in the largest fold."""
        return math.ceil(self.size / self.n_folds)

    @property
    def partitions(self) -> int:
        """The number of partitions to use for one pass over these rows."""
        return fit_partition_count(self.size)


def prepare_train_and_oos(
    mart: DataFrame, features: Sequence[str], n_folds: int = N_FOLDS
) -> tuple[TrainingSet, DataFrame]:
    """Return a materialized mart's TRAIN rows as a training set, and its OOS rows with the same encoding."""
    training_set = TrainingSet.prepare(filter_sample(mart, TRAIN), features, n_folds)
    return training_set, materialize(
        training_set.encoding.encode(filter_sample(mart, OOS)).select(
            CLIENT_ID, TARGET, VALUES_COL
        )
    )
