"""Hyperparameters for gradient-boosted tree models."""

import math
from dataclasses import dataclass, replace

from riskframe.names import SEED

# Above this step size MLlib's gradient steps on the logistic loss overshoot.
_MAX_STABLE_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults match the production model.

    Attributes:
        n_estimators: Number of trees.
        learning_rate: Weight of each tree after the first.
        num_leaves: Target leaves per tree. Trees grow level-wise to the minimum depth that allows this many.
        min_child_samples: Minimum rows per leaf, capped at ``max_child_share`` of the training rows.
        min_split_gain: Minimum gain per row required to split a node. Used in place of L1 and L2 regularization.
        colsample_bytree: Fraction of features considered at each split.
        subsample: Fraction of rows sampled for each tree.
        is_unbalance: Whether to weight rows so that both classes have equal total weight.
        max_bins: Maximum bins per numeric feature. MLlib needs at least as many bins as any feature has category codes.
    """

    n_estimators: int = 250
    learning_rate: float = 0.05
    num_leaves: int = 27
    min_child_samples: int = 1857
    max_child_share: float = 0.01
    min_split_gain: float = 0.0
    colsample_bytree: float = 0.5
    subsample: float = 1.0
    is_unbalance: bool = False
    max_bins: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        for name, minimum in (
            ("n_estimators", 1),
            ("num_leaves", 2),
            ("min_child_samples", 1),
            ("max_bins", 2),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        for name in (
            "learning_rate",
            "max_child_share",
            "colsample_bytree",
            "subsample",
        ):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")

    @property
    def depth(self) -> int:
        """The minimum depth at which a tree can have ``num_leaves`` leaves."""
        return math.ceil(math.log2(self.num_leaves))

    def rows_per_leaf(self, training_size: int) -> int:
        """Return the minimum rows per leaf for a training set of ``training_size`` rows."""
        return max(
            1,
            min(
                self.min_child_samples, math.ceil(self.max_child_share * training_size)
            ),
        )

    def condensed(self, max_trees: int) -> "BoostingSettings":
        """Return cheaper settings with at most ``max_trees`` trees, raising the learning rate to compensate."""
        if max_trees >= self.n_estimators:
            return self
        scaled_rate = min(
            self.learning_rate * self.n_estimators / max_trees,
            _MAX_STABLE_LEARNING_RATE,
        )
        return replace(
            self,
            n_estimators=max_trees,
            learning_rate=max(scaled_rate, self.learning_rate),
        )


# The production model, the tuned model before its tree count was reduced, and the model used to rank features.
FINAL_MODEL = BoostingSettings()
TUNED_MODEL = BoostingSettings(n_estimators=540)
SELECTION_MODEL = BoostingSettings(
    n_estimators=487, num_leaves=20, min_child_samples=1653, colsample_bytree=1.0
)
