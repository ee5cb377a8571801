"""Training and scoring of the probability-of-default model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.modeling.encoding import (
    MISSING_SENTINEL,
    VALUES_COL,
    VECTOR_COL,
    FeatureEncoding,
)
from riskframe.modeling.folds import TrainingSet, class_weight
from riskframe.modeling.settings import FINAL_MODEL, BoostingSettings
from riskframe.names import SCORE, TARGET
from riskframe.operators.concurrency import map_concurrently
from riskframe.sources.workspace import materialize, scratch_folder

_PROBABILITIES_COL = "_probabilities"
_WEIGHT_COL = "_weight"

# MLlib's margin is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


@dataclass(frozen=True)
class DefaultModel:
    """A gradient-boosted tree model and its feature encoding. Scoring runs in the JVM and needs no shuffle."""

    encoding: FeatureEncoding
    settings: BoostingSettings
    ensemble: GBTClassificationModel
    training_samples: int

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature names, in order."""
        return self.encoding.features

    def score(self, applications: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the probability of default to every row of a batch or streaming mart."""
        encoded_df = self.encoding.encode(applications, compact=True)
        return self.score_encoded(encoded_df, self.encoding, output_col).drop(
            VALUES_COL
        )

    def score_encoded(
        self, df: DataFrame, input_encoding: FeatureEncoding, output_col: str = SCORE
    ) -> DataFrame:
        """Like :meth:`score`, for rows already encoded with ``input_encoding``, which may include extra features."""
        scored = self.ensemble.transform(
            df.drop(VECTOR_COL).select("*", self.encoding.vector(input_encoding))
        )
        return scored.withColumn(
            output_col, vector_to_array(_PROBABILITIES_COL)[1]
        ).drop(VECTOR_COL, _PROBABILITIES_COL)

    @cached_property
    def gain_shares(self) -> dict[str, float]:
        """Each feature's share of the total split gain, including splits on its missing indicator; 0 if unused."""
        shares = np.bincount(
            self.encoding.sources, self.ensemble.featureImportances.toArray()
        )
        return dict(zip(self.features, shares.tolist(), strict=True))

    @property
    def used_features(self) -> list[str]:
        """The features used in at least one split."""
        return [name for name, share in self.gain_shares.items() if share > 0]

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, read from the saved MLlib model. ``node`` is the depth-first index in its ``tree``.

        Leaves have ``log_odds``. Splits have ``left`` and ``right`` children, ``feature_index`` and total ``gain``;
        ``left_of`` holds the threshold, or the category codes that go left if ``is_categorical``. A split on a missing
        indicator is reported as a split on the source feature that separates missing from non-missing values.
        """
        with scratch_folder(spark) as model_path:
            self.ensemble.write().session(spark).save(model_path)
            nodes_df = spark.createDataFrame(
                spark.read.parquet(f"{model_path}/data").toArrow()
            )
        vector_index = "nodeData.split.featureIndex"
        source_indices = ", ".join(map(str, self.encoding.sources))
        is_indicator = f"{vector_index} >= {len(self.features)}"
        weights = ", ".join(
            f"{_LOG_ODDS_PER_MARGIN * weight!r}D"
            for weight in self.ensemble.treeWeights
        )
        return nodes_df.selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.rawCount AS n_rows",
            f"IF(nodeData.leftChild < 0, array({weights})[treeID] * nodeData.prediction, NULL) AS log_odds",
            "nullif(nodeData.leftChild, -1) AS left",
            "nullif(nodeData.rightChild, -1) AS right",
            f"get(array({source_indices}), {vector_index}) AS feature_index",
            "IF(nodeData.leftChild < 0, NULL, nodeData.gain * nodeData.impurityStats[0]) AS gain",
            f"IF({is_indicator}, array({MISSING_SENTINEL}), nodeData.split.leftCategoriesOrThreshold) AS left_of",
            "nodeData.split.numCategories > 0 AS is_categorical",
        )

    def first_trees(self, spark: SparkSession, n_trees: int) -> "DefaultModel":
        """Return the model truncated to its first ``n_trees`` trees. PySpark does not wrap the required constructor."""
        java_model = self.ensemble._java_obj
        trees = java_model.trees()[:n_trees]
        weights = java_model.treeWeights()[:n_trees]
        truncated_model = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
                f"{java_model.uid()}_{n_trees}",
                trees,
                weights,
                java_model.numFeatures(),
                java_model.numClasses(),
            )
        )
        ensemble = _with_probability_output_only(
            GBTClassificationModel(truncated_model)
        )
        return replace(
            self,
            ensemble=ensemble,
            settings=replace(self.settings, n_estimators=n_trees),
        )


def _with_probability_output_only(
    ensemble: GBTClassificationModel,
) -> GBTClassificationModel:
    ensemble.setFeaturesCol(VECTOR_COL).setPredictionCol("").setRawPredictionCol(
        ""
    ).setProbabilityCol(_PROBABILITIES_COL)
    # copy() transfers the params to the JVM model, which is the one that gets saved.
    return ensemble.copy()


def _select_encoding(
    training: TrainingSet,
    settings: BoostingSettings,
    features: Sequence[str] | None = None,
) -> FeatureEncoding:
    encoding = (
        training.encoding if features is None else training.encoding.only(features)
    )
    # Without column sampling, a split always picks the first of identical missing indicators; duplicates only cost time.
    return (
        encoding.without_repeated_markers()
        if settings.colsample_bytree == 1
        else encoding
    )


def materialize_vectors(
    training: TrainingSet, settings: BoostingSettings
) -> TrainingSet:
    """Materialize the feature vectors for reuse across fits on all features, preserving row order.

    MLlib reads its input three times per fit, and assembling the vectors takes about half of each pass.
    """
    encoding = _select_encoding(training, settings)
    vectors_df = training.rows.drop(VECTOR_COL).select(
        "*", encoding.vector(training.encoding)
    )
    return replace(training, rows=materialize(vectors_df), vector_encoding=encoding)


def materialize_vectors_only(
    training: TrainingSet, settings: BoostingSettings, features: Sequence[str]
) -> TrainingSet:
    """Like :func:`materialize_vectors`, for ``features`` only. Drops the encoded values, so the rows cannot be scored.

    Materializing also avoids shipping the expression that selects the features to every task at every tree level.
    """
    encoding = _select_encoding(training, settings, features)
    vectors_df = (
        training.rows.drop(VECTOR_COL)
        .select("*", encoding.vector(training.encoding))
        .drop(VALUES_COL)
    )
    return replace(training, rows=materialize(vectors_df), vector_encoding=encoding)


def fit_model(
    training: TrainingSet,
    settings: BoostingSettings = FINAL_MODEL,
    features: Sequence[str] | None = None,
) -> DefaultModel:
    """Fit a model on all rows of ``training``, using ``features`` or, by default, all features.

    Numeric binning does not depend on the feature subset, so dropping an unused feature does not change the model.
    """
    encoding = _select_encoding(training, settings, features)
    vector = (
        F.col(VECTOR_COL)
        if encoding == training.vector_encoding
        else encoding.vector(training.encoding)
    )
    weight = class_weight(training.class_sizes) if settings.is_unbalance else F.lit(1.0)
    estimator = GBTClassifier(
        featuresCol=VECTOR_COL,
        labelCol=TARGET,
        weightCol=_WEIGHT_COL,
        maxIter=settings.n_estimators,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.rows_per_leaf(training.size),
        minInfoGain=settings.min_split_gain,
        featureSubsetStrategy=(
            "all" if settings.colsample_bytree == 1 else str(settings.colsample_bytree)
        ),
        subsamplingRate=settings.subsample,
        maxBins=max([settings.max_bins, *training.encoding.code_counts.values()]),
        seed=settings.seed,
    )
    train_df = training.rows.select(TARGET, weight.alias(_WEIGHT_COL), vector)
    return DefaultModel(
        encoding,
        settings,
        _with_probability_output_only(estimator.fit(train_df)),
        training.size,
    )


def fit_fold_models(
    training: TrainingSet, settings: BoostingSettings = FINAL_MODEL
) -> list[DefaultModel]:
    """Fit one model per cross-validation fold, each with that fold held out."""
    materialized = materialize_vectors(training, settings)
    train_sets = [materialized.without(fold) for fold in range(training.n_folds)]
    return map_concurrently(
        training.rows.sparkSession,
        lambda train_set: fit_model(train_set, settings),
        train_sets,
    )
