import itertools
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.modeling.encoding import (
    MISSING_CODE,
    MISSING_SENTINEL,
    OTHER_CODE,
    VALUES_COL,
    FeatureEncoding,
)
from riskframe.modeling.folds import (
    TrainingSet,
    assign_folds,
    fit_partition_count,
    filter_sample,
    prepare_train_and_oos,
)
from riskframe.modeling.model import fit_fold_models, fit_model
from riskframe.modeling.settings import FINAL_MODEL, BoostingSettings
from riskframe.sources.small_tables import create_local_table
from riskframe.sources.workspace import stage_table
from tests.helpers import assert_tables_equal, pairwise_auc, collect_sorted_rows
from tests.toy_mart import FEATURES, SMALL_MODEL_SETTINGS, create_toy_mart

FEATURE_SCHEMA = (
    "strong double, weak double, gappy double, kind string, noise double, constant int"
)


@pytest.fixture(scope="module")
def mart(spark):
    return stage_table(create_toy_mart(spark), "toy-mart")


@pytest.fixture(scope="module")
def prepared(mart):
    return prepare_train_and_oos(mart, FEATURES)


@pytest.fixture(scope="module")
def training(prepared):
    return prepared[0]


@pytest.fixture(scope="module")
def model(training):
    return fit_model(training, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def fold_models(training):
    return fit_fold_models(training, SMALL_MODEL_SETTINGS)


def compute_auc(scored_df):
    return pairwise_auc(*zip(*scored_df.select("target", "pd").collect(), strict=True))


def collect_scores_by_id(model, df):
    return dict(model.score(df).select("sk_id_curr", "pd").collect())


def compute_held_out_auc(model, training, fold):
    return compute_auc(model.score_encoded(training.held_out(fold), training.encoding))


def test_boosting_settings():
    assert (
        FINAL_MODEL.depth,
        FINAL_MODEL.rows_per_leaf(1550),
        FINAL_MODEL.rows_per_leaf(10**9),
    ) == (5, 16, 1857)
    assert FINAL_MODEL.condensed(50) == replace(
        FINAL_MODEL, n_estimators=50, learning_rate=0.25
    )
    assert FINAL_MODEL.condensed(500) == FINAL_MODEL
    with pytest.raises(ValueError, match="subsample"):
        BoostingSettings(subsample=0)


def test_folds_are_stratified_shuffled_and_independent_of_partitioning(
    spark, any_slices
):
    labelled_df = spark.range(1003).selectExpr(
        "id AS sk_id_curr", "CAST(id < 83 AS INT) AS target"
    )
    folds = collect_sorted_rows(assign_folds(labelled_df))
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(fold for _, label, fold in folds if label in labels)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    step_counts = Counter(
        (next_row[2] - row[2]) % 5 for row, next_row in itertools.pairwise(folds)
    )
    assert max(step_counts.values()) < 260
    assert collect_sorted_rows(assign_folds(labelled_df.repartition(7))) == folds
    assert collect_sorted_rows(assign_folds(labelled_df, seed=1)) != folds


def test_encoding_distinguishes_missing_unseen_and_extreme_values(spark, training):
    assert training.encoding.categories == {"kind": ("a", "b", "c", "it's", "rare")}
    assert training.encoding.marked == ("gappy",)
    rows = [
        (math.nan, -math.inf, None, kind, -1e308, 1)
        for kind in (None, "rare", "never seen", "it's")
    ]
    values = [
        row[VALUES_COL]
        for row in training.encoding.encode(
            create_local_table(spark, FEATURE_SCHEMA, rows)
        ).collect()
    ]
    assert [row[3] for row in values] == [MISSING_CODE, 6, OTHER_CODE, 5]
    assert (
        values[0][0] == values[0][2] == MISSING_SENTINEL < values[0][1] == values[0][4]
    )


def test_encoding_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="group the values of name"):
        FeatureEncoding.learn(
            spark.range(5000).selectExpr("string(id) AS name"), ["name"]
        )


def test_model_separates_rare_categories_with_opposite_risk(spark):
    kind_expr = "CASE WHEN id < 190 THEN 'bad' WHEN id < 380 THEN 'good' ELSE 'usual' END AS kind"
    target_expr = "int(id < 190 OR id >= 380 AND id % 10 = 0) AS target"
    df = spark.range(10_000).selectExpr("id AS sk_id_curr", kind_expr, target_expr)
    settings = replace(
        SMALL_MODEL_SETTINGS, max_child_share=FINAL_MODEL.max_child_share
    )
    scored_df = fit_model(TrainingSet.prepare(df, ["kind"]), settings).score(df)
    scores = dict(scored_df.select("kind", "pd").distinct().collect())
    assert scores["good"] < 0.05 < scores["usual"] < 0.9 < scores["bad"]


def test_dropping_unused_high_cardinality_feature_preserves_scores(mart):
    mart_with_branch = mart.withColumn(
        "branch",
        F.expr("IF(sk_id_curr % 1500 < 90, string(sk_id_curr % 1500), 'main')"),
    )
    training, _ = prepare_train_and_oos(mart_with_branch, [*FEATURES, "branch"])
    settings = replace(SMALL_MODEL_SETTINGS, max_child_share=0.1, max_bins=32)
    full_model = fit_model(training, settings)
    assert (
        training.encoding.code_counts["branch"] > 50
        and "branch" not in full_model.used_features
    )
    assert collect_scores_by_id(
        fit_model(training, settings, FEATURES), mart_with_branch
    ) == collect_scores_by_id(full_model, mart_with_branch)


def test_features_with_same_null_pattern_share_missing_indicator_without_changing_scores(
    mart,
):
    extra_features = {
        "twin": F.expr("gappy + noise"),
        "apart": F.expr("IF(sk_id_curr % 7 = 0, NULL, gappy)"),
    }
    extended_mart = mart.withColumns(extra_features)
    training = TrainingSet.prepare(
        filter_sample(extended_mart, "TRAIN"), [*FEATURES, *extra_features]
    )
    shared_model = fit_model(training, SMALL_MODEL_SETTINGS)
    assert shared_model.encoding.marked == ("gappy", "apart")
    separate_model = fit_model(
        replace(training, encoding=replace(training.encoding, gap_patterns={})),
        SMALL_MODEL_SETTINGS,
    )
    assert separate_model.encoding.marked == ("gappy", "twin", "apart")
    mismatched_nulls_df = extended_mart.withColumn("twin", F.col("noise"))
    assert collect_scores_by_id(
        shared_model, mismatched_nulls_df
    ) == collect_scores_by_id(separate_model, mismatched_nulls_df)
    assert training.encoding.only(
        ["twin", "apart"]
    ).without_repeated_markers().marked == ("twin", "apart")
    colsample_model = fit_model(
        training, replace(SMALL_MODEL_SETTINGS, n_estimators=1, colsample_bytree=0.5)
    )
    assert colsample_model.encoding.marked == separate_model.encoding.marked


@pytest.mark.parametrize(
    "features", [["sk_id_curr"], ["strong", "target"], ["sample"], ["weak", "weak"], []]
)
def test_training_rejects_invalid_feature_lists(mart, features):
    with pytest.raises(ValueError, match="features must be"):
        TrainingSet.prepare(filter_sample(mart, "TRAIN"), features)


def test_training_requires_labels(mart):
    with pytest.raises(ValueError, match="target of 0 or 1"):
        TrainingSet.prepare(mart, FEATURES)


def test_class_weights_increase_mean_score(mart, training, model):
    weighted_model = fit_model(
        training, replace(SMALL_MODEL_SETTINGS, is_unbalance=True)
    )
    assert (
        np.mean(list(collect_scores_by_id(weighted_model, mart).values()))
        > np.mean(list(collect_scores_by_id(model, mart).values())) + 0.05
    )


def test_fit_is_independent_of_row_order_and_non_train_labels(mart, model):
    relabelled_mart = mart.withColumn(
        "target", F.expr("IF(sample = 'TRAIN', target, 1)")
    ).repartition(5)
    assert collect_scores_by_id(
        fit_model(
            prepare_train_and_oos(relabelled_mart, FEATURES)[0], SMALL_MODEL_SETTINGS
        ),
        mart,
    ) == collect_scores_by_id(model, mart)


def test_encoding_ignores_floating_point_noise(mart, training):
    noisy_columns = {
        "strong": F.expr("strong * (1 + 1e-15)"),
        "constant": F.expr("1e-12 * (sk_id_curr % 3 - 1)"),
    }
    noisy_mart = mart.withColumns(noisy_columns)
    exact_mart = mart.withColumn("constant", F.lit(0))
    assert_tables_equal(
        *(
            training.encoding.encode(df).select("sk_id_curr", F.hash(VALUES_COL))
            for df in (noisy_mart, exact_mart)
        )
    )


def test_scaling_feature_to_tiny_values_preserves_scores(mart, model):
    scaled_mart = mart.withColumn("strong", F.col("strong") * 2.0**-50)
    assert collect_scores_by_id(
        fit_model(
            prepare_train_and_oos(scaled_mart, FEATURES)[0], SMALL_MODEL_SETTINGS
        ),
        scaled_mart,
    ) == collect_scores_by_id(model, mart)


def test_scoring_resolves_features_by_name_and_preserves_all_rows(spark, mart, model):
    assert collect_scores_by_id(
        model, mart.select(mart.columns[::-1])
    ) == collect_scores_by_id(model, mart)
    edge_case_df = create_local_table(
        spark,
        FEATURE_SCHEMA,
        [(None,) * 6, (math.inf, math.nan, 0.0, "never seen", 1e308, 0)],
    )
    assert [0 < row.pd < 1 for row in model.score(edge_case_df).collect()] == [
        True,
        True,
    ]
    with pytest.raises(ValueError, match="lacks these features of the model: weak"):
        model.score(mart.drop("weak"))
    with pytest.raises(ValueError, match="between text and number: kind"):
        model.score(mart.withColumn("kind", F.lit(1)))


def test_fit_partition_count_scales_linearly_with_row_count():
    assert fit_partition_count(1) == 1 and fit_partition_count(
        10**9
    ) == pytest.approx(1000 * fit_partition_count(10**6), rel=0.01)


def test_large_fit_uses_few_partitions_to_limit_task_overhead_per_tree_level(spark):
    df = spark.range(100_000).selectExpr(
        "id AS sk_id_curr", "id % 7 AS x", "int(id % 10 = 0) AS target"
    )
    training = TrainingSet.prepare(df, ["x"])
    assert (training.size, training.rows.rdd.getNumPartitions()) == (100_000, 4)
    assert fit_partition_count(10**7) < 100
