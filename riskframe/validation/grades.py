"""Risk grade assignment and approval cut-off analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.names import CLIENT_ID, SCORE, SPLIT, TARGET
from riskframe.operators.quantiles import order_statistics
from riskframe.sources.tables import write_table
from riskframe.sources.workspace import scratch_tables

GRADE = "grade"
N_GRADES = 10

_AMOUNT_COL = "amt_credit"
# Round mean scores so that ties do not depend on floating-point summation order.
_SCORE_DECIMALS = 12


def held_out_applications(
    fold_scores: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each application's mean cross-validation score per held-out ``split``, with its credit amount and label.

    Ids missing from the split's application table are dropped. Test applications have a null label.
    """
    held_out_scores = fold_scores.where(F.col(SPLIT).isin("valid", "oos", "test"))
    mean_scores = held_out_scores.groupBy(SPLIT, CLIENT_ID).agg(
        F.round(F.avg(SCORE), _SCORE_DECIMALS).alias(SCORE)
    )
    train_df = tables["application_train"].select(
        CLIENT_ID, F.lit(False).alias("is_new"), _AMOUNT_COL, TARGET
    )
    test_df = tables["application_test"].select(
        CLIENT_ID, F.lit(True).alias("is_new"), _AMOUNT_COL
    )
    joined_df = mean_scores.join(
        train_df.unionByName(test_df, allowMissingColumns=True), CLIENT_ID
    )
    return joined_df.where(F.col("is_new") == (F.col(SPLIT) == "test")).drop("is_new")


def compute_grade_edges(scored_df: DataFrame, n_grades: int = N_GRADES) -> DataFrame:
    """Compute the ``upper_edge`` of every ``grade`` except the last.

    The edge of grade k is the ``ceil(k * m / n_grades)``-th smallest of the m scores.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    edges = order_statistics(
        scored_df,
        SCORE,
        n_grades - 1,
        lambda k, m: f"({k} * {m} + {n_grades - 1}) DIV {n_grades}",
    )
    return edges.toDF(GRADE, "upper_edge")


def with_grades(scored_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``grade`` column to a batch or streaming DataFrame, using ``edges`` from :func:`compute_grade_edges`.

    Upper edges are inclusive, so tied scores share a grade. The grade is null if the score is null or ``edges`` is
    empty.
    """
    upper_edges = F.lit([edge.upper_edge for edge in edges.collect()]).cast(
        "array<double>"
    )
    grade = 1 + F.size(
        F.filter(upper_edges, lambda upper_edge: upper_edge < F.col(SCORE))
    )
    return scored_df.withColumn(
        GRADE, F.when(F.col(SCORE).isNotNull() & (F.size(upper_edges) > 0), grade)
    )


def cut_off_table(graded_df: DataFrame) -> DataFrame:
    """Report count, risk and credit volume per ``split`` and ``grade``, with cumulative approval and default rates."""
    amount = F.coalesce(_AMOUNT_COL, F.lit(0.0))
    split_window = Window.partitionBy(SPLIT)
    cumulative_window = split_window.orderBy(GRADE)
    return (
        graded_df.where(F.col(GRADE).isNotNull())
        .groupBy(SPLIT, GRADE)
        .agg(
            F.count("*").alias("n"),
            F.avg(SCORE).alias("mean_pd"),
            F.avg(TARGET).alias("default_rate"),
            F.sum(amount).alias("credit"),
            F.sum(F.col(SCORE) * amount).alias("expected_default_credit"),
            F.sum(TARGET).alias("n_defaults"),
        )
        .withColumn(
            "approval_rate",
            F.sum("n").over(cumulative_window) / F.sum("n").over(split_window),
        )
        .withColumn(
            "approved_default_rate",
            F.sum("n_defaults").over(cumulative_window)
            / F.sum("n").over(cumulative_window),
        )
        .drop("n_defaults")
    )


def grade_run(
    fold_scores: DataFrame,
    tables: Mapping[str, DataFrame],
    folder: str,
    n_grades: int = N_GRADES,
) -> DataFrame:
    """Grade a cross-validation run using edges from its out-of-fold scores and return the :func:`cut_off_table`.

    Writes ``grade_edges`` (reusable for grading future scores), ``graded_applications`` and ``grade_report``.
    """
    with scratch_tables(fold_scores.sparkSession) as stage:
        scored_df = stage(held_out_applications(fold_scores, tables))
        edges = write_table(
            compute_grade_edges(scored_df.where(F.col(SPLIT) == "valid"), n_grades),
            folder,
            "grade_edges",
        )
        graded_df = write_table(
            with_grades(scored_df, edges), folder, "graded_applications"
        )
    return write_table(cut_off_table(graded_df), folder, "grade_report")
