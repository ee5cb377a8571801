import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.sources.small_tables import create_local_table
from riskframe.validation.comparison import compare_scores
from tests.helpers import collect_sorted_rows

SCHEMA = "sk_id_curr bigint, target int, champion double, challenger double"


@pytest.fixture(scope="module")
def compared(spark):
    """Return synthetic scores for a random champion (a third of them tied) and a challenger equal to the true risk."""
    rng = np.random.default_rng(2)
    risk, random_scores, label_draws = rng.random((3, 600)).round(2)
    columns = (
        range(600),
        (label_draws < risk).astype(int),
        np.where(np.arange(600) % 3, random_scores, 0.5),
        risk,
    )
    return create_local_table(spark, SCHEMA, zip(*columns, strict=True))


def test_better_challenger_wins_on_every_metric(compared):
    results = compare_scores(compared).collect()
    assert len(results) == 3
    for row in results:
        assert (
            row.n == 600
            and row.challenger_better
            and row.difference == row.challenger - row.champion
        )
        assert row.ci_lower < row.difference < row.ci_upper


def test_identical_models_have_zero_bootstrap_difference(compared):
    results = compare_scores(
        compared.withColumn("challenger", F.col("champion")), replicates=20
    )
    assert (
        collect_sorted_rows(
            results, "difference", "ci_lower", "ci_upper", "challenger_better"
        )
        == [(0, 0, 0, False)] * 3
    )
