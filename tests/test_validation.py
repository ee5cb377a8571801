import math

import numpy as np
import pandas as pd
import pytest

from riskframe.sources.small_tables import create_local_table
from riskframe.validation import queries, ranking, sql
from tests.helpers import pairwise_auc, collect_sorted_rows

Z_SCORES = {95: 1.960, 99: 2.576}


def create_scores_df(spark, rows):
    return create_local_table(spark, "sample string, target int, pd double", rows)


@pytest.fixture(scope="module")
def scored(database) -> pd.DataFrame:
    age_bins_query = f"SELECT sk_id_curr, age_bin FROM ({sql.AGE_TERCILES})"
    return database.sql(
        f"FROM ({sql.SCORED_TABLE_EXPORT}) JOIN ({age_bins_query}) USING (sk_id_curr) WHERE pd NOT NULL"
    ).df()


def filter_by_sample(scored_pdf, sample_name):
    return (
        scored_pdf
        if sample_name == "ALL"
        else scored_pdf[scored_pdf["sample"] == sample_name]
    )


def test_binned_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=1500)
    signal = (rng.random(1500) + 0.5 * labels) / 1.5
    distributions = {
        "spread": signal,
        "near zero": signal * 1e-12,
        "in a narrow band": 0.07 + signal * 1e-9,
        "tied": signal.round(0),
    }
    rows = [
        (name, int(label), score)
        for name, scores in distributions.items()
        for label, score in zip(labels, scores)
    ]
    result_df = ranking.binned_roc_auc(
        create_scores_df(spark, [*rows, ("one class", 0, 0.5)]), ["sample"]
    )
    expected = {
        name: pytest.approx(pairwise_auc(labels, scores), abs=0.001)
        for name, scores in distributions.items()
    }
    assert dict(result_df.select("sample", "roc_auc").collect()) == {
        **expected,
        "one class": None,
    }


def test_auc_confidence_interval_matches_delong_standard_error(spark, any_slices):
    rng = np.random.default_rng(6)
    labels = (rng.random(9000) < 0.1).astype(int)
    scores = rng.normal(labels, 1)
    scores[::5] = scores[::5].round(0)
    rows = [("big", int(label), score) for label, score in zip(labels, scores)]
    rows += [("pair", 0, 0.1), ("pair", 1, 0.2), ("one class", 1, 0.3)]
    big_row, pair_row = collect_sorted_rows(
        ranking.roc_auc_intervals(create_scores_df(spark, rows), ["sample"])
    )

    pos_scores = scores[labels == 1, None]
    neg_scores = scores[None, labels == 0]
    concordance = (pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)
    std_error = math.sqrt(
        concordance.mean(axis=1).var(ddof=1) / pos_scores.size
        + concordance.mean(axis=0).var(ddof=1) / neg_scores.size
    )
    assert big_row[:3] == ("big", 9000, pytest.approx(concordance.mean()))
    assert big_row[3:] == pytest.approx(
        [concordance.mean() - 1.96 * std_error, concordance.mean() + 1.96 * std_error],
        abs=0.35 * std_error,
    )
    assert pair_row == ("pair", 2, 1.0, 1.0, 1.0)
