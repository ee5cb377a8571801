from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from riskframe.features.sql import FLAT_MART
from riskframe.names import IDENTITY_COLUMNS
from riskframe.quality.correlations import pairwise_correlations
from riskframe.quality.queries import feature_correlations
from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS
from riskframe.sources.small_tables import create_local_table
from tests.helpers import connect, collect_sorted_rows, session_settings


def _assert_pairwise_correlations(result_df, input_pdf: pd.DataFrame):
    assert (
        result_df.schema.simpleString()
        == "struct<feature_a:string,feature_b:string,n:bigint,correlation:double>"
    )
    columns = {
        name: input_pdf[name].to_numpy(float, na_value=np.nan)
        for name in sorted(input_pdf)
    }
    for row, (a, b) in zip(
        sorted(result_df.collect()), combinations(columns, 2), strict=True
    ):
        pair_values = np.array([columns[a], columns[b]])
        pair_values = pair_values[:, np.isfinite(pair_values).all(axis=0)]
        assert row[:3] == (a, b, pair_values.shape[1])
        if pair_values.size and np.ptp(pair_values, axis=1).min() >= 1e-6:
            assert (
                abs(row.correlation - np.corrcoef(pair_values)[0, 1]) < 1e-6
                and abs(row.correlation) <= 1
            ), row
        else:
            assert row.correlation is None, row


def test_handles_offsets_outliers_and_missing_values_across_batches_and_partitions(
    spark,
):
    x, noise, selector = np.random.default_rng(5).normal(size=(3, 600))
    input_pdf = pd.DataFrame(
        {
            "x": x,
            "n": 1e9 + x + noise,
            "a.b`c": np.where(selector > 0, -3 * x, np.nan),
            "it's apart": np.where(selector <= 0, noise, np.nan),
            "huge elsewhere": np.where(selector > 0, x + noise, 1e60),
            "flat in part": np.where(selector > 0, 7 + 1e-8 * x, x),
            "Once": np.where(x == x.max(), 1.0, np.inf),
            "never": np.nan,
        }
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        _assert_pairwise_correlations(
            pairwise_correlations(
                spark.createDataFrame(input_pdf).repartition(3), list(input_pdf)
            ),
            input_pdf,
        )


@pytest.mark.parametrize(
    ("rows", "n"),
    [([], 0), ([(1, None), (None, 2.0)], 0), ([(1, -1e200), (2, 1e200)], 2)],
)
def test_returns_every_pair_even_when_correlation_is_null(spark, rows, n):
    assert collect_sorted_rows(
        pairwise_correlations(create_local_table(spark, "b int, a double", rows), "ba")
    ) == [("a", "b", n, None)]


def test_mart_feature_correlations_on_edge_case_tables(spark, awkward_dir):
    mart = (
        connect(awkward_dir)
        .sql(f"""SELECT * FROM ({FLAT_MART}) WHERE "sample" = 'TRAIN'""")
        .df()
    )
    numeric_features = mart.drop(columns=[*IDENTITY_COLUMNS, *CATEGORICAL_FORM_COLUMNS])
    assert numeric_features.shape[1] == 403
    _assert_pairwise_correlations(
        feature_correlations(spark, awkward_dir), numeric_features
    )
