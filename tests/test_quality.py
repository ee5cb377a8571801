import numpy as np
import pytest

from riskframe.features.sql import MART_WITHOUT_MONTHLY_REPORTS
from riskframe.quality import keys, profiles, queries
from riskframe.sources.schemas import MART_SOURCES
from riskframe.sources.small_tables import create_local_table
from tests.helpers import collect_sorted_rows, make_source_df


def test_approx_key_counts_are_close_to_exact_counts(spark, data_dir, database):
    result = queries.approx_key_counts(spark, data_dir).collect()
    assert len(result) == 8
    for row in result:
        key_columns = ", ".join(keys.GRAINS[row.table_name][row.grain])
        count_query = (
            f"SELECT count(*), count(DISTINCT ({key_columns})) FROM {row.table_name}"
        )
        [(row_count, distinct_count)] = database.sql(count_query).fetchall()
        assert (row.n_rows, row.n_keys) == (
            row_count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_key_counts_ignore_duplicates_and_row_order(spark):
    key_exprs = [
        "id % 100000 AS sk_id_curr",
        "id % 20000 AS sk_id_prev",
        "id AS sk_id_bureau",
    ]
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        *key_exprs, "0 AS months_balance", "id % 7 AS num_instalment_number"
    )
    original_counts, counts_with_duplicates = (
        collect_sorted_rows(
            keys.estimate_key_counts(dict.fromkeys(keys.GRAINS, input_df)),
            "table_name",
            "grain",
            "n_keys",
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert original_counts == counts_with_duplicates


def test_empty_tables_pass_all_key_checks(spark):
    tables = {name: make_source_df(spark, name) for name in MART_SOURCES}
    assert [counts for _, *counts in keys.audit_keys(tables).collect()] == [[0, 0]] * 12
    assert (
        collect_sorted_rows(keys.estimate_key_counts(tables), "n_rows", "n_keys")
        == [(0, 0)] * 8
    )


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir, database):
    marts = dict(
        list(database.sql(MART_WITHOUT_MONTHLY_REPORTS).df().groupby("dataset"))
    )
    result = queries.approx_mart_quantiles(spark, data_dir).collect()
    assert len(result) == 2 * 59 * 7
    for row in result:
        values = marts[row.dataset][row.feature].dropna().to_numpy(float)
        equals_estimate = np.isclose(values, row.estimate, rtol=1e-9, atol=1e-9)
        assert row.n == len(values)
        assert (
            np.sum((values < row.estimate) & ~equals_estimate)
            <= (row.pct / 100 + 0.002) * row.n + 1
        )
        assert (
            np.sum((values < row.estimate) | equals_estimate)
            >= (row.pct / 100 - 0.002) * row.n - 1
        )


def test_percentiles_stay_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(0, 1_000_003, 1, 64).selectExpr(
        "id * 7919 % 1000003 AS x", "CAST(NULL AS INT) AS absent"
    )
    for feature, pct, count, estimate in profiles.sketch_percentiles(
        df, [], ["x", "absent"]
    ).collect():
        expected = (
            (1_000_003, pytest.approx(pct * 10_000, abs=1000))
            if feature == "x"
            else (0, None)
        )
        assert (count, estimate) == expected


def test_numeric_drift_matches_hand_computed_values(spark):
    rows = [("train", x, None) for x in (1, 2, 3, 4, None)] + [
        ("test", x, 5) for x in (3, 4)
    ]
    drift_df = profiles.numeric_drift(
        create_local_table(spark, "dataset string, x int, y int", rows), ["x", "y"]
    )
    assert collect_sorted_rows(drift_df) == [
        pytest.approx(("x", 4, 2.5, 3.97, 4.0, 2, 3.5, 3.99, 4.0, 0.5)),
        ("y", 0, None, None, None, 2, 5.0, 5.0, 5.0, None),
    ]
