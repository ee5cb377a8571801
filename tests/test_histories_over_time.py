"""Test roll rates and the point-in-time backfill on synthetic credit histories."""

import random

import duckdb
import pytest

from riskframe.features.backfill import SOURCES, build_point_in_time_features
from riskframe.features.roll_rates import compute_roll_rates
from riskframe.features.sql import POINT_IN_TIME_BACKFILL
from tests.helpers import (
    assert_tables_equal,
    get_physical_plan,
    collect_rows_and_max_tasks,
    collect_sorted_rows,
    make_source_df,
)


def test_transition_uses_highest_status_in_exact_start_and_end_months(spark):
    balance_rows = [
        (1, -6, "X"),
        (1, -6, "C"),
        (1, -5, "0"),
        (1, -5, "0"),
        (1, -3, "2"),
        (1, -3, "1"),
        (1, 0, "c"),
    ]
    balance_rows += [(2, -1, "C"), (2, 0, "C"), (2, 0, None), (3, -(2**31), "5")]
    rates = compute_roll_rates(make_source_df(spark, "bureau_balance", balance_rows))
    assert collect_sorted_rows(rates) == [
        (1, "C", "0", 1, 0.5),
        (1, "C", "C", 1, 0.5),
        (3, "C", "2", 1, 1.0),
    ]
    assert "Join" not in get_physical_plan(rates)


def test_roll_rates_handle_empty_input_and_reject_invalid_horizons(spark):
    empty_df = make_source_df(spark, "bureau_balance")
    assert not collect_sorted_rows(compute_roll_rates(empty_df))
    for horizons in ([], [0], [2, 2]):
        with pytest.raises(ValueError, match="horizons"):
            compute_roll_rates(empty_df, horizons)


@pytest.fixture(scope="module")
def crowded_days(spark):
    """Return source tables with few distinct clients and days, so decision, due and paid days tie in every combination."""
    rng = random.Random(3)

    def generate_rows(count, **values_by_column):
        client_ids = [0] * 20 + list(range(40))
        random_rows = (
            {
                name: rng.choice([None, *values])
                for name, values in values_by_column.items()
            }
            for _ in range(count)
        )
        return [
            {"sk_id_prev": i, "sk_id_curr": rng.choice(client_ids), **row}
            for i, row in enumerate(random_rows)
        ]

    days = range(-14, 0)
    amounts = [0.0, 2.5, 70.0]
    statuses = ["Approved", "Refused", "approved"]
    tables = [
        generate_rows(
            500, days_decision=days, name_contract_status=statuses, amt_annuity=amounts
        ),
        generate_rows(200, days_credit=days, amt_credit_sum=amounts),
        generate_rows(900, days_entry_payment=days, days_instalment=range(-40, 0)),
    ]
    tables[2] += tables[2][:200] + tables[2][:60] * 2 + tables[2][:15] * 4
    return [
        make_source_df(spark, name, table)
        for name, table in zip(SOURCES, tables, strict=True)
    ]


def test_backfill_matches_reference_point_in_time_join(crowded_days, any_slices):
    connection = duckdb.connect()
    for name, table in zip(SOURCES, crowded_days, strict=True):
        connection.register(name, table.toArrow())
    assert_tables_equal(
        build_point_in_time_features(*crowded_days),
        connection.sql(POINT_IN_TIME_BACKFILL).to_arrow_table(),
    )


def test_backfill_does_not_leak_future_data(crowded_days):
    previous, bureau, payments = crowded_days
    cutoff_filter = "days_decision <= -7"
    sources_as_of_cutoff = (
        previous.where(cutoff_filter),
        bureau.where("days_credit < -7"),
        payments.where("days_entry_payment < -7"),
    )
    assert_tables_equal(
        build_point_in_time_features(*crowded_days).where(cutoff_filter),
        build_point_in_time_features(*sources_as_of_cutoff),
    )


def test_decision_without_history_has_zero_counts_and_null_statistics(spark):
    previous = make_source_df(
        spark, SOURCES[0], [{"sk_id_prev": 1, "sk_id_curr": 2, "days_decision": -3}]
    )
    features = build_point_in_time_features(
        previous, *(make_source_df(spark, name) for name in SOURCES[1:]), latest=1
    )
    assert collect_sorted_rows(features) == [
        (1, 2, -3, 0, 0, None, 0, None, 0, None, None, None)
    ]
    assert features.columns[-1] == "last1_dpd_mean"


def test_backfill_task_count_scales_with_history_size(spark, small_slices):
    previous = make_source_df(
        spark, SOURCES[0], [{"sk_id_prev": 1, "sk_id_curr": 2, "days_decision": -3}]
    )
    day_exprs = "-9 AS days_instalment", "-7 AS days_entry_payment"
    payments = spark.range(24_000).selectExpr("id DIV 4 AS sk_id_curr", *day_exprs)
    features = build_point_in_time_features(
        previous, make_source_df(spark, "bureau"), payments
    )
    rows, max_tasks = collect_rows_and_max_tasks(
        features, "n_payments", "last6_dpd_mean"
    )
    assert rows == [(4, 2.0)] and max_tasks >= 50


def test_roll_rate_task_count_scales_with_input_and_skewed_credit_counts_once(
    spark, small_slices
):
    credit_id_expr = "least(id DIV 2, 6000) AS sk_id_bureau"
    status_expr = "IF(id = 23999, '2', '0') AS status"
    balance = spark.range(24_000).selectExpr(
        credit_id_expr, "id % 2 AS months_balance", status_expr
    )
    rows, max_tasks = collect_rows_and_max_tasks(
        compute_roll_rates(balance), "horizon", "to_status", "n"
    )
    assert rows == [(1, "0", 6000), (1, "2", 1)] and max_tasks >= 50
