"""Test hand-computed cases that a naive Spark expression would get wrong, and check the physical plans."""

import re

import pytest

from riskframe.features import queries
from riskframe.features.applications import (
    aggregate_active_debt,
    load_all_applications,
    build_affordability_features,
    clean_application_values,
)
from riskframe.features.bureau import build_bureau_features, compute_status_shares
from riskframe.features.delinquency import (
    build_credit_profiles,
    build_delinquency_features,
    quarantine_unknown_statuses,
)
from riskframe.features.mart import DERIVED_FEATURES, build_mart, feature_columns
from riskframe.features.payments import add_payment_flags, build_payment_features
from riskframe.features.previous import build_previous_features
from riskframe.features.short_list import SHORT_LIST
from riskframe.operators import skew
from riskframe.sources.schemas import MART_SOURCES
from riskframe.sources.tables import Tables
from tests.helpers import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    make_source_df,
)


def create_bureau_df(spark, *credits):
    return make_source_df(
        spark,
        "bureau",
        [{"sk_id_bureau": i, "sk_id_curr": 1, **row} for i, row in enumerate(credits)],
    )


def create_payments_df(spark, *rows):
    """Create a payments DataFrame from (client, loan, instalment, due day, paid day, amount due, amount paid) tuples."""
    return make_source_df(spark, "installments_payments", rows)


def test_cleaning_replaces_only_exact_matches_per_column(spark):
    applications = [
        {
            "sk_id_curr": 1,
            "code_gender": "XNA",
            "organization_type": "XNA",
            "days_employed": 365243,
        },
        {
            "sk_id_curr": 2,
            "code_gender": "xna",
            "organization_type": "XNA ",
            "days_employed": 0,
            "days_birth": 365243,
        },
    ]
    cleaned = clean_application_values(
        make_source_df(spark, "application_test", applications)
    )
    assert collect_sorted_rows(
        cleaned, "code_gender", "organization_type", "days_employed", "days_birth"
    ) == [
        ("M", None, None, None),
        ("xna", "XNA ", 0, 365243),
    ]
    assert_tables_equal(clean_application_values(cleaned), cleaned)


def test_debt_to_income_clips_the_total_but_repayment_clips_each_credit(spark):
    bureau = create_bureau_df(
        spark,
        {
            "credit_active": "Active",
            "amt_credit_sum": 400.0,
            "amt_credit_sum_debt": -100.0,
        },
        {
            "credit_active": "Active",
            "amt_credit_sum": 600.0,
            "amt_credit_sum_debt": 300.0,
        },
        {
            "credit_active": "active",
            "amt_credit_sum": 900.0,
            "amt_credit_sum_debt": 900.0,
        },
    )
    application = make_source_df(
        spark,
        "application_test",
        [{"sk_id_curr": 1, "amt_credit": 800.0, "amt_income_total": 500.0}],
    )
    assert (
        build_affordability_features(application, aggregate_active_debt(bureau))
        .first()
        .dti
        == 2.0
    )
    assert build_bureau_features(bureau).first().bki_repayment == pytest.approx(0.7)


def test_status_percentages_compound_unless_exact_shares_is_enabled(spark):
    statuses = ("Active", "Closed", "Closed", "Closed", None)
    bureau = create_bureau_df(
        spark, *({"credit_active": status} for status in statuses)
    )
    columns = ("bki_cred_active_pct", "bki_cred_closed_pct")
    assert collect_sorted_rows(build_bureau_features(bureau), *columns) == [
        (0.25, 3 / 4.25)
    ]
    assert collect_sorted_rows(
        build_bureau_features(bureau, exact_shares=True), *columns
    ) == [(0.25, 0.75)]
    assert collect_sorted_rows(compute_status_shares(bureau)) == [
        (1, "Active", 1, 0.25),
        (1, "Closed", 3, 0.75),
    ]
    assert compute_status_shares(create_bureau_df(spark)).count() == 0


def test_previous_features_require_exact_contract_status_match(spark):
    decisions = [
        (1, "Approved", 365243),
        (1, "Approved", -20),
        (1, "approved", -5),
        (2, "Canceled", -5),
    ]
    rows = [
        {
            "sk_id_prev": i,
            "sk_id_curr": client_id,
            "name_contract_status": status,
            "days_termination": day,
        }
        for i, (client_id, status, day) in enumerate(decisions)
    ]
    features = build_previous_features(
        make_source_df(spark, "previous_application", rows)
    )
    assert collect_sorted_rows(
        features, "sk_id_curr", "prev_app_days_termination_max_approved"
    ) == [(1, -20.0)]


def test_delinquency_features_from_monthly_statuses(spark, tmp_path):
    balance_rows = [
        (0, -months_ago, status) for months_ago, status in enumerate("CX1230")
    ] + [(0, 0, "c"), (1, 0, None)]
    balance = make_source_df(spark, "bureau_balance", balance_rows)
    (profile,) = build_credit_profiles(balance).collect()
    assert (profile.worst_deliqency_status, profile.avg_deliquency_status) == (3, 5 / 6)
    assert (profile.worst_deliqency_status_3m, profile.avg_deliquency_status_3m) == (
        1,
        0,
    )
    assert (profile.months_from_deliquency, profile.months_from_dpd90plus) == (-4, -4)
    assert sum(
        profile[f"status_{status}_mean"] for status in "01345cx"
    ) == pytest.approx(5 / 6)
    assert collect_sorted_rows(
        build_delinquency_features(create_bureau_df(spark, {}, {}), balance),
        "bki_bb_status_c_sum_mean",
    ) == [(1.0,)]
    assert quarantine_unknown_statuses(balance, str(tmp_path)) == 2


def test_payment_flags_for_split_and_unpaid_instalments(spark):
    payments = create_payments_df(
        spark,
        (1, 1, 1, -50, -52, 100.0, 60.0),
        (1, 1, 1, -50, -45, 100.0, 30.0),
        (1, 1, 2, -20, None, 100.0, None),
    )
    flags = (
        "payment_delta_days",
        "partial_payment",
        "payment_diff",
        "dpd",
        "ovr_payment",
    )
    assert collect_sorted_rows(add_payment_flags(payments), *flags) == [
        (None, 0, 100.0, 0, 0),
        (-5, 1, 10.0, 5, 1),
        (2, 1, 10.0, 0, 0),
    ]


def test_latest_payments_include_recency_rank_ties(spark):
    payments = create_payments_df(
        spark,
        *(
            (1, 1, i, day, None, 10.0**i, None)
            for i, day in enumerate([-10, -20, -20, -30, None])
        ),
    )
    ranked = collect_sorted_rows(
        add_payment_flags(payments), "amt_instalment", "recency_rank"
    )
    assert [rank for _, rank in ranked] == [1, 2, 2, 4, None]
    mean_columns = ("inst_last2_amt_instalment_mean", "inst_last6_amt_instalment_mean")
    assert collect_sorted_rows(build_payment_features(payments), *mean_columns) == [
        (111 / 3, 1111 / 4)
    ]


def test_shared_loan_is_fully_attributed_to_both_clients(spark):
    payments = create_payments_df(
        spark,
        (1, 7, 1, -90, -80, 5.0, 5.0),
        (2, 7, 2, -60, -60, 5.0, 5.0),
        (2, 8, 1, -30, -28, 5.0, 5.0),
    )
    features = build_payment_features(payments)
    assert collect_sorted_rows(
        features, "sk_id_curr", "inst_glob_dpd_max_mean", "inst_last6_dpd_max"
    ) == [(1, 10, 10), (2, 6, 2)]


def test_client_without_history_is_retained_with_null_features(spark):
    tables = {name: make_source_df(spark, name) for name in MART_SOURCES}
    tables["application_test"] = make_source_df(
        spark, "application_test", [{"sk_id_curr": 1}]
    )
    mart = build_mart(load_all_applications(tables), tables)
    assert len(set(DERIVED_FEATURES)) == 381 and len(feature_columns(mart)) == 411
    assert len(set(SHORT_LIST) & set(mart.columns)) == 64
    assert collect_sorted_rows(mart) == [("test", 1, *[None] * 413)]


def test_queries_prune_unused_columns_and_push_down_filters(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        short_list_plan = get_physical_plan(queries.short_list_mart(spark, tiny_dir))
        dti_plan = get_physical_plan(queries.debt_to_income(spark, tiny_dir))
    assert not [
        name
        for name in ("months_balance", "cnt_credit_prolong", "total_payment")
        if name in short_list_plan
    ]
    assert "EqualTo(credit_active,Active)" in dti_plan and "code_gender" not in dti_plan


def test_payment_features_share_a_single_scan(spark, tiny_dir):
    features = build_payment_features(Tables(spark, tiny_dir)["installments_payments"])
    features.collect()
    assert len(re.findall(r"FileScan.*amt_payment", get_physical_plan(features))) == 1


def test_skewed_client_requires_one_sample_and_no_extra_scans(
    spark, awkward_dir, small_slices, monkeypatch
):
    sample_calls = []
    original_slice_sample = skew._slice_sample
    monkeypatch.setattr(
        skew,
        "_slice_sample",
        lambda df: sample_calls.append(df) or original_slice_sample(df),
    )
    features = build_payment_features(
        Tables(spark, awkward_dir)["installments_payments"]
    )
    features.collect()
    assert len(sample_calls) == 1 and "Union" in get_physical_plan(features)
    assert len(re.findall("FileScan", get_physical_plan(features))) == 2
