"""Data cleaning and feature queries over a directory of the lender's source tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features import (
    applications,
    backfill,
    bureau,
    delinquency,
    mart,
    payments,
    previous,
)
from riskframe.features.roll_rates import compute_roll_rates
from riskframe.features.short_list import SHORT_LIST
from riskframe.functions.statistics import statistic_names
from riskframe.names import CLIENT_ID, DATASET
from riskframe.operators.columns import downcast_numeric_columns, stack_columns
from riskframe.sources.tables import Tables, write_table
from riskframe.sources.workspace import new_scratch_path


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applications with rare categories merged, sentinel values nulled, and labelled rows tagged TRAIN or OOS."""
    return applications.clean_application_values(
        applications.load_all_applications(Tables(spark, data_dir))
    )


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the numeric columns of the labelled applications to 32 bits. The client ID stays 64-bit."""
    return downcast_numeric_columns(
        Tables(spark, data_dir)["application_train"], keep=[CLIENT_ID]
    )


def _build_affordability_features(tables: Tables) -> DataFrame:
    debt_df = applications.aggregate_active_debt(tables["bureau"])
    return applications.build_affordability_features(
        applications.load_all_applications(tables, marked=False), debt_df
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven affordability features for each application."""
    return _build_affordability_features(Tables(spark, data_dir)).select(
        DATASET, CLIENT_ID, *applications.AFFORDABILITY_FEATURES
    )


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's active bureau debt and their debt-to-income ratio including the new credit."""
    return _build_affordability_features(Tables(spark, data_dir)).select(
        DATASET, CLIENT_ID, applications.ACTIVE_DEBT, "dti"
    )


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out sentinel day values in previous applications and compare the offered and requested amounts."""
    return previous.clean_previous(Tables(spark, data_dir)["previous_application"])


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50 aggregates over each client's approved and refused previous applications."""
    return previous.build_previous_features(
        Tables(spark, data_dir)["previous_application"]
    )


def within_client_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each application's annuity and credit by the max and mean of the client's approved previous applications."""
    tables = Tables(spark, data_dir)
    history_df = previous.build_previous_features(tables["previous_application"])
    joined_df = applications.load_all_applications(tables, marked=False).join(
        history_df, CLIENT_ID, "left"
    )
    return previous.with_history_ratios(joined_df).select(
        DATASET, CLIENT_ID, *previous.HISTORY_RATIO_FEATURES
    )


def clean_bureau_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative bureau debt to zero, and add each credit's age and per-client row number (newest first)."""
    return bureau.rank_credits_by_recency(
        bureau.clean_credits(Tables(spark, data_dir)["bureau"])
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 104 bureau features per client, unpivoted to one row per segment: all, active, and latest 2, 4 and 6 credits."""
    wide_df = bureau.build_bureau_features(Tables(spark, data_dir)["bureau"])
    measures = statistic_names(bureau.CREDIT_STATISTICS)
    return stack_columns(
        wide_df,
        [CLIENT_ID],
        "segment",
        bureau.SEGMENT_PATTERNS,
        measures,
        bureau.PORTFOLIO_FEATURES,
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's actual share of credits per status, for every status present in the bureau data."""
    return bureau.compute_status_shares(Tables(spark, data_dir)["bureau"])


def encode_monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ordinal and one-hot status encodings to the monthly reports. Rows with an unrecognised status are quarantined."""
    balance_df = Tables(spark, data_dir)["bureau_balance"]
    delinquency.quarantine_unknown_statuses(
        balance_df, new_scratch_path(spark, "quarantine")
    )
    return delinquency.encode_reports(balance_df)


def credit_delinquency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bureau credit's monthly statuses into 24 measures."""
    return delinquency.build_credit_profiles(Tables(spark, data_dir)["bureau_balance"])


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 72 delinquency features per client, unpivoted to one row each for the min, max and mean across credits."""
    tables = Tables(spark, data_dir)
    balance_df = tables["bureau_balance"]
    delinquency.quarantine_unknown_statuses(
        balance_df, new_scratch_path(spark, "quarantine")
    )
    wide_df = delinquency.build_delinquency_features(tables["bureau"], balance_df)
    return stack_columns(
        wide_df,
        [CLIENT_ID],
        "statistic",
        delinquency.STATISTIC_PATTERNS,
        delinquency.CREDIT_MEASURES,
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency status transition rates for bureau credits over one, three and six months."""
    return compute_roll_rates(Tables(spark, data_dir)["bureau_balance"])


def instalment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment count, total paid and amount due for each instalment."""
    return payments.aggregate_instalments(
        Tables(spark, data_dir)["installments_payments"]
    )


def payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add days past due, shortfall, a partial-payment flag and a recency rank to each payment."""
    return payments.add_payment_flags(Tables(spark, data_dir)["installments_payments"])


def loan_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24 repayment statistics for each previous loan."""
    return payments.build_loan_profiles(payment_flags(spark, data_dir))


def installments_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 144 payment features per client, unpivoted to one row per scope: three loan rollups, three recency windows."""
    wide_df = payments.build_payment_features(
        Tables(spark, data_dir)["installments_payments"]
    )
    return stack_columns(
        wide_df, [CLIENT_ID], "scope", payments.SCOPE_PATTERNS, payments.LOAN_MEASURES
    )


def short_list_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the model's 64 input features for each application. The last 20 are packed into one array column."""
    tables = Tables(spark, data_dir)
    return mart.pack_short_list(
        mart.build_mart(applications.load_all_applications(tables), tables, SHORT_LIST)
    )


def point_in_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill nine client history features as of each previous credit decision and write them to a table."""
    tables = Tables(spark, data_dir)
    features_df = backfill.build_point_in_time_features(
        *(tables[name] for name in backfill.SOURCES)
    )
    return write_table(
        features_df, new_scratch_path(spark, "backfill"), "backfilled_features"
    )
