"""Current applications: cleaning, the TRAIN/OOS split, and affordability ratios."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arithmetic import (
    clip_negative,
    difference,
    safe_divide,
    smoothed_ratio,
)
from riskframe.functions.identifiers import quote_identifier
from riskframe.names import CLIENT_ID, DATASET, IDENTITY_COLUMNS, SAMPLE
from riskframe.operators.columns import recode

# Sentinel day offset that the source systems use for a missing date.
DAYS_SENTINEL = 365243

# Merge rare categories into common ones, and map missing-value placeholders to null.
APPLICATION_REPLACEMENTS = {
    "code_gender": {"XNA": "M"},
    "organization_type": {"XNA": None},
    "name_income_type": {"Maternity leave": "Working"},
    "name_family_status": {"Unknown": "Married"},
    "days_employed": {DAYS_SENTINEL: None},
    "days_last_phone_change": {0: None},
}

ACTIVE_DEBT = "active_debt"
AFFORDABILITY_FEATURES = (
    "amt_annuity_to_amt_income_total",
    "amt_credit_to_amt_income_total",
    "cred_term",
    "amt_credit_diff_amt_goods_price",
    "days_employed_to_days_birth",
    "amt_income_total_to_cnt_fam_members",
    "dti",
)


def clean_application_values(applications: DataFrame) -> DataFrame:
    """Apply :data:`APPLICATION_REPLACEMENTS` by exact match. The operation is idempotent."""
    return recode(applications, APPLICATION_REPLACEMENTS)


def move_id_columns_first(applications: DataFrame) -> DataFrame:
    """Reorder the columns so that any identity columns come first."""
    columns = applications.columns
    id_columns = [name for name in IDENTITY_COLUMNS if name in columns]
    return applications.selectExpr(
        *id_columns,
        *(quote_identifier(name) for name in columns if name not in id_columns)
    )


def add_sample_split(applications: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each application's sample split. Applications missing from ``splits`` get null (neither TRAIN nor OOS)."""
    return move_id_columns_first(
        applications.join(splits.select(CLIENT_ID, SAMPLE), CLIENT_ID, "left")
    )


def union_datasets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test applications, tagged by ``dataset``, so client history is joined only once."""
    combined_df = train.withColumn(DATASET, F.lit("train")).unionByName(
        test.withColumn(DATASET, F.lit("test")), allowMissingColumns=True
    )
    return move_id_columns_first(combined_df)


def load_labelled_applications(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw labelled applications with their sample split."""
    return add_sample_split(tables["application_train"], tables["train_markup"])


def load_all_applications(
    tables: Mapping[str, DataFrame], marked: bool = True
) -> DataFrame:
    """Return the raw train and test applications. The sample split is read and added only if ``marked`` is true."""
    train = (
        load_labelled_applications(tables) if marked else tables["application_train"]
    )
    return union_datasets(train, tables["application_test"])


def aggregate_active_debt(bureau: DataFrame) -> DataFrame:
    """Sum each client's outstanding debt on active credits at other lenders.

    ``bureau`` must be the raw table: overpaid credits offset other debt, and only the total is clipped at zero.
    """
    active_credits = bureau.where(F.col("credit_active") == "Active")
    return active_credits.groupBy(CLIENT_ID).agg(
        clip_negative(F.sum("amt_credit_sum_debt")).alias(ACTIVE_DEBT)
    )


def credit_term() -> Column:
    """Return the approximate number of regular payments needed to repay the credit."""
    return smoothed_ratio("amt_credit", "amt_annuity")


def with_affordability_features(applications: DataFrame) -> DataFrame:
    """Add :data:`AFFORDABILITY_FEATURES` to cleaned applications already joined with :func:`aggregate_active_debt`."""
    debt = F.coalesce(ACTIVE_DEBT, F.lit(0.0))
    return applications.withColumns(
        {
            ACTIVE_DEBT: debt,
            "amt_annuity_to_amt_income_total": smoothed_ratio(
                "amt_annuity", "amt_income_total"
            ),
            "amt_credit_to_amt_income_total": smoothed_ratio(
                "amt_credit", "amt_income_total"
            ),
            "cred_term": credit_term(),
            "amt_credit_diff_amt_goods_price": difference(
                "amt_credit", "amt_goods_price"
            ),
            "days_employed_to_days_birth": smoothed_ratio(
                "days_employed", "days_birth"
            ),
            "amt_income_total_to_cnt_fam_members": safe_divide(
                "amt_income_total", "cnt_fam_members"
            ),
            "dti": safe_divide(debt + F.col("amt_credit"), "amt_income_total"),
        }
    )


def build_affordability_features(
    applications: DataFrame, debts: DataFrame
) -> DataFrame:
    """Clean raw applications (batch or streaming) and add their active debt and affordability features."""
    return with_affordability_features(
        clean_application_values(applications).join(debts, CLIENT_ID, "left")
    )
