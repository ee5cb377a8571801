"""Declared schemas of the lender's tables, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

from riskframe.functions.identifiers import quote_identifier

Schema = Mapping[str, str]

FORM_COLUMNS = {
    "code_gender": "string",
    "organization_type": "string",
    "name_income_type": "string",
    "name_family_status": "string",
    "name_education_type": "string",
    "occupation_type": "string",
    "name_product_type": "string",
    "name_sales_channel": "string",
    "days_birth": "int",
    "days_employed": "int",
    "days_last_phone_change": "int",
    "days_id_publish": "int",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "own_car_age": "double",
    "region_population_relative": "double",
    "home_area_score": "double",
    "cnt_fam_members": "int",
    "cnt_dependants": "int",
    "def_30_cnt_social_circle": "int",
    "region_rating_client_w_city": "int",
    "hour_applied": "int",
    "flag_document_3": "int",
    "flag_has_phone": "int",
    "flag_consent": "int",
}
CATEGORICAL_FORM_COLUMNS = tuple(
    name for name, dtype in FORM_COLUMNS.items() if dtype == "string"
)
NUMERIC_FORM_COLUMNS = tuple(
    name for name, dtype in FORM_COLUMNS.items() if dtype != "string"
)

SCHEMAS: Mapping[str, Schema] = {
    "application_train": {"sk_id_curr": "bigint", "target": "int", **FORM_COLUMNS},
    "application_test": {"sk_id_curr": "bigint", **FORM_COLUMNS},
    "train_markup": {"sk_id_curr": "bigint", "sample": "string"},
    "previous_application": {
        "sk_id_prev": "bigint",
        "sk_id_curr": "bigint",
        "name_contract_status": "string",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_goods_price": "double",
        "amt_annuity": "double",
        "cnt_payment": "int",
        "days_decision": "int",
        "days_first_drawing": "int",
        "days_first_due": "int",
        "days_last_due_1st_version": "int",
        "days_last_due": "int",
        "days_termination": "int",
    },
    "installments_payments": {
        "sk_id_curr": "bigint",
        "sk_id_prev": "bigint",
        "num_instalment_number": "int",
        "days_instalment": "int",
        "days_entry_payment": "int",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "bureau": {
        "sk_id_bureau": "bigint",
        "sk_id_curr": "bigint",
        "credit_active": "string",
        "days_credit": "int",
        "credit_day_overdue": "int",
        "cnt_credit_prolong": "int",
        "amt_credit_max_overdue": "double",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
    },
    "bureau_balance": {
        "sk_id_bureau": "bigint",
        "months_balance": "int",
        "status": "string",
    },
    "application_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "legacy_scores": {"sk_id_curr": "bigint", "pd": "double"},
    "legacy_fold_scores": {
        "sk_id_curr": "bigint",
        "fold": "int",
        "split": "string",
        "pd": "double",
    },
}

MART_SOURCES = (
    "application_train",
    "application_test",
    "train_markup",
    "previous_application",
    "bureau",
    "bureau_balance",
    "installments_payments",
)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )
