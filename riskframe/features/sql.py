"""Reference feature queries in DuckDB SQL, over views named after the source tables.

They share column lists with the Spark jobs but no logic, so the tests use them as an independent reference implementation.
"""

from riskframe.features.bureau import CREDIT_STATISTICS
from riskframe.features.payments import PAYMENT_STATISTICS
from riskframe.features.previous import SCHEDULE_STATISTICS, TERMS_STATISTICS
from riskframe.features.short_list import SHORT_LIST
from riskframe.functions.statistics import AggregationSpec
from riskframe.sources.schemas import FORM_COLUMNS

_AGGREGATE_TEMPLATES = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "sum": "sum(coalesce({}, 0))",
}
_ROLLUP_STATISTICS = ("min", "max", "mean")


def _aggregate_exprs(spec: AggregationSpec) -> dict[str, str]:
    return {
        f"{column}_{stat}": _AGGREGATE_TEMPLATES[stat].format(column)
        for column, stats in spec.items()
        for stat in stats
    }


def _segment_exprs(
    measures: dict[str, str], pattern: str, condition: str = "true"
) -> dict[str, str]:
    return {
        pattern.format(name): f"({expr} FILTER (WHERE {condition}))::DOUBLE"
        for name, expr in measures.items()
    }


def _rollup_exprs(measures: dict[str, str], prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_{name}_{stat}": _AGGREGATE_TEMPLATES[stat].format(name) + "::DOUBLE"
        for name in measures
        for stat in _ROLLUP_STATISTICS
    }


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _unpivot_sql(
    source: str,
    label_col: str,
    patterns: dict[str, str],
    measures: dict[str, str],
    shared_cols: str = "",
) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT sk_id_curr, '{key}' AS {label_col}, {shared_cols} {_select_list({m: pattern.format(m) for m in measures})} FROM wide"
        for key, pattern in patterns.items()
    )
    return f"WITH wide AS MATERIALIZED ({source}) {union_sql}"


def _array_sql(names: list[str]) -> str:
    return f"[{', '.join(f'{name}::DOUBLE' for name in names)}]"


CLEANING_CLAUSE = """REPLACE (
    CASE code_gender WHEN 'XNA' THEN 'M' ELSE code_gender END AS code_gender,
    nullif(organization_type, 'XNA') AS organization_type,
    CASE name_income_type WHEN 'Maternity leave' THEN 'Working' ELSE name_income_type END AS name_income_type,
    CASE name_family_status WHEN 'Unknown' THEN 'Married' ELSE name_family_status END AS name_family_status,
    nullif(days_employed, 365243) AS days_employed,
    nullif(days_last_phone_change, 0) AS days_last_phone_change)"""

CLEAN_APPLICATION_UNION = f"""
SELECT * {CLEANING_CLAUSE} FROM (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM application_test)"""

CLEAN_APPLICATIONS = f"""
SELECT dataset, sk_id_curr, target, CASE dataset WHEN 'train' THEN "sample" END AS "sample", {", ".join(FORM_COLUMNS)}
FROM ({CLEAN_APPLICATION_UNION}) LEFT JOIN train_markup USING (sk_id_curr)"""

_FLOAT_CASTS = {
    name: f"coalesce(TRY_CAST({name} AS FLOAT), sign({name}) * 'inf'::FLOAT)"
    for name, dtype in FORM_COLUMNS.items()
    if dtype == "double"
}
NARROW_TYPES = f"SELECT * REPLACE ({_select_list(_FLOAT_CASTS)}) FROM application_train"

_APPLICATIONS_WITH_DEBT = f"""
SELECT forms.*, greatest(coalesce(debt, 0), 0) AS active_debt
FROM ({CLEAN_APPLICATION_UNION}) forms LEFT JOIN (
    SELECT sk_id_curr, sum(amt_credit_sum_debt) AS debt FROM bureau WHERE credit_active = 'Active' GROUP BY 1
) USING (sk_id_curr)"""
_AFFORDABILITY_EXPRS = {
    "amt_annuity_to_amt_income_total": "amt_annuity / nullif(amt_income_total + 1, 0)",
    "amt_credit_to_amt_income_total": "amt_credit / nullif(amt_income_total + 1, 0)",
    "cred_term": "amt_credit / nullif(amt_annuity + 1, 0)",
    "amt_credit_diff_amt_goods_price": "amt_credit - amt_goods_price",
    "days_employed_to_days_birth": "days_employed / nullif(days_birth + 1, 0)",
    "amt_income_total_to_cnt_fam_members": "amt_income_total / nullif(cnt_fam_members, 0)",
    "dti": "(active_debt + amt_credit) / nullif(amt_income_total, 0)",
}
APPLICATION_FEATURES = f"SELECT dataset, sk_id_curr, {_select_list(_AFFORDABILITY_EXPRS)} FROM ({_APPLICATIONS_WITH_DEBT})"
DEBT_TO_INCOME = f"SELECT dataset, sk_id_curr, active_debt, {_AFFORDABILITY_EXPRS['dti']} AS dti FROM ({_APPLICATIONS_WITH_DEBT})"

CLEAN_PREVIOUS_APPLICATIONS = """
SELECT *,
    amt_credit / nullif(amt_application, 0) AS amt_credit_to_amt_application,
    amt_credit - amt_goods_price AS amt_credit_diff_amt_goods_price,
    days_first_due - days_last_due_1st_version AS days_first_due_diff_days_last_due_v1
FROM (
    SELECT * REPLACE (
        nullif(days_first_drawing, 365243) AS days_first_drawing,
        nullif(days_first_due, 365243) AS days_first_due,
        nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
        nullif(days_last_due, 365243) AS days_last_due,
        nullif(days_termination, 365243) AS days_termination)
    FROM previous_application)"""

_TERMS_AGGS = _aggregate_exprs(TERMS_STATISTICS)
_SCHEDULE_AGGS = _aggregate_exprs(SCHEDULE_STATISTICS)
_PREVIOUS_AGGS = {
    **_segment_exprs(
        _TERMS_AGGS | _SCHEDULE_AGGS,
        "prev_app_{}_approved",
        "name_contract_status = 'Approved'",
    ),
    **_segment_exprs(
        _TERMS_AGGS, "prev_app_{}_refused", "name_contract_status = 'Refused'"
    ),
}
PREVIOUS_APPLICATION_FEATURES = f"""
SELECT sk_id_curr, {_select_list(_PREVIOUS_AGGS)}
FROM ({CLEAN_PREVIOUS_APPLICATIONS}) WHERE name_contract_status IN ('Approved', 'Refused') GROUP BY 1"""

_RATIO_EXPRS = {
    f"{amount}_to_prev_app_{amount}_{stat}_approved": f"{amount} / nullif(prev_app_{amount}_{stat}_approved, 0)"
    for amount in ("amt_annuity", "amt_credit")
    for stat in ("max", "mean")
}
WITHIN_CLIENT_RATIOS = f"""
SELECT dataset, sk_id_curr, {_select_list(_RATIO_EXPRS)}
FROM ({CLEAN_APPLICATION_UNION}) LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)"""

CLEAN_BUREAU_CREDITS = """
SELECT * REPLACE (CASE WHEN amt_credit_sum_debt < 0 THEN 0 ELSE amt_credit_sum_debt END AS amt_credit_sum_debt),
    abs(floor(days_credit / 360))::INT AS credit_age,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST, sk_id_bureau) AS row_num
FROM bureau"""

_CREDIT_AGGS = _aggregate_exprs(CREDIT_STATISTICS)
_CREDIT_SEGMENTS = {
    "glob": "true",
    "active": "credit_active = 'Active'",
    "last2": "row_num <= 2",
    "last4": "row_num <= 4",
    "last6": "row_num <= 6",
}
_SEGMENT_AGGS = {
    name: expr
    for segment, condition in _CREDIT_SEGMENTS.items()
    for name, expr in _segment_exprs(
        _CREDIT_AGGS, f"bki_{segment}_{{}}", condition
    ).items()
}
_PORTFOLIO_AGGS = {
    "bki_cred_active": "count(*) FILTER (WHERE credit_active = 'Active')",
    "bki_cred_bad_debt": "count(*) FILTER (WHERE credit_active = 'Bad debt')",
    "bki_cred_closed": "count(*) FILTER (WHERE credit_active = 'Closed')",
    "bki_cred_sold": "count(*) FILTER (WHERE credit_active = 'Sold')",
    "bki_cred_active_pct": "bki_cred_active / nullif(count(credit_active), 0)",
    "bki_cred_bad_debt_pct": "bki_cred_bad_debt / (count(credit_active) + bki_cred_active_pct)",
    "bki_cred_closed_pct": "bki_cred_closed / (count(credit_active) + bki_cred_active_pct + bki_cred_bad_debt_pct)",
    "bki_cred_sold_pct": """bki_cred_sold
        / (count(credit_active) + bki_cred_active_pct + bki_cred_bad_debt_pct + bki_cred_closed_pct)""",
    "bki_repayment": """1 - sum(coalesce(amt_credit_sum_debt, 0)) FILTER (WHERE credit_active = 'Active')
        / nullif(sum(amt_credit_sum) FILTER (WHERE credit_active = 'Active'), 0)""",
}
_BUREAU_WIDE = f"SELECT sk_id_curr, {_select_list(_PORTFOLIO_AGGS | _SEGMENT_AGGS)} FROM ({CLEAN_BUREAU_CREDITS}) GROUP BY 1"
BUREAU_FEATURES = _unpivot_sql(
    _BUREAU_WIDE,
    "segment",
    {name: f"bki_{name}_{{}}" for name in _CREDIT_SEGMENTS},
    _CREDIT_AGGS,
    ", ".join(_PORTFOLIO_AGGS) + ",",
)

BUREAU_STATUS_SHARES = """
WITH counts AS (SELECT sk_id_curr, credit_active, count(*) AS n FROM bureau WHERE credit_active NOT NULL GROUP BY ALL),
slots AS (
    SELECT sk_id_curr, sum(n) AS total, unnest((SELECT list(DISTINCT credit_active) FROM counts)) AS credit_active
    FROM counts GROUP BY sk_id_curr)
SELECT sk_id_curr, credit_active, coalesce(n, 0) AS n_credits, coalesce(n, 0) / total AS share
FROM slots LEFT JOIN counts USING (sk_id_curr, credit_active)"""

ENCODE_MONTHLY_STATUS = f"""
SELECT *, {_select_list({f"status_{status.lower()}": f"(status = '{status}')::INT" for status in "012345CX"})},
    row_number() OVER (PARTITION BY sk_id_bureau ORDER BY months_balance DESC, status_enc DESC, status) AS row_num
FROM (
    SELECT *, CASE status WHEN 'C' THEN 0 WHEN 'X' THEN -1 ELSE TRY_CAST(status AS INT) END AS status_enc
    FROM bureau_balance WHERE regexp_full_match(status, '[0-5CX]'))"""

_MONTHLY_AGGS = {
    **{
        f"status_{status}_{stat}": template.format(f"status_{status}")
        for status in "01345cx"
        for stat, template in (("mean", "avg({})"), ("sum", "sum({})::BIGINT"))
    },
    "months_from_deliquency": "min(months_balance) FILTER (WHERE status_enc >= 1)",
    "months_from_dpd90plus": "min(months_balance) FILTER (WHERE status_enc >= 3)",
    **{
        name + suffix: f"{agg_func}(status_enc) FILTER (WHERE {condition})"
        for suffix, condition in (
            ("", "true"),
            ("_1m", "row_num <= 1"),
            ("_3m", "row_num <= 3"),
            ("_6m", "row_num <= 6"),
        )
        for name, agg_func in (
            ("worst_deliqency_status", "max"),
            ("avg_deliquency_status", "avg"),
        )
    },
}
CREDIT_DELINQUENCY_PROFILE = f"SELECT sk_id_bureau, {_select_list(_MONTHLY_AGGS)} FROM ({ENCODE_MONTHLY_STATUS}) GROUP BY 1"

_CREDIT_ROLLUP_AGGS = _rollup_exprs(_MONTHLY_AGGS, "bki_bb")
_BALANCE_WIDE = f"""
SELECT sk_id_curr, {_select_list(_CREDIT_ROLLUP_AGGS)}
FROM bureau LEFT JOIN ({CREDIT_DELINQUENCY_PROFILE}) USING (sk_id_bureau) GROUP BY 1"""
BUREAU_BALANCE_FEATURES = _unpivot_sql(
    _BALANCE_WIDE,
    "statistic",
    {stat: f"bki_bb_{{}}_{stat}" for stat in _ROLLUP_STATISTICS},
    _MONTHLY_AGGS,
)

INSTALMENT_TOTALS = """
SELECT sk_id_curr, sk_id_prev, num_instalment_number, count(amt_instalment) AS cnt_payments,
    coalesce(sum(amt_payment), 0) AS total_payment, max(amt_instalment) AS amt_due
FROM installments_payments GROUP BY ALL"""

PAYMENT_FLAGS = f"""
SELECT payments.*,
    (cnt_payments > 1)::INT AS partial_payment,
    amt_instalment - total_payment AS payment_diff,
    days_instalment - days_entry_payment AS payment_delta_days,
    CASE WHEN payment_delta_days < 0 THEN -payment_delta_days ELSE 0 END AS dpd,
    CASE WHEN payment_delta_days < 0 THEN 1 ELSE 0 END AS ovr_payment,
    CASE WHEN days_instalment NOT NULL
        THEN rank() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment DESC NULLS LAST) END AS recency_rank
FROM installments_payments payments JOIN ({INSTALMENT_TOTALS}) USING (sk_id_curr, sk_id_prev, num_instalment_number)"""

_PAYMENT_AGGS = _aggregate_exprs(PAYMENT_STATISTICS)
LOAN_PAYMENT_PROFILE = f"SELECT sk_id_prev, {_select_list(_segment_exprs(_PAYMENT_AGGS, '{}'))} FROM ({PAYMENT_FLAGS}) GROUP BY 1"

_LOAN_ROLLUP_AGGS = _rollup_exprs(_PAYMENT_AGGS, "inst_glob")
_RECENT_PAYMENT_AGGS = {
    name: expr
    for count in (2, 4, 6)
    for name, expr in _segment_exprs(
        _PAYMENT_AGGS, f"inst_last{count}_{{}}", f"recency_rank <= {count}"
    ).items()
}
_PAYMENTS_WIDE = f"""
SELECT * FROM (
    SELECT sk_id_curr, {_select_list(_LOAN_ROLLUP_AGGS)}
    FROM (SELECT DISTINCT sk_id_curr, sk_id_prev FROM installments_payments)
    JOIN ({LOAN_PAYMENT_PROFILE}) USING (sk_id_prev) GROUP BY 1
) JOIN (SELECT sk_id_curr, {_select_list(_RECENT_PAYMENT_AGGS)} FROM ({PAYMENT_FLAGS}) GROUP BY 1) USING (sk_id_curr)"""
_SCOPE_PATTERNS = {stat: f"inst_glob_{{}}_{stat}" for stat in _ROLLUP_STATISTICS} | {
    f"last{count}": f"inst_last{count}_{{}}" for count in (2, 4, 6)
}
INSTALLMENTS_FEATURES = _unpivot_sql(
    _PAYMENTS_WIDE, "scope", _SCOPE_PATTERNS, _PAYMENT_AGGS
)

MART_WITHOUT_MONTHLY_REPORTS = f"""
SELECT * FROM ({CLEAN_APPLICATIONS})
JOIN ({APPLICATION_FEATURES}) USING (dataset, sk_id_curr)
JOIN ({WITHIN_CLIENT_RATIOS}) USING (dataset, sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({_BUREAU_WIDE}) USING (sk_id_curr)
LEFT JOIN ({_PAYMENTS_WIDE}) USING (sk_id_curr)"""
FLAT_MART = (
    f"{MART_WITHOUT_MONTHLY_REPORTS} LEFT JOIN ({_BALANCE_WIDE}) USING (sk_id_curr)"
)

FEATURE_MART = f"""
SELECT dataset, sk_id_curr, target, "sample", {", ".join([*FORM_COLUMNS, *_AFFORDABILITY_EXPRS, *_RATIO_EXPRS])},
    {_array_sql(sorted(_PREVIOUS_AGGS))} AS prev_app_values,
    {_array_sql(sorted(_PORTFOLIO_AGGS | _SEGMENT_AGGS))} AS bki_values,
    {_array_sql(sorted(_CREDIT_ROLLUP_AGGS))} AS bki_bb_values,
    {_array_sql(sorted(_LOAN_ROLLUP_AGGS | _RECENT_PAYMENT_AGGS))} AS inst_values
FROM ({FLAT_MART})"""

SHORT_LIST_MART = f"""
SELECT dataset, sk_id_curr, target, "sample", {", ".join(SHORT_LIST[:44])},
    {_array_sql(list(SHORT_LIST[44:]))} AS last_20_values
FROM ({MART_WITHOUT_MONTHLY_REPORTS})"""

DELINQUENCY_ROLL_RATES = """
WITH states AS (
    SELECT sk_id_bureau, months_balance, arg_max(status, strpos('XC012345', status)) AS status
    FROM bureau_balance WHERE regexp_full_match(status, '[0-5CX]') GROUP BY ALL),
moves AS (
    SELECT horizon, early.status AS from_status, late.status AS to_status, count(*) AS n
    FROM (SELECT *, unnest([1, 3, 6]) AS horizon FROM states) early
    JOIN states late ON late.sk_id_bureau = early.sk_id_bureau AND late.months_balance = early.months_balance + horizon
    GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY horizon, from_status) AS roll_rate FROM moves"""


def _point_in_time_join_sql(table: str, day_col: str) -> str:
    return f"""
    SELECT decision.sk_id_prev AS decision, known.*
    FROM previous_application decision
    JOIN {table} known ON known.sk_id_curr = decision.sk_id_curr AND known.{day_col} < decision.days_decision"""


POINT_IN_TIME_BACKFILL = f"""
SELECT sk_id_prev, sk_id_curr, days_decision, coalesce(n_approved, 0) AS n_approved,
    coalesce(n_refused, 0) AS n_refused, approved_annuity_max, coalesce(n_credits, 0) AS n_credits, credit_sum_mean,
    coalesce(n_payments, 0) AS n_payments, dpd_max, ovr_payment_mean, last6_dpd_mean
FROM previous_application
LEFT JOIN (
    SELECT decision AS sk_id_prev,
        count(*) FILTER (WHERE name_contract_status = 'Approved') AS n_approved,
        count(*) FILTER (WHERE name_contract_status = 'Refused') AS n_refused,
        max(amt_annuity) FILTER (WHERE name_contract_status = 'Approved') AS approved_annuity_max
    FROM ({_point_in_time_join_sql("previous_application", "days_decision")}) GROUP BY 1
) USING (sk_id_prev)
LEFT JOIN (
    SELECT decision AS sk_id_prev, count(*) AS n_credits, avg(amt_credit_sum) AS credit_sum_mean
    FROM ({_point_in_time_join_sql("bureau", "days_credit")}) GROUP BY 1
) USING (sk_id_prev)
LEFT JOIN (
    SELECT decision AS sk_id_prev, count(*) AS n_payments, max(dpd)::DOUBLE AS dpd_max,
        avg((dpd > 0)::INT) AS ovr_payment_mean,
        avg(dpd) FILTER (WHERE days_instalment NOT NULL AND due_rank <= 6) AS last6_dpd_mean
    FROM (
        SELECT decision, days_instalment, greatest(days_entry_payment - days_instalment, 0) AS dpd,
            rank() OVER (PARTITION BY decision ORDER BY days_instalment DESC NULLS LAST) AS due_rank
        FROM ({_point_in_time_join_sql("installments_payments", "days_entry_payment")}))
    GROUP BY 1
) USING (sk_id_prev)"""
