"""DuckDB SQL for the exact data-quality checks, used by the tests as an independent reference implementation."""

from riskframe.features.sql import CLEAN_APPLICATION_UNION, CLEANING_CLAUSE, FLAT_MART
from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS, NUMERIC_FORM_COLUMNS
from riskframe.validation.sql import ranking_metrics_sql

_ORPHAN_CONDITION = """sk_id_curr NOT IN (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)"""
_VIOLATION_RULES = {
    "train_unmarked": (
        "application_train",
        """sk_id_curr NOT IN (SELECT sk_id_curr FROM train_markup WHERE "sample" IN ('TRAIN', 'OOS'))""",
    ),
    "markup_orphans": (
        "train_markup",
        "sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train)",
    ),
    "previous_orphans": ("previous_application", _ORPHAN_CONDITION),
    "bureau_orphans": ("bureau", _ORPHAN_CONDITION),
    "payment_orphans": ("installments_payments", _ORPHAN_CONDITION),
    "balance_orphans": (
        "bureau_balance",
        "sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau)",
    ),
    "balance_status": (
        "bureau_balance",
        "NOT regexp_full_match(coalesce(status, ''), '[0-5CX]')",
    ),
    "payment_unknown_loan": (
        "installments_payments",
        "sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application)",
    ),
    "payment_shared_loan": (
        "installments_payments",
        "sk_id_prev IN (SELECT sk_id_prev FROM installments_payments GROUP BY 1 HAVING count(DISTINCT sk_id_curr) > 1)",
    ),
}
_UNIQUE_KEYS = {
    "bureau_repeats": ("bureau", "sk_id_bureau"),
    "balance_repeats": ("bureau_balance", "sk_id_bureau, months_balance"),
    "payment_repeats": ("installments_payments", "*"),
}
_VIOLATION_COUNTS = {
    **{
        name: (table, f"(SELECT count(*) FROM {table} WHERE {rule})")
        for name, (table, rule) in _VIOLATION_RULES.items()
    },
    **{
        name: (
            table,
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table}))",
        )
        for name, (table, keys) in _UNIQUE_KEYS.items()
    },
}
SOURCE_KEY_AUDIT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows, {violation_count_sql} AS n_bad FROM {table}"
    for name, (table, violation_count_sql) in _VIOLATION_COUNTS.items()
)

HISTORY_COVERAGE = f"""
SELECT * EXCLUDE (target), count(*) AS n, avg(target) AS default_rate
FROM (
    SELECT dataset, target,
        sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS has_previous,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau)) AS has_balance,
        sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_payments
    FROM ({CLEAN_APPLICATION_UNION}))
GROUP BY ALL"""

_CATEGORICAL_COLUMNS_SQL = ", ".join(CATEGORICAL_FORM_COLUMNS)
_NULL_STATS = "count(*) - count(value) AS n_null, n_null / count(*) AS null_share"
MART_COLUMN_PROFILE = f"""
WITH mart AS MATERIALIZED (
    SELECT * EXCLUDE (dataset, sk_id_curr, target, "sample") FROM ({FLAT_MART}) WHERE dataset = 'train')
SELECT feature, 'numeric' AS kind, {_NULL_STATS},
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, NULL::BIGINT AS n_categories
FROM (SELECT COLUMNS(* EXCLUDE ({_CATEGORICAL_COLUMNS_SQL}))::DOUBLE FROM mart) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, {_NULL_STATS}, count(DISTINCT value) AS n_categories
FROM (SELECT {_CATEGORICAL_COLUMNS_SQL} FROM mart) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature"""

_UNPIVOT_NUMERIC = f"""
unnest({list(NUMERIC_FORM_COLUMNS)}) AS feature,
unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FORM_COLUMNS)}])"""

_DATASET_STATS = ", ".join(
    f"{agg_sql} FILTER (WHERE dataset = '{dataset}') AS {dataset}_{name}"
    for dataset in ("train", "test")
    for name, agg_sql in (
        ("n", "count(value)"),
        ("p50", "quantile_cont(value, 0.5)"),
        ("p99", "quantile_cont(value, 0.99)"),
        ("max", "max(value)"),
    )
)
_CDF_TEMPLATE = """count(value) FILTER (WHERE dataset = '{0}') OVER (PARTITION BY feature ORDER BY value)
    / nullif(count(value) FILTER (WHERE dataset = '{0}') OVER (PARTITION BY feature), 0)"""
TRAIN_TEST_DRIFT = f"""
SELECT feature, {_DATASET_STATS}, max(gap) AS max_cdf_gap
FROM (
    SELECT *, abs({_CDF_TEMPLATE.format("train")} - {_CDF_TEMPLATE.format("test")}) AS gap
    FROM (SELECT dataset, {_UNPIVOT_NUMERIC} AS value FROM ({CLEAN_APPLICATION_UNION})))
GROUP BY feature"""

CATEGORY_DRIFT = f"""
SELECT feature, category,
    count(*) FILTER (WHERE dataset = 'train') AS train_n, count(*) FILTER (WHERE dataset = 'test') AS test_n,
    train_n / nullif((SELECT count(*) FROM application_train), 0) AS train_share,
    test_n / nullif((SELECT count(*) FROM application_test), 0) AS test_share,
    test_n / nullif((SELECT count(*) FROM application_test), 0)
        - train_n / nullif((SELECT count(*) FROM application_train), 0) AS share_change,
    train_n = 0 AS is_new
FROM (SELECT dataset, {_CATEGORICAL_COLUMNS_SQL} FROM ({CLEAN_APPLICATION_UNION})) UNPIVOT INCLUDE NULLS (category FOR feature IN ({_CATEGORICAL_COLUMNS_SQL}))
GROUP BY feature, category"""

_TRAIN_VALUES = f"""
SELECT target, {_UNPIVOT_NUMERIC} AS pd
FROM (SELECT * {CLEANING_CLAUSE} FROM application_train) JOIN train_markup USING (sk_id_curr) WHERE "sample" = 'TRAIN'"""
SINGLE_FEATURE_AUC = f"""
SELECT feature, coalesce(n, 0) AS n, coalesce(n_defaults, 0) AS n_defaults, roc_auc
FROM (SELECT unnest({list(NUMERIC_FORM_COLUMNS)}) AS feature)
LEFT JOIN ({ranking_metrics_sql(f"SELECT * FROM ({_TRAIN_VALUES}) WHERE pd NOT NULL", "feature")}) USING (feature)"""
