"""Reference DuckDB SQL for the expected output of the mart jobs, used by the tests as an independent implementation."""

from riskframe.features import sql as features

FEATURE_MART = features.FEATURE_MART

INCREMENTAL_MART_REFRESH = f"""
SELECT mart.*, CASE WHEN latest_day > -30 THEN 2 WHEN latest_day > -60 THEN 1 ELSE 0 END AS last_delivery
FROM ({features.SHORT_LIST_MART}) mart LEFT JOIN (
    SELECT sk_id_curr, max(known_on) AS latest_day
    FROM (
        SELECT sk_id_curr, days_decision AS known_on FROM previous_application
        UNION ALL SELECT sk_id_curr, days_credit FROM bureau
        UNION ALL SELECT sk_id_curr, days_entry_payment FROM installments_payments)
    GROUP BY 1
) USING (sk_id_curr)"""
