"""Reference DuckDB SQL that independently defines the expected final output of each stream for the tests."""

from riskframe.features.sql import (
    APPLICATION_FEATURES,
    ENCODE_MONTHLY_STATUS,
    PAYMENT_FLAGS,
)
from riskframe.validation.sql import SCORE_BIN

STREAM_APPLICATION_FEATURES = (
    f"SELECT * EXCLUDE (dataset) FROM ({APPLICATION_FEATURES}) WHERE dataset = 'test'"
)

STREAM_CALIBRATION = f"""
SELECT {SCORE_BIN} AS bin, count(*) AS n, avg(pd) AS mean_pd, avg(target) AS default_rate,
    avg((pd - target) ** 2) AS brier_score
FROM legacy_scores JOIN application_train USING (sk_id_curr) WHERE pd NOT NULL GROUP BY 1"""

STREAM_INSTALMENT_TOTALS = f"""
SELECT sk_id_curr, sk_id_prev, num_instalment_number, count(amt_instalment) AS cnt_payments,
    coalesce(sum(amt_payment), 0) AS total_payment, max(partial_payment) AS partial_payment, max(dpd) AS dpd_max
FROM ({PAYMENT_FLAGS}) GROUP BY 1, 2, 3"""

STREAM_LATEST_PAYMENTS = f"""
SELECT sk_id_curr, count(*) AS n_rows, min(days_instalment) AS oldest_due, avg(dpd) AS inst_last6_dpd_mean,
    max(dpd)::DOUBLE AS inst_last6_dpd_max, avg(amt_payment) AS inst_last6_amt_payment_mean,
    min(days_entry_payment)::DOUBLE AS inst_last6_days_entry_payment_min
FROM ({PAYMENT_FLAGS}) WHERE recency_rank <= 6 GROUP BY 1"""

STREAM_CREDIT_DELINQUENCY = f"""
SELECT sk_id_bureau, count(*) AS n_reports, max(months_balance) AS latest_month,
    max(status_enc) FILTER (WHERE row_num = 1) AS latest_code,
    max(status_enc) AS worst_code, avg(status_enc) AS avg_code,
    min(months_balance) FILTER (WHERE status_enc >= 1) AS first_late_month,
    min(months_balance) FILTER (WHERE status_enc >= 3) AS first_severe_month
FROM ({ENCODE_MONTHLY_STATUS}) GROUP BY 1"""
