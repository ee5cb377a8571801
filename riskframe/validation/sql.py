"""Reference DuckDB SQL for the exact validation reports, used by the tests as an independent implementation."""

from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS


def ranking_metrics_sql(source: str, keys: str) -> str:
    """Build a query for ROC AUC (from the rank sum of defaults) and average precision (averaged over defaults)."""
    return f"""
    SELECT {keys}, count(*) AS n, sum(target)::BIGINT AS n_defaults,
        (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * (n - n_defaults), 0)
            AS roc_auc,
        CASE WHEN n_defaults < n THEN avg(share_above) FILTER (WHERE target = 1) END AS average_precision
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY {keys} ORDER BY pd) + (count(*) OVER (PARTITION BY {keys}, pd) - 1) / 2
                AS mid_rank,
            avg(target) OVER (PARTITION BY {keys} ORDER BY pd DESC) AS share_above
        FROM ({source}))
    GROUP BY {keys}"""


def _expand_by_sample_sql(source: str) -> str:
    return f"""
    SELECT 'ALL' AS "sample", * EXCLUDE ("sample") FROM ({source})
    UNION ALL BY NAME SELECT * FROM ({source}) WHERE "sample" IN ('TRAIN', 'OOS')"""


_APPLICATIONS_WITH_SAMPLE = (
    "SELECT * FROM application_train LEFT JOIN train_markup USING (sk_id_curr)"
)
SCORED_TABLE_EXPORT = (
    f"{_APPLICATIONS_WITH_SAMPLE} LEFT JOIN legacy_scores USING (sk_id_curr)"
)
_BY_SAMPLE = _expand_by_sample_sql(f"{SCORED_TABLE_EXPORT} WHERE pd NOT NULL")
_OOS = f"""{SCORED_TABLE_EXPORT} WHERE pd NOT NULL AND "sample" = 'OOS'"""
_SAMPLE_RANKING = ranking_metrics_sql(_BY_SAMPLE, '"sample"')

DEFAULT_RATE_BY_SAMPLE = f"""
SELECT "sample", count(*) AS n, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate
FROM ({_expand_by_sample_sql(_APPLICATIONS_WITH_SAMPLE)}) GROUP BY 1"""

ROC_AUC = f"SELECT * EXCLUDE (average_precision) FROM ({_SAMPLE_RANKING})"
AVERAGE_PRECISION = f'SELECT "sample", n, average_precision FROM ({_SAMPLE_RANKING})'
BRIER_SCORE = f'SELECT "sample", count(*) AS n, avg((pd - target) ** 2) AS brier_score FROM ({_BY_SAMPLE}) GROUP BY 1'

SCORE_BIN = (
    "(pd > 0.2e0)::INT + (pd > 0.4e0)::INT + (pd > 0.6e0)::INT + (pd > 0.8e0)::INT"
)
CALIBRATION_CURVE = f"""
SELECT {SCORE_BIN} AS bin, count(*) AS n, avg(pd) AS mean_pd, avg(target) AS default_rate FROM ({_OOS}) GROUP BY 1"""

SCORE_DENSITY = f"""
WITH described AS (
    SELECT target, pd, count(*) OVER () AS m, min(pd) OVER () AS lowest, max(pd) OVER () - min(pd) OVER () AS spread,
        quantile_cont(pd, 0.75) OVER () - quantile_cont(pd, 0.25) OVER () AS q
    FROM ({_OOS})),
binned AS (
    SELECT target,
        IF(spread = 0, lowest - 0.5, lowest) AS lo,
        IF(spread = 0, 1, spread) AS r,
        IF(spread = 0, 1, greatest(ceil(log2(m) + 1), ceil(spread * cbrt(m) / nullif(2 * q, 0))))::BIGINT AS k,
        least(k - 1, floor((pd - lo) * k / r))::BIGINT AS bin
    FROM described),
slots AS (SELECT target, lo, r, k, count(*) AS size, unnest(range(k)) AS bin FROM binned GROUP BY target, lo, r, k)
SELECT target, bin::INT AS bin, lo + bin * r / k AS bin_lower, lo + (bin + 1) * r / k AS bin_upper,
    coalesce(members, 0) AS n, coalesce(members, 0) / (size * r / k) AS density
FROM slots LEFT JOIN (SELECT target, bin, count(*) AS members FROM binned GROUP BY ALL) USING (target, bin)"""

AGE_TERCILES = """
WITH ages AS (
    SELECT list(days_birth::DOUBLE ORDER BY days_birth) AS v FROM application_train WHERE days_birth NOT NULL),
edges AS (
    SELECT [v[p // 3 + 1] + (v[(p + 2) // 3 + 1] - v[p // 3 + 1]) * (p % 3) / 3 FOR p IN [len(v) - 1, 2 * len(v) - 2]]
    FROM ages)
SELECT sk_id_curr, days_birth,
    CASE WHEN days_birth <= edge[1] THEN 'SENIOR' WHEN days_birth <= edge[2] THEN 'ADULT'
        WHEN days_birth NOT NULL THEN 'YOUNG ADULT' END AS age_bin,
    edge[1] AS lower_edge, edge[2] AS upper_edge
FROM (SELECT *, (FROM edges) AS edge FROM application_train)"""

_SEGMENTS = f"""
UNPIVOT (SELECT target, pd, {", ".join(CATEGORICAL_FORM_COLUMNS)} FROM ({_OOS}))
ON {", ".join(CATEGORICAL_FORM_COLUMNS)} INTO NAME column_name VALUE segment"""
SEGMENT_METRICS = f"""
SELECT column_name, segment, n, default_rate, mean_pd, brier_score, roc_auc
FROM ({ranking_metrics_sql(_SEGMENTS, "column_name, segment")}) JOIN (
    SELECT column_name, segment, avg(target) AS default_rate, avg(pd) AS mean_pd, avg((pd - target) ** 2) AS brier_score
    FROM ({_SEGMENTS}) GROUP BY ALL
) USING (column_name, segment)"""

_FOLD_SCORES = """
SELECT sk_id_curr, fold, split, target, pd FROM legacy_fold_scores JOIN application_train USING (sk_id_curr)
WHERE split IN ('train', 'valid', 'oos')"""
_POOLED_SCORES = f"""
SELECT split, target, pd FROM ({_FOLD_SCORES}) WHERE split <> 'oos'
UNION ALL
SELECT split, target, round(avg(pd), 12) FROM ({_FOLD_SCORES}) WHERE split = 'oos' GROUP BY split, sk_id_curr, target"""
_CURVES = f"""
WITH flagged AS (
    SELECT DISTINCT split, pd AS threshold, dense_rank() OVER down AS point,
        sum(1 - target) OVER down / sum(1 - target) OVER whole AS fpr,
        sum(target) OVER down / sum(target) OVER whole AS tpr,
        avg(target) OVER down AS "precision"
    FROM ({_POOLED_SCORES})
    WINDOW down AS (PARTITION BY split ORDER BY pd DESC), whole AS (PARTITION BY split)
    QUALIFY min(target) OVER whole < max(target) OVER whole)
SELECT * FROM flagged UNION ALL SELECT DISTINCT split, NULL, 0, 0, 0, 1 FROM flagged"""

ROC_CURVE = f"""
SELECT split, point, threshold, fpr, tpr, coalesce(sum(trapezoid) OVER (PARTITION BY split ORDER BY point), 0) AS area
FROM (
    SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS trapezoid
    FROM ({_CURVES}) WINDOW along AS (PARTITION BY split ORDER BY point))"""
PRECISION_RECALL_CURVE = (
    f'SELECT split, point, threshold, "precision", tpr AS recall FROM ({_CURVES})'
)

RANKING_BY_FOLD = ranking_metrics_sql(_FOLD_SCORES, "fold, split")
_PIVOTED_METRICS = ", ".join(
    f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{name}"
    for name, metric in (("roc_auc", "roc_auc"), ("pr_auc", "average_precision"))
    for split in ("train", "valid", "oos")
)
FOLD_METRICS = f"""
WITH folds AS (SELECT fold::VARCHAR AS fold, {_PIVOTED_METRICS} FROM ({RANKING_BY_FOLD}) GROUP BY 1)
SELECT * FROM folds
UNION ALL SELECT 'MEAN', avg(COLUMNS('_auc')) FROM folds
UNION ALL SELECT 'STD', stddev_pop(COLUMNS('_auc')) FROM folds
UNION ALL SELECT 'OVERALL', {_PIVOTED_METRICS} FROM ({ranking_metrics_sql(_POOLED_SCORES, "split")})"""

FOLD_ENSEMBLE = """
SELECT split, sk_id_curr, count(*) AS n_folds, avg(pd) AS pd, min(pd) AS pd_min, max(pd) AS pd_max
FROM legacy_fold_scores WHERE split IN ('oos', 'test') GROUP BY 1, 2"""

PREDICTION_EXPORT = """
SELECT replace(split, 'valid', 'oof') AS dataset, sk_id_curr, avg(pd) AS prediction
FROM legacy_fold_scores WHERE split IN ('valid', 'oos', 'test') GROUP BY 1, 2"""

RISK_GRADE_REPORT = """
WITH means AS (SELECT split, sk_id_curr, round(avg(pd), 12) AS pd FROM legacy_fold_scores GROUP BY ALL),
scores AS (
    SELECT split, pd, amt_credit, target FROM means JOIN application_train USING (sk_id_curr)
    WHERE split IN ('valid', 'oos')
    UNION ALL SELECT split, pd, amt_credit, NULL FROM means JOIN application_test USING (sk_id_curr)
    WHERE split = 'test'),
edges AS (
    SELECT [ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT list(pd ORDER BY pd) AS ordered FROM scores WHERE split = 'valid' HAVING count(*) > 0)),
grades AS (
    SELECT split, (1 + len([cut FOR cut IN cuts IF cut < pd]))::INT AS grade, count(*) AS n, avg(pd) AS mean_pd,
        avg(target) AS default_rate, sum(coalesce(amt_credit, 0)) AS credit,
        sum(pd * coalesce(amt_credit, 0)) AS expected_default_credit
    FROM scores, edges GROUP BY 1, 2)
SELECT *, sum(n) OVER approved / sum(n) OVER (PARTITION BY split) AS approval_rate,
    sum(n * default_rate) OVER approved / sum(n) OVER approved AS approved_default_rate
FROM grades WINDOW approved AS (PARTITION BY split ORDER BY grade)"""
