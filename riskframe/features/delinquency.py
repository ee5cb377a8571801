"""Delinquency features from monthly bureau reports, aggregated per credit and then per client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.statistics import (
    ROLLUP_STATISTICS,
    statistic_names,
    build_aggregates,
)
from riskframe.names import CLIENT_ID, CREDIT_ID
from riskframe.operators.columns import one_hot
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import top_n_per_group, newest_first, with_row_number
from riskframe.sources.quarantine import set_aside

# Ordinal encoding of monthly statuses: 0 is on time, 1 to 5 are increasingly delinquent, C is closed, X is unknown.
STATUS_CODES = {"0": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "C": 0, "X": -1}
LATE_CODE = 1
SEVERE_CODE = 3

# Statuses with frequency features in the mart. Months in status 2 count only towards the total.
COUNTED_STATUSES = ("0", "1", "3", "4", "5", "C", "X")
RECENT_REPORT_COUNTS = (1, 3, 6)

# The misspellings are intentional: downstream consumers depend on these column names.
_FIRST_LATE_COL = "months_from_deliquency"
_FIRST_SEVERE_COL = "months_from_dpd90plus"
_WORST_STATUS_COL = "worst_deliqency_status"
_AVG_STATUS_COL = "avg_deliquency_status"

_STATUS_STATISTICS = {
    f"status_{status.lower()}": ("mean", "sum") for status in COUNTED_STATUSES
}
CREDIT_MEASURES = (
    *statistic_names(_STATUS_STATISTICS),
    _FIRST_LATE_COL,
    _FIRST_SEVERE_COL,
    _WORST_STATUS_COL,
    _AVG_STATUS_COL,
    *(
        f"{measure}_{count}m"
        for count in RECENT_REPORT_COUNTS
        for measure in (_WORST_STATUS_COL, _AVG_STATUS_COL)
    ),
)
_CLIENT_STATISTICS = dict.fromkeys(CREDIT_MEASURES, ROLLUP_STATISTICS)
STATISTIC_PATTERNS = {
    statistic: f"bki_bb_{{}}_{statistic}" for statistic in ROLLUP_STATISTICS
}
DELINQUENCY_FEATURES = tuple(statistic_names(_CLIENT_STATISTICS, "bki_bb_{}"))


def has_unknown_status() -> Column:
    """Return a predicate matching reports whose status is null or not in :data:`STATUS_CODES`."""
    return F.col("status").isNull() | ~F.col("status").isin(*STATUS_CODES)


def quarantine_unknown_statuses(balance: DataFrame, quarantine_dir: str) -> int:
    """Write reports with a null or unrecognized status to the ``unknown_statuses`` table and return the row count."""
    return set_aside(
        balance.where(has_unknown_status()), quarantine_dir, "unknown_statuses"
    )


def add_status_codes(balance: DataFrame) -> DataFrame:
    """Filter to reports with a valid status and add its ordinal code as ``status_enc``."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {code}" for status, code in STATUS_CODES.items()
    )
    valid_df = balance.where(F.col("status").isin(*STATUS_CODES))
    return valid_df.withColumn("status_enc", F.expr(f"CASE status {when_clauses} END"))


def first_month_with_status(min_code: int) -> Column:
    """Return an aggregate expression for the earliest month with a status code of at least ``min_code``."""
    return F.min(F.when(F.col("status_enc") >= min_code, F.col("months_balance")))


def _recency_order() -> list[Column]:
    """Return the sort order: latest month first, breaking ties by worst status."""
    return [*newest_first("months_balance"), -F.col("status_enc")]


def encode_reports(balance: DataFrame) -> DataFrame:
    """Apply :func:`add_status_codes`, one-hot encode the status, and add ``row_num`` per credit, latest month first."""
    reports = add_status_codes(balance)
    ranked_df = with_row_number(
        reports, [CREDIT_ID], [*_recency_order(), "status"], "row_num"
    )
    indicators = [f"status_{status.lower()}" for status in STATUS_CODES]
    return one_hot(ranked_df, "status", list(STATUS_CODES)).select(
        *reports.columns, *indicators, "row_num"
    )


def build_credit_profiles(balance: DataFrame) -> DataFrame:
    """Compute :data:`CREDIT_MEASURES` per credit. The ``_1m``, ``_3m`` and ``_6m`` measures use its latest reports."""
    reports = add_status_codes(balance)
    credit_stats = (
        one_hot(reports, "status", COUNTED_STATUSES)
        .groupBy(CREDIT_ID)
        .agg(
            *(
                F.expr(f"avg({indicator}) AS {indicator}_mean")
                for indicator in _STATUS_STATISTICS
            ),
            *(
                F.expr(f"sum({indicator}) AS {indicator}_sum")
                for indicator in _STATUS_STATISTICS
            ),
            first_month_with_status(LATE_CODE).alias(_FIRST_LATE_COL),
            first_month_with_status(SEVERE_CODE).alias(_FIRST_SEVERE_COL),
            F.max("status_enc").alias(_WORST_STATUS_COL),
            F.avg("status_enc").alias(_AVG_STATUS_COL),
        )
    )
    severity_aggs = [
        F.expr(
            f"{agg_func}(status_enc) FILTER (WHERE row_num <= {count}) AS {measure}_{count}m"
        )
        for count in RECENT_REPORT_COUNTS
        for measure, agg_func in ((_WORST_STATUS_COL, "max"), (_AVG_STATUS_COL, "avg"))
    ]
    recent_df = top_n_per_group(
        reports, [CREDIT_ID], _recency_order(), max(RECENT_REPORT_COUNTS), "row_num"
    )
    return credit_stats.join(
        recent_df.groupBy(CREDIT_ID).agg(*severity_aggs), CREDIT_ID, "left"
    ).selectExpr(CREDIT_ID, *CREDIT_MEASURES)


def build_delinquency_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Compute :data:`DELINQUENCY_FEATURES` by aggregating each credit measure over each client's ``bureau`` rows."""
    credit_profiles = lookup_join(
        bureau.select(CLIENT_ID, CREDIT_ID), build_credit_profiles(balance), [CREDIT_ID]
    )
    return credit_profiles.groupBy(CLIENT_ID).agg(
        *build_aggregates(_CLIENT_STATISTICS, "bki_bb_{}")
    )
