"""Features from payments on previous loans (the largest source), aggregated per loan and then per client."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.arithmetic import days_past_due, difference, indicator
from riskframe.functions.statistics import (
    ROLLUP_STATISTICS,
    statistic_names,
    build_aggregates,
)
from riskframe.names import CLIENT_ID, INSTALMENT_KEY, LOAN_ID
from riskframe.operators.joins import lookup_join
from riskframe.operators.skew import HotGroups, find_hot_groups
from riskframe.sources.workspace import materialize

DUE_DAY = "days_instalment"
PAID_DAY = "days_entry_payment"

# Statistics computed over each loan's payments and over each client's most recent payments.
PAYMENT_STATISTICS = {
    "num_instalment_number": ("max", "mean"),
    "days_instalment": ("min", "max", "mean"),
    "days_entry_payment": ("min", "max", "mean"),
    "amt_instalment": ("max", "mean"),
    "amt_payment": ("max", "mean"),
    "payment_diff": ("max", "mean", "std"),
    "payment_delta_days": ("max", "mean", "std"),
    "dpd": ("max", "mean"),
    "ovr_payment": ("sum", "mean"),
    "partial_payment": ("sum", "mean"),
}
RECENT_PAYMENT_COUNTS = (2, 4, 6)

PAYMENT_FLAG_COLUMNS = (
    "partial_payment",
    "payment_diff",
    "payment_delta_days",
    "dpd",
    "ovr_payment",
    "recency_rank",
)
LOAN_MEASURES = tuple(statistic_names(PAYMENT_STATISTICS))
SCOPE_PATTERNS = {
    **{statistic: f"inst_glob_{{}}_{statistic}" for statistic in ROLLUP_STATISTICS},
    **{f"last{count}": f"inst_last{count}_{{}}" for count in RECENT_PAYMENT_COUNTS},
}
PAYMENT_FEATURES = tuple(
    pattern.format(measure)
    for pattern in SCOPE_PATTERNS.values()
    for measure in LOAN_MEASURES
)


class _Skew(NamedTuple):
    """Hot keys in the payments table, i.e. groups with too many rows for a single task."""

    clients: HotGroups
    due_days: HotGroups
    instalments: HotGroups
    loans: HotGroups

    @classmethod
    def of(cls, payments: DataFrame) -> "_Skew":
        """Detect the hot keys for all four groupings using a single count and a single sample."""
        return cls(
            *find_hot_groups(
                payments, [CLIENT_ID], [CLIENT_ID, DUE_DAY], INSTALMENT_KEY, [LOAN_ID]
            )
        )


def instalment_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the number of payments with a non-null amount due and the total paid."""
    return {
        "cnt_payments": F.count("amt_instalment"),
        "total_payment": F.sum(F.coalesce("amt_payment", F.lit(0.0))),
    }


def aggregate_instalments(payments: DataFrame) -> DataFrame:
    """Compute the payment count, total paid and amount due per instalment."""
    totals = [
        aggregate.alias(name) for name, aggregate in instalment_aggregates().items()
    ]
    return payments.groupBy(*INSTALMENT_KEY).agg(
        *totals, F.max("amt_instalment").alias("amt_due")
    )


def add_payment_flags(payments: DataFrame) -> DataFrame:
    """Add :data:`PAYMENT_FLAG_COLUMNS` to every payment.

    ``partial_payment`` flags instalments with multiple payments, and ``payment_diff`` is the instalment's unpaid
    balance. ``payment_delta_days`` is negative for a late payment, ``dpd`` is its days past due, and ``ovr_payment``
    flags it as overdue. ``recency_rank`` ranks a client's payments by descending due day; ties share a rank.
    """
    recency_rank = F.when(F.col(DUE_DAY).isNotNull(), F.col("due_rank")).cast("bigint")
    flagged_df = _compute_payment_flags(payments, _Skew.of(payments))
    return flagged_df.withColumn("recency_rank", recency_rank).select(
        *payments.columns, *PAYMENT_FLAG_COLUMNS
    )


def _compute_payment_flags(payments: DataFrame, skew: _Skew) -> DataFrame:
    """Compute the payment flags, leaving ``due_rank`` as a plain rank so Spark can push a limit below the shuffle.

    Most clients need one shuffle and two windows. Skewed clients, such as fleet accounts, are materialized once and get
    the same values from aggregations and joins, which distribute across the cluster.
    """
    if skew.clients:
        is_hot_client = F.col(CLIENT_ID).isNotNull() & F.xxhash64(CLIENT_ID).isin(
            *skew.clients
        )
        hot_df = _add_totals_and_rank_by_join(
            materialize(payments.where(is_hot_client)), skew
        )
        enriched_df = _add_totals_and_rank_by_window(
            payments.where(~is_hot_client)
        ).unionByName(hot_df)
    else:
        enriched_df = _add_totals_and_rank_by_window(payments)
    overdue_days = days_past_due(DUE_DAY, PAID_DAY)
    return enriched_df.withColumns(
        {
            "partial_payment": indicator(F.col("cnt_payments") > 1),
            "payment_diff": difference("amt_instalment", "total_payment"),
            "payment_delta_days": difference(DUE_DAY, PAID_DAY),
            "dpd": overdue_days,
            "ovr_payment": indicator(overdue_days > 0),
        }
    )


def _add_totals_and_rank_by_window(payments: DataFrame) -> DataFrame:
    client_window = Window.partitionBy(CLIENT_ID)
    instalment_window = client_window.orderBy(*INSTALMENT_KEY[1:]).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    totals = {
        name: aggregate.over(instalment_window)
        for name, aggregate in instalment_aggregates().items()
    }
    return payments.withColumns(totals).withColumn(
        "due_rank", F.rank().over(client_window.orderBy(F.desc(DUE_DAY)))
    )


def _add_totals_and_rank_by_join(payments: DataFrame, skew: _Skew) -> DataFrame:
    due_days = rank_due_days(
        payments.groupBy(CLIENT_ID, DUE_DAY).agg(F.count("*").alias("n_rows"))
    )
    ranked_df = lookup_join(
        payments, due_days.drop("n_rows"), [CLIENT_ID, DUE_DAY], skew.due_days
    )
    return lookup_join(
        ranked_df,
        aggregate_instalments(payments).drop("amt_due"),
        INSTALMENT_KEY,
        skew.instalments,
    )


def rank_due_days(due_day_counts: DataFrame) -> DataFrame:
    """Add ``due_rank`` to ``n_rows`` counts per client and due day: one plus the number of the client's rows due later.

    Each window partition has one row per calendar day, regardless of how many payments the client has.
    """
    later_days_window = (
        Window.partitionBy(CLIENT_ID)
        .orderBy(F.desc(DUE_DAY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return due_day_counts.withColumn(
        "due_rank", 1 + F.coalesce(F.sum("n_rows").over(later_days_window), F.lit(0))
    )


def build_loan_profiles(flagged_df: DataFrame) -> DataFrame:
    """Compute :data:`LOAN_MEASURES` per loan, regardless of client, from the output of :func:`add_payment_flags`."""
    return flagged_df.groupBy(LOAN_ID).agg(*build_aggregates(PAYMENT_STATISTICS))


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Compute :data:`PAYMENT_FEATURES` per client: aggregated loan measures and statistics of recent payments.

    A loan transferred between clients counts in full for both.
    """
    skew = _Skew.of(payments)
    # Apply the not-null filters that the joins below would infer separately, so both branches reuse one shuffle.
    flagged_df = _compute_payment_flags(
        payments.where(F.col(CLIENT_ID).isNotNull() & F.col(LOAN_ID).isNotNull()), skew
    )
    client_loans = lookup_join(
        payments.select(CLIENT_ID, LOAN_ID).distinct(),
        build_loan_profiles(flagged_df),
        [LOAN_ID],
        skew.loans,
    )
    client_stats = client_loans.groupBy(CLIENT_ID).agg(
        *build_aggregates(
            dict.fromkeys(LOAN_MEASURES, ROLLUP_STATISTICS), "inst_glob_{}"
        )
    )
    aggregates = [
        aggregate
        for count in RECENT_PAYMENT_COUNTS
        for aggregate in build_aggregates(
            PAYMENT_STATISTICS, SCOPE_PATTERNS[f"last{count}"], f"due_rank <= {count}"
        )
    ]
    recent_payments = flagged_df.where(
        F.col("due_rank") <= max(RECENT_PAYMENT_COUNTS)
    ).where(F.col(DUE_DAY).isNotNull())
    return client_stats.join(
        recent_payments.groupBy(CLIENT_ID).agg(*aggregates), CLIENT_ID, "left"
    )
