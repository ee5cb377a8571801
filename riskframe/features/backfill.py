"""Point-in-time client features for each previous credit decision, with no look-ahead leakage.

Decisions, bureau credits and payments are unioned into one timeline per client, and features are computed as running
aggregates over it. This avoids a range join between decisions and their history, so the cost scales with the number of
rows rather than the number of row pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.features.payments import DUE_DAY, PAID_DAY
from riskframe.functions.arithmetic import days_past_due, indicator
from riskframe.names import CLIENT_ID, LOAN_ID
from riskframe.operators.joins import lookup_join
from riskframe.operators.skew import preaggregate_hot_groups, task_count

SOURCES = ("previous_application", "bureau", "installments_payments")
DECISION_DAY = "days_decision"
RECENT_PAYMENT_COUNT = 6

_DAY = "day"
_COUNT_COLUMNS = ("n_approved", "n_refused", "n_credits", "n_payments")
# Aggregate function used to merge each measure across timeline rows.
_MEASURE_AGGREGATES = {
    **dict.fromkeys(
        (
            *_COUNT_COLUMNS,
            "n_decisions",
            "n_credit_sums",
            "credit_sum",
            "n_overdue",
            "dpd_sum",
        ),
        F.sum,
    ),
    **dict.fromkeys(("approved_annuity_max", "dpd_max"), F.max),
}


def build_point_in_time_features(
    previous: DataFrame,
    bureau: DataFrame,
    payments: DataFrame,
    latest: int = RECENT_PAYMENT_COUNT,
) -> DataFrame:
    """Compute features for each previous application from client history dated strictly before its decision.

    Payments are dated by the day they were paid. A history row is excluded if its day or the decision day is null, and
    duplicate rows are each counted. Counts are never null; statistics ignore nulls. ``last<latest>_dpd_mean`` covers
    the prior payments that rank in the top ``latest`` by descending due day, including all ties.
    """
    if latest < 1:
        raise ValueError("the number of latest payments must be at least 1")
    totals = [
        agg_func(name).over(_preceding_window(_DAY)).alias(name)
        for name, agg_func in _MEASURE_AGGREGATES.items()
    ]
    timeline = _build_timeline(
        _build_events(previous, bureau, payments), latest
    ).withColumn("known", F.struct(*totals))
    decision_days = _with_latest_dpd(timeline, latest).where(F.col("n_decisions") > 0)
    features = decision_days.select(
        CLIENT_ID, _DAY, "known.*", "latest_dpd_mean"
    ).select(
        CLIENT_ID,
        F.col(_DAY).alias(DECISION_DAY),
        "n_approved",
        "n_refused",
        "approved_annuity_max",
        "n_credits",
        F.try_divide("credit_sum", "n_credit_sums").alias("credit_sum_mean"),
        "n_payments",
        F.col("dpd_max").cast("double"),
        F.try_divide("n_overdue", "n_payments").alias("ovr_payment_mean"),
        F.col("latest_dpd_mean").alias(f"last{latest}_dpd_mean"),
    )
    decisions = lookup_join(
        previous.select(LOAN_ID, CLIENT_ID, DECISION_DAY),
        features,
        [CLIENT_ID, DECISION_DAY],
    )
    return decisions.fillna(0, _COUNT_COLUMNS).select(LOAN_ID, *features.columns)


def _build_events(
    previous: DataFrame, bureau: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union the sources into one event per dated row, with source-specific measures. Only payments have a due day."""
    status = F.col("name_contract_status")
    dpd = days_past_due(DUE_DAY, PAID_DAY)
    sources = [
        previous.select(
            CLIENT_ID,
            F.col(DECISION_DAY).alias(_DAY),
            F.lit(1).alias("n_decisions"),
            indicator(status == "Approved").alias("n_approved"),
            indicator(status == "Refused").alias("n_refused"),
            F.when(status == "Approved", F.col("amt_annuity")).alias(
                "approved_annuity_max"
            ),
        ),
        bureau.select(
            CLIENT_ID,
            F.col("days_credit").alias(_DAY),
            F.lit(1).alias("n_credits"),
            indicator(F.col("amt_credit_sum").isNotNull()).alias("n_credit_sums"),
            F.col("amt_credit_sum").alias("credit_sum"),
        ),
        payments.select(
            CLIENT_ID,
            F.col(PAID_DAY).alias(_DAY),
            DUE_DAY,
            F.lit(1).alias("n_payments"),
            indicator(dpd > 0).alias("n_overdue"),
            dpd.alias("dpd_sum"),
            dpd.alias("dpd_max"),
        ),
    ]
    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return events.where(F.col(CLIENT_ID).isNotNull() & F.col(_DAY).isNotNull())


def _aggregate_events(events: DataFrame) -> DataFrame:
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in _MEASURE_AGGREGATES.items()
    ]
    return events.groupBy(CLIENT_ID, _DAY, DUE_DAY).agg(*aggregates)


def _build_timeline(events: DataFrame, latest: int) -> DataFrame:
    """Aggregate events to one row per client, day and due day, in bounded-size partitions keyed by client.

    Skewed clients are first pre-aggregated across the cluster to at most ``latest + 1`` rows per calendar day. This is
    safe because only the top ``latest`` due days of each day's payments can be among the client's most recent.
    """
    row_num = F.row_number().over(
        Window.partitionBy(CLIENT_ID, _DAY).orderBy(F.desc(DUE_DAY))
    )

    def preaggregate(hot_df: DataFrame) -> DataFrame:
        return _aggregate_events(
            _aggregate_events(hot_df).withColumn(
                DUE_DAY, F.when(row_num <= latest, F.col(DUE_DAY))
            )
        )

    num_partitions = task_count(events.sparkSession, events.count())
    return _aggregate_events(
        preaggregate_hot_groups(events, CLIENT_ID, preaggregate).repartition(
            num_partitions, CLIENT_ID
        )
    )


def _preceding_window(order_col: str) -> WindowSpec:
    """Return a window over a client's preceding rows. Decisions (null due day) sort first, excluding same-day rows."""
    return (
        Window.partitionBy(CLIENT_ID)
        .orderBy(order_col, DUE_DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_latest_dpd(timeline: DataFrame, latest: int) -> DataFrame:
    """Add ``latest_dpd_mean``, which is only valid on rows with a null due day.

    ``due_<k>`` is the running k-th latest due day. A row with n payments raises it to that row's due day, capped at
    ``due_<k - n>``. ``due_<latest>`` is the cutoff for the most recent payments and never decreases. The most recent
    payments are therefore those that met the cutoff when they were paid, minus those that have since fallen below it.
    """
    due_day = F.col(DUE_DAY)
    for rank in range(1, latest + 1):
        upper_bound = F.when(F.col("n_payments") >= rank, due_day)
        for count in range(1, rank):
            upper_bound = upper_bound.when(
                F.col("n_payments") == count, F.col(f"due_{rank - count}")
            )
        capped_due_day = F.when(due_day <= upper_bound, due_day).when(
            due_day > upper_bound, upper_bound
        )
        timeline = timeline.withColumn(
            f"due_{rank}", F.max(capped_due_day).over(_preceding_window(_DAY))
        )
    cutoff = F.col(f"due_{latest}")
    meets_cutoff = due_day >= F.coalesce(cutoff, due_day)

    def sum_recent(measure: str) -> Column:
        total = F.sum(F.when(meets_cutoff, F.col(measure)))
        return total.over(_preceding_window(_DAY)) - F.coalesce(
            total.over(_preceding_window("level")), F.lit(0)
        )

    mean_dpd = F.try_divide(sum_recent("dpd_sum"), sum_recent("n_payments"))
    return timeline.withColumn("level", F.coalesce(due_day, cutoff)).withColumn(
        "latest_dpd_mean", mean_dpd
    )
