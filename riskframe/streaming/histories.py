"""Streaming aggregations over payments and monthly bureau reports, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.features.delinquency import (
    LATE_CODE,
    SEVERE_CODE,
    add_status_codes,
    first_month_with_status,
    has_unknown_status,
)
from riskframe.features.payments import (
    DUE_DAY,
    PAID_DAY,
    instalment_aggregates,
    rank_due_days,
)
from riskframe.functions.arithmetic import days_past_due, indicator
from riskframe.names import CLIENT_ID, CREDIT_ID, INSTALMENT_KEY
from riskframe.operators.skew import preaggregate_hot_groups, task_count
from riskframe.sources.buckets import collect_bucket_ids
from riskframe.sources.small_tables import create_local_table
from riskframe.sources.versions import KeyedTable
from riskframe.streaming.runtime import (
    RunningStream,
    append_rows,
    for_each_batch,
    upsert_aggregate,
)

LATEST_ROWS = 6

# Used to pack a month and a status code into one integer that sorts by month, then code. Codes range from -1 to 5.
_CODES_PER_MONTH = 8

# Columns of the payment summary per client and due day, mapped to the aggregate functions that merge them.
_DAILY_AGGREGATES = {
    "n_rows": F.sum,
    "dpd_sum": F.sum,
    "dpd_max": F.max,
    "n_amounts": F.sum,
    "amount_sum": F.sum,
    "first_paid": F.min,
}


def track_instalments(
    payments: DataFrame, folder: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain each instalment's payment count, total paid, partial payment flag and maximum days past due."""
    aggregates = instalment_aggregates()
    instalments = payments.groupBy(*INSTALMENT_KEY).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        indicator(aggregates["cnt_payments"] > 1).alias("partial_payment"),
        F.max(days_past_due(DUE_DAY, PAID_DAY)).alias("dpd_max"),
    )
    return upsert_aggregate(instalments, INSTALMENT_KEY, folder, trigger_interval)


def track_delinquency(
    bureau_balance: DataFrame, folder: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain each credit's latest and worst status. Rows with an unknown status go to ``<folder>/quarantine``."""
    latest_packed_status = F.max(
        F.col("months_balance").cast("bigint") * _CODES_PER_MONTH
        + F.col("status_enc")
        + 1
    )
    credit_stats = (
        add_status_codes(bureau_balance)
        .groupBy(CREDIT_ID)
        .agg(
            F.count("*").alias("n_reports"),
            F.max("months_balance").alias("latest_month"),
            (F.pmod(latest_packed_status, F.lit(_CODES_PER_MONTH)) - 1)
            .cast("int")
            .alias("latest_code"),
            F.max("status_enc").alias("worst_code"),
            F.avg("status_enc").alias("avg_code"),
            first_month_with_status(LATE_CODE).alias("first_late_month"),
            first_month_with_status(SEVERE_CODE).alias("first_severe_month"),
        )
    )
    stats_stream = upsert_aggregate(credit_stats, [CREDIT_ID], folder, trigger_interval)
    quarantine_stream = append_rows(
        bureau_balance.where(has_unknown_status()),
        f"{folder}/quarantine",
        trigger_interval,
    )
    return RunningStream(
        stats_stream.queries + quarantine_stream.queries, stats_stream.read
    )


def _to_daily_summaries(payments: DataFrame) -> DataFrame:
    """Convert each payment that has a due day to a single-row daily summary."""
    dpd = days_past_due(DUE_DAY, PAID_DAY).cast("double")
    return payments.where(F.col(DUE_DAY).isNotNull()).select(
        CLIENT_ID,
        DUE_DAY,
        F.lit(1).cast("bigint").alias("n_rows"),
        dpd.alias("dpd_sum"),
        dpd.alias("dpd_max"),
        F.col("amt_payment").isNotNull().cast("bigint").alias("n_amounts"),
        F.col("amt_payment").alias("amount_sum"),
        F.col(PAID_DAY).alias("first_paid"),
    )


def _aggregate_by_due_day(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(CLIENT_ID, DUE_DAY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _DAILY_AGGREGATES.items())
    )


def _latest_per_client(summaries: DataFrame) -> DataFrame:
    """Merge summaries by due day, keep up to six of each client's latest days, and compute features from them."""
    return (
        rank_due_days(_aggregate_by_due_day(summaries))
        .where(F.col("due_rank") <= LATEST_ROWS)
        .groupBy(CLIENT_ID)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min(DUE_DAY).alias("oldest_due"),
            (F.sum("dpd_sum") / F.sum("n_rows")).alias("inst_last6_dpd_mean"),
            F.max("dpd_max").alias("inst_last6_dpd_max"),
            F.try_divide(F.sum("amount_sum"), F.sum("n_amounts")).alias(
                "inst_last6_amt_payment_mean"
            ),
            F.min("first_paid")
            .cast("double")
            .alias("inst_last6_days_entry_payment_min"),
            F.collect_list(F.struct(DUE_DAY, *_DAILY_AGGREGATES)).alias("due_days"),
        )
    )


def track_latest_payments(
    payments: DataFrame, folder: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain days-past-due features over each client's six latest payments by due day, including ties.

    A due day that leaves the window can never re-enter it, so the state per client is at most six daily summaries.
    The state is stored alongside the features and merged with standard aggregations. To handle skew, hot clients are
    pre-aggregated across the cluster to one row per due day, then each micro-batch is repartitioned by client into
    tasks of bounded size.
    """
    spark = payments.sparkSession
    schema = dict(
        _latest_per_client(
            _to_daily_summaries(create_local_table(spark, payments.schema))
        ).dtypes
    )
    table = KeyedTable(spark, folder, [CLIENT_ID], schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_summaries = _to_daily_summaries(batch_df)
        stored_state = table.read(
            before=batch_id, buckets=collect_bucket_ids(new_summaries, CLIENT_ID)
        )
        matched_state = stored_state.join(
            new_summaries.select(CLIENT_ID).distinct(), CLIENT_ID, "left_semi"
        )
        summaries = preaggregate_hot_groups(
            new_summaries, CLIENT_ID, _aggregate_by_due_day
        ).unionByName(matched_state.select(CLIENT_ID, F.inline("due_days")))
        table.upsert(
            _latest_per_client(
                summaries.repartition(task_count(spark, batch_df.count()), CLIENT_ID)
            ),
            batch_id,
        )

    return RunningStream(
        (for_each_batch(payments, upsert_batch, folder, trigger_interval),),
        lambda: table.read().drop("due_days"),
    )
