"""Roll rates: how often credits transition between delinquency statuses over a given number of months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.names import CREDIT_ID
from riskframe.operators.skew import preaggregate_hot_groups, task_count

# Monthly statuses in ascending severity: unknown, closed, current, then the days-past-due buckets.
STATUSES_BY_SEVERITY = ("X", "C", "0", "1", "2", "3", "4", "5")
HORIZONS = (1, 3, 6)


def compute_roll_rates(
    balance_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count transitions (``n``) per ``horizon``, ``from_status`` and ``to_status``, with their share of that ``from_status``.

    A credit's status in a month is the most severe recognised status reported, so duplicate reports have no effect. A
    transition requires a status in its start and end months; the months in between may be missing.

    Each report is exploded to its own month and to the start month of each transition that ends with it. A single
    aggregation by credit and month then yields both ends of every transition, with no self-join or per-credit window.
    Reports compress so well that one file split can hold tens of millions of rows, so they are first repartitioned by
    credit to bound the task size.
    """
    if not horizons or min(horizons) < 1 or len(set(horizons)) < len(horizons):
        raise ValueError(
            f"horizons must be distinct positive numbers of months, not {list(horizons)}"
        )
    statuses = F.lit(list(STATUSES_BY_SEVERITY))
    lags = [0, *horizons]
    valid_df = balance_df.where(F.col("status").isin(*STATUSES_BY_SEVERITY)).dropna(
        subset=[CREDIT_ID, "months_balance"]
    )
    level = F.array_position(statuses, F.col("status")).cast("int")
    monthly_df = (
        preaggregate_hot_groups(
            valid_df.select(CREDIT_ID, "months_balance", level.alias("level")),
            CREDIT_ID,
            _max_level_per_month,
        )
        .repartition(task_count(balance_df.sparkSession, balance_df.count()), CREDIT_ID)
        .withColumn("lag", F.explode(F.lit(lags)))
        .groupBy(CREDIT_ID, F.col("months_balance").cast("bigint") - F.col("lag"))
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, F.col("level"))).alias(f"after_{lag}")
                for lag in lags
            )
        )
    )
    end_states = [
        F.struct(
            F.lit(horizon).alias("horizon"), F.col(f"after_{horizon}").alias("end")
        )
        for horizon in horizons
    ]
    transitions_df = monthly_df.select(
        F.col("after_0").alias("start"), F.inline(F.array(*end_states))
    ).dropna()
    return (
        transitions_df.groupBy("horizon", "start", "end")
        .agg(F.count("*").alias("n"))
        .select(
            "horizon",
            F.element_at(statuses, F.col("start")).alias("from_status"),
            F.element_at(statuses, F.col("end")).alias("to_status"),
            "n",
            (
                F.col("n") / F.sum("n").over(Window.partitionBy("horizon", "start"))
            ).alias("roll_rate"),
        )
    )


def _max_level_per_month(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy(CREDIT_ID, "months_balance").agg(
        F.max("level").alias("level")
    )
