"""Checks of the table grains and foreign keys that the mart relies on.

Each table is aggregated by key before any join, so a skewed key contributes only one row to the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.features.applications import load_all_applications
from riskframe.features.delinquency import has_unknown_status
from riskframe.names import (
    CLIENT_ID,
    CREDIT_ID,
    DATASET,
    INSTALMENT_KEY,
    LOAN_ID,
    OOS,
    SAMPLE,
    TARGET,
    TRAIN,
)
from riskframe.operators.joins import join_all, union_all
from riskframe.sources.workspace import materialize

# The key columns for each grain of each history table.
GRAINS = {
    "previous_application": {"client": (CLIENT_ID,)},
    "bureau": {"client": (CLIENT_ID,), "credit": (CREDIT_ID,)},
    "bureau_balance": {"credit": (CREDIT_ID,), "month": (CREDIT_ID, "months_balance")},
    "installments_payments": {
        "client": (CLIENT_ID,),
        "loan": (LOAN_ID,),
        "instalment": INSTALMENT_KEY,
    },
}

# A theta sketch keeps the 2^14 smallest key hashes, which gives a standard error of 0.8%.
_SKETCH_BITS = 14


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def _summarize_checks(key_counts: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per check, summing the per-key ``n_rows`` and the check's per-key violation count."""

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            sum_or_zero(F.col("n_rows")).alias("n_rows"),
            sum_or_zero(n_bad).alias("n_bad"),
        )
        for name, n_bad in checks.items()
    ]
    return key_counts.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def _flag_known_keys(
    key_counts: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    return key_counts.join(
        parent_df.select(key).distinct().withColumn("is_known", F.lit(True)),
        key,
        "left",
    )


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run twelve checks for missing sample assignments, orphan rows, duplicates, unknown statuses and shared loans.

    Each check reports the table's row count ``n_rows`` and the number of violating rows ``n_bad``.
    """
    train = tables["application_train"]
    markup = tables["train_markup"]
    previous = tables["previous_application"]
    bureau = tables["bureau"]
    balance = tables["bureau_balance"]
    payments = tables["installments_payments"]
    applicant_ids = train.select(CLIENT_ID).union(
        tables["application_test"].select(CLIENT_ID)
    )
    n_orphans = F.when(F.col("is_known").isNull(), F.col("n_rows"))
    n_duplicates = F.col("n_rows") - F.col("n_distinct")
    count_aggs = [F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct")]

    monthly_counts = balance.groupBy(CREDIT_ID, "months_balance").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_unknown_status()).alias("n_unknown"),
    )
    credit_counts = monthly_counts.groupBy(CREDIT_ID).agg(
        *count_aggs, F.sum("n_unknown").alias("n_unknown")
    )
    payment_counts = materialize(
        _count_by_key(payments, payments.columns)
        .groupBy(CLIENT_ID, LOAN_ID)
        .agg(*count_aggs)
    )
    client_checks = {
        "train_unmarked": (
            _count_by_key(train, [CLIENT_ID]),
            markup.where(F.col(SAMPLE).isin(TRAIN, OOS)),
        ),
        "markup_orphans": (_count_by_key(markup, [CLIENT_ID]), train),
        "previous_orphans": (_count_by_key(previous, [CLIENT_ID]), applicant_ids),
        "bureau_orphans": (_count_by_key(bureau, [CLIENT_ID]), applicant_ids),
        "payment_orphans": (
            payment_counts.groupBy(CLIENT_ID).agg(*count_aggs),
            applicant_ids,
        ),
    }
    return union_all(
        [
            *(
                _summarize_checks(_flag_known_keys(*dfs, CLIENT_ID), {name: n_orphans})
                for name, dfs in client_checks.items()
            ),
            _summarize_checks(
                _count_by_key(bureau, [CREDIT_ID]),
                {"bureau_repeats": F.col("n_rows") - 1},
            ),
            _summarize_checks(
                _flag_known_keys(credit_counts, bureau, CREDIT_ID),
                {
                    "balance_repeats": n_duplicates,
                    "balance_orphans": n_orphans,
                    "balance_status": F.col("n_unknown"),
                },
            ),
            _summarize_checks(payment_counts, {"payment_repeats": n_duplicates}),
            _summarize_checks(
                _flag_known_keys(
                    payment_counts.groupBy(LOAN_ID).agg(*count_aggs), previous, LOAN_ID
                ),
                {
                    "payment_unknown_loan": n_orphans,
                    "payment_shared_loan": F.when(
                        F.col("n_distinct") > 1, F.col("n_rows")
                    ),
                },
            ),
        ]
    )


def estimate_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``n_rows`` and approximate distinct count ``n_keys`` for each history table and grain.

    Each table is scanned once, and its rows are not shuffled.
    """

    def estimate_for_table(table_name: str) -> DataFrame:
        grain_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(grain).alias("grain"),
                F.count("*").alias("n_rows"),
                F.theta_sketch_estimate(
                    F.theta_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS)
                ).alias("n_keys"),
            )
            for grain, keys in GRAINS[table_name].items()
        ]
        return (
            tables[table_name]
            .agg(F.array(*grain_stats).alias("grains"))
            .select(F.inline("grains"))
        )

    return union_all(map(estimate_for_table, GRAINS))


def coverage_by_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the application count ``n`` and ``default_rate`` per dataset and combination of available histories."""
    bureau = tables["bureau"]
    reported_ids = tables["bureau_balance"].select(CREDIT_ID).distinct()
    histories = {
        "has_previous": tables["previous_application"],
        "has_bureau": bureau,
        "has_balance": bureau.groupBy(CREDIT_ID)
        .agg(F.max(CLIENT_ID).alias(CLIENT_ID))
        .join(reported_ids, CREDIT_ID),
        "has_payments": tables["installments_payments"],
    }
    flag_dfs = [
        df.select(CLIENT_ID).distinct().withColumn(flag, F.lit(True))
        for flag, df in histories.items()
    ]
    return (
        join_all(
            load_all_applications(tables, marked=False).select(
                DATASET, CLIENT_ID, TARGET
            ),
            flag_dfs,
            CLIENT_ID,
        )
        .fillna(False, list(histories))
        .groupBy(DATASET, *histories)
        .agg(F.count("*").alias("n"), F.avg(TARGET).alias("default_rate"))
    )
