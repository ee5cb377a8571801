"""Credit bureau features describing each client's credits at other lenders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arithmetic import age_in_years, clip_negative, safe_divide
from riskframe.functions.statistics import statistic_names, build_aggregates
from riskframe.names import CLIENT_ID, CREDIT_ID
from riskframe.operators.joins import size_aware_lookup_join, estimate_text_table_bytes
from riskframe.operators.ordered import top_n_per_group, newest_first, with_row_number
from riskframe.sources.workspace import materialize

# Bureau credit statuses, in alphabetical order, mapped to their count columns in the mart.
STATUS_COUNT_COLUMNS = {
    "Active": "bki_cred_active",
    "Bad debt": "bki_cred_bad_debt",
    "Closed": "bki_cred_closed",
    "Sold": "bki_cred_sold",
}

# Statistics computed for each segment of a client's credits.
CREDIT_STATISTICS = {
    "days_credit": ("min", "max", "mean"),
    "credit_age": ("min", "max", "mean"),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("max", "mean", "std"),
    "cnt_credit_prolong": ("sum",),
    "amt_credit_sum": ("min", "max", "mean", "std"),
    "amt_credit_sum_debt": ("max", "mean", "std"),
}
RECENT_CREDIT_COUNTS = (2, 4, 6)

SEGMENT_PATTERNS = {
    segment: f"bki_{segment}_{{}}"
    for segment in (
        "glob",
        "active",
        *(f"last{count}" for count in RECENT_CREDIT_COUNTS),
    )
}
PORTFOLIO_FEATURES = (
    *STATUS_COUNT_COLUMNS.values(),
    *(f"{name}_pct" for name in STATUS_COUNT_COLUMNS.values()),
    "bki_repayment",
)
BUREAU_FEATURES = (
    *PORTFOLIO_FEATURES,
    *(
        name
        for pattern in SEGMENT_PATTERNS.values()
        for name in statistic_names(CREDIT_STATISTICS, pattern)
    ),
)

_IS_ACTIVE = "credit_active = 'Active'"


def _recency_order() -> list[Column]:
    return [*newest_first("days_credit"), F.col(CREDIT_ID)]


def clean_credits(bureau: DataFrame) -> DataFrame:
    """Clip negative debt and add each credit's age in years."""
    return bureau.withColumns(
        {
            "amt_credit_sum_debt": clip_negative("amt_credit_sum_debt"),
            "credit_age": age_in_years("days_credit"),
        }
    )


def rank_credits_by_recency(credits: DataFrame) -> DataFrame:
    """Add ``row_num``, numbering each client's credits newest first and breaking ties by ascending credit ID."""
    return with_row_number(credits, [CLIENT_ID], _recency_order(), "row_num")


def build_bureau_features(bureau: DataFrame, exact_shares: bool = False) -> DataFrame:
    """Compute :data:`BUREAU_FEATURES` per client: status mix, repayment ratio, and all/active/recent credit statistics.

    The mart defines each ``_pct`` denominator as the client's credit count *plus the preceding shares*, so only the
    first is a true share. Set ``exact_shares`` to divide by the credit count alone.
    """
    credits = clean_credits(bureau)
    client_stats = credits.groupBy(CLIENT_ID).agg(
        F.count("credit_active").alias("_divisor"),
        *(
            F.expr(f"count_if(credit_active = '{status}') AS {name}")
            for status, name in STATUS_COUNT_COLUMNS.items()
        ),
        *build_aggregates(
            {"amt_credit_sum": ["sum"], "amt_credit_sum_debt": ["sum"]},
            "_{}",
            where=_IS_ACTIVE,
        ),
        *build_aggregates(CREDIT_STATISTICS, SEGMENT_PATTERNS["glob"]),
        *build_aggregates(
            CREDIT_STATISTICS, SEGMENT_PATTERNS["active"], where=_IS_ACTIVE
        ),
    )
    divisor = F.col("_divisor")
    derived_columns = {
        "bki_repayment": 1
        - safe_divide("_amt_credit_sum_debt_sum", "_amt_credit_sum_sum")
    }
    for name in STATUS_COUNT_COLUMNS.values():
        share = derived_columns[f"{name}_pct"] = safe_divide(name, divisor)
        divisor = divisor if exact_shares else divisor + share
    features = client_stats.withColumns(derived_columns).join(
        _aggregate_recent_credits(credits), CLIENT_ID, "left"
    )
    return features.selectExpr(CLIENT_ID, *BUREAU_FEATURES)


def _aggregate_recent_credits(credits: DataFrame) -> DataFrame:
    aggregates = [
        aggregate
        for count in RECENT_CREDIT_COUNTS
        for aggregate in build_aggregates(
            CREDIT_STATISTICS,
            SEGMENT_PATTERNS[f"last{count}"],
            where=f"row_num <= {count}",
        )
    ]
    recent_credits = top_n_per_group(
        credits, [CLIENT_ID], _recency_order(), max(RECENT_CREDIT_COUNTS), "row_num"
    )
    return recent_credits.groupBy(CLIENT_ID).agg(*aggregates)


def compute_status_shares(bureau: DataFrame) -> DataFrame:
    """Compute ``n_credits`` and the exact ``share`` per client for every status in the table, including zero counts."""
    counts = materialize(
        bureau.dropna(subset=["credit_active"])
        .groupBy(CLIENT_ID, "credit_active")
        .count()
    )
    distinct_statuses = materialize(counts.select("credit_active").distinct())
    statuses = with_row_number(distinct_statuses, [], ["credit_active"], "status_no")
    n_statuses, status_bytes = distinct_statuses.agg(
        F.count("*"), estimate_text_table_bytes("credit_active")
    ).first()
    status_index = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_statuses)))
    clients = (
        counts.groupBy(CLIENT_ID)
        .agg(F.sum("count").alias("all_credits"))
        .withColumn("status_no", status_index)
    )
    n_credits = F.coalesce("count", F.lit(0))
    return (
        size_aware_lookup_join(clients, statuses, ["status_no"], status_bytes)
        .join(counts, [CLIENT_ID, "credit_active"], "left")
        .select(
            CLIENT_ID,
            "credit_active",
            n_credits.alias("n_credits"),
            safe_divide(n_credits, "all_credits").alias("share"),
        )
    )
