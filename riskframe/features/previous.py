"""Features from each client's previous approved and refused applications to this lender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.features.applications import DAYS_SENTINEL
from riskframe.functions.arithmetic import difference, safe_divide
from riskframe.functions.statistics import statistic_names, build_aggregates
from riskframe.names import CLIENT_ID
from riskframe.operators.columns import recode

# Loan schedule day offsets, which contain DAYS_SENTINEL until the date is known.
SCHEDULE_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Statistics for the requested terms and for the repayment schedule, which only approved applications have.
TERMS_STATISTICS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean", "std"),
    "amt_credit_to_amt_application": ("min", "mean"),
    "amt_goods_price": ("mean",),
    "amt_credit_diff_amt_goods_price": ("max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("min", "max", "mean"),
}
SCHEDULE_STATISTICS = {
    "days_first_due": ("max", "mean"),
    "days_first_due_diff_days_last_due_v1": ("max", "mean"),
    "days_last_due_1st_version": ("max", "mean"),
    "days_termination": ("max", "mean"),
}

_DECISION_SPECS = {
    "Approved": (TERMS_STATISTICS | SCHEDULE_STATISTICS, "prev_app_{}_approved"),
    "Refused": (TERMS_STATISTICS, "prev_app_{}_refused"),
}
PREVIOUS_FEATURES = tuple(
    name for spec in _DECISION_SPECS.values() for name in statistic_names(*spec)
)

_HISTORY_RATIOS = {
    f"{amount}_to_prev_app_{amount}_{statistic}_approved": (
        amount,
        f"prev_app_{amount}_{statistic}_approved",
    )
    for amount in ("amt_annuity", "amt_credit")
    for statistic in ("max", "mean")
}
HISTORY_RATIO_FEATURES = tuple(_HISTORY_RATIOS)
HISTORY_RATIO_DIVISORS = tuple(divisor for _, divisor in _HISTORY_RATIOS.values())


def clean_previous(previous: DataFrame) -> DataFrame:
    """Replace sentinel days with null, and add the credit-to-request ratio, credit-price difference and schedule span."""
    return recode(
        previous, {day_col: {DAYS_SENTINEL: None} for day_col in SCHEDULE_DAY_COLUMNS}
    ).withColumns(
        {
            "amt_credit_to_amt_application": safe_divide(
                "amt_credit", "amt_application"
            ),
            "amt_credit_diff_amt_goods_price": difference(
                "amt_credit", "amt_goods_price"
            ),
            "days_first_due_diff_days_last_due_v1": difference(
                "days_first_due", "days_last_due_1st_version"
            ),
        }
    )


def build_previous_features(previous: DataFrame) -> DataFrame:
    """Compute :data:`PREVIOUS_FEATURES` in one aggregation for each client with an approved or refused application."""
    decisions = clean_previous(
        previous.where(F.col("name_contract_status").isin(*_DECISION_SPECS))
    )
    aggregates = [
        aggregate
        for status, (statistics, pattern) in _DECISION_SPECS.items()
        for aggregate in build_aggregates(
            statistics, pattern, where=f"name_contract_status = '{status}'"
        )
    ]
    return decisions.groupBy(CLIENT_ID).agg(*aggregates)


def with_history_ratios(applications: DataFrame) -> DataFrame:
    """Add :data:`HISTORY_RATIO_FEATURES` to applications already joined with :func:`build_previous_features`."""
    return applications.withColumns(
        {name: safe_divide(*operands) for name, operands in _HISTORY_RATIOS.items()}
    )
