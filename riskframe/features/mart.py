"""Build the feature mart by joining each application with its client's history features.

Each source is aggregated to one row per client before the join, which prevents row fan-out and join skew. Missing
values are not imputed: a client with no history in a source has nulls for that feature group, including its counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.features.applications import (
    ACTIVE_DEBT,
    AFFORDABILITY_FEATURES,
    aggregate_active_debt,
    clean_application_values,
    with_affordability_features,
)
from riskframe.features.bureau import (
    BUREAU_FEATURES,
    STATUS_COUNT_COLUMNS,
    build_bureau_features,
)
from riskframe.features.delinquency import (
    DELINQUENCY_FEATURES,
    build_delinquency_features,
)
from riskframe.features.payments import PAYMENT_FEATURES, build_payment_features
from riskframe.features.previous import (
    HISTORY_RATIO_DIVISORS,
    HISTORY_RATIO_FEATURES,
    PREVIOUS_FEATURES,
    build_previous_features,
    with_history_ratios,
)
from riskframe.features.short_list import SHORT_LIST
from riskframe.functions.identifiers import quote_identifier
from riskframe.names import CLIENT_ID, IDENTITY_COLUMNS
from riskframe.operators.columns import pack_columns
from riskframe.operators.joins import join_all
from riskframe.sources.schemas import SCHEMAS, Schema

DERIVED_FEATURES = (
    *AFFORDABILITY_FEATURES,
    *HISTORY_RATIO_FEATURES,
    *PREVIOUS_FEATURES,
    *BUREAU_FEATURES,
    *DELINQUENCY_FEATURES,
    *PAYMENT_FEATURES,
)

# One (output columns, builder function, source tables) tuple per group of client history features.
_FEATURE_GROUPS = (
    ((ACTIVE_DEBT,), aggregate_active_debt, ("bureau",)),
    (PREVIOUS_FEATURES, build_previous_features, ("previous_application",)),
    (BUREAU_FEATURES, build_bureau_features, ("bureau",)),
    (DELINQUENCY_FEATURES, build_delinquency_features, ("bureau", "bureau_balance")),
    (PAYMENT_FEATURES, build_payment_features, ("installments_payments",)),
)


def feature_columns(mart: DataFrame) -> list[str]:
    """Return all column names except the identifier and label columns."""
    return [name for name in mart.columns if name not in IDENTITY_COLUMNS]


def mart_schema(columns: Sequence[str]) -> Schema:
    """Return the declared schema for the given mart columns."""
    column_types = {
        **SCHEMAS["application_train"],
        **SCHEMAS["train_markup"],
        **dict.fromkeys(DERIVED_FEATURES, "double"),
        **dict.fromkeys(STATUS_COUNT_COLUMNS.values(), "bigint"),
    }
    if unknown_columns := [name for name in columns if name not in column_types]:
        raise ValueError(
            f"the mart declares no columns named {', '.join(unknown_columns)}"
        )
    return {name: column_types[name] for name in columns}


def build_client_feature_tables(
    tables: Mapping[str, DataFrame], features: Sequence[str] | None = None
) -> list[DataFrame]:
    """Build the per-client tables required for ``features`` (default: all). Unused sources are not read."""
    required_columns = {
        *(DERIVED_FEATURES if features is None else features),
        ACTIVE_DEBT,
        *HISTORY_RATIO_DIVISORS,
    }
    feature_tables = []
    for columns, build_features, sources in _FEATURE_GROUPS:
        selected_columns = [name for name in columns if name in required_columns]
        if selected_columns:
            feature_tables.append(
                build_features(*(tables[source] for source in sources)).selectExpr(
                    CLIENT_ID, *selected_columns
                )
            )
    return feature_tables


def assemble_mart(
    applications: DataFrame,
    feature_tables: Sequence[DataFrame],
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw applications (batch or streaming) and join the tables from :func:`build_client_feature_tables`."""
    joined_df = join_all(
        clean_application_values(applications), feature_tables, CLIENT_ID
    )
    if features is None:
        features = [*feature_columns(applications), *DERIVED_FEATURES]
    id_columns = [name for name in IDENTITY_COLUMNS if name in applications.columns]
    return with_history_ratios(with_affordability_features(joined_df)).selectExpr(
        *id_columns, *map(quote_identifier, features)
    )


def build_mart(
    applications: DataFrame,
    tables: Mapping[str, DataFrame],
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Build one row per raw application with its identity columns and ``features`` (default: all raw and derived)."""
    return assemble_mart(
        applications, build_client_feature_tables(tables, features), features
    )


def pack_mart(mart: DataFrame) -> DataFrame:
    """Pack each history feature group of a full mart into one array column, ordered by feature name."""
    feature_groups = {
        "prev_app_values": PREVIOUS_FEATURES,
        "bki_values": BUREAU_FEATURES,
        "bki_bb_values": DELINQUENCY_FEATURES,
        "inst_values": PAYMENT_FEATURES,
    }
    return pack_columns(
        mart, {array_col: sorted(names) for array_col, names in feature_groups.items()}
    )


def pack_short_list(mart: DataFrame) -> DataFrame:
    """Pack the last 20 features of a short-list mart into one array column."""
    return pack_columns(mart, {"last_20_values": SHORT_LIST[-20:]})
