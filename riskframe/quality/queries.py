"""Data-quality queries over a directory of the lender's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.features.applications import (
    load_all_applications,
    clean_application_values,
    load_labelled_applications,
)
from riskframe.features.mart import build_mart, feature_columns
from riskframe.features.short_list import SHORT_LIST
from riskframe.names import DATASET, SAMPLE, TRAIN
from riskframe.operators.columns import numeric_columns
from riskframe.quality import keys, profiles
from riskframe.quality.correlations import train_correlations
from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS, NUMERIC_FORM_COLUMNS
from riskframe.sources.tables import Tables


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twelve integrity checks on the mart's source tables and count the violating rows for each."""
    return keys.audit_keys(Tables(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clients, loans, instalments, credits and monthly reports in the history tables."""
    return keys.estimate_key_counts(Tables(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant count and default rate for each combination of available histories."""
    return keys.coverage_by_history(Tables(spark, data_dir))


def mart_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the kind, null count and range of each of the train mart's 411 features."""
    tables = Tables(spark, data_dir)
    mart = build_mart(tables["application_train"], tables)
    return profiles.column_profile(mart, feature_columns(mart))


def approx_mart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of each numeric short-list feature, separately for train and test."""
    tables = Tables(spark, data_dir)
    mart = build_mart(load_all_applications(tables, marked=False), tables, SHORT_LIST)
    numeric_features = [name for name in numeric_columns(mart) if name in SHORT_LIST]
    return profiles.sketch_percentiles(mart, [DATASET], numeric_features)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric form column between labelled and new applications, focusing on the right tail."""
    applications = clean_application_values(
        load_all_applications(Tables(spark, data_dir), marked=False)
    )
    return profiles.numeric_drift(applications, NUMERIC_FORM_COLUMNS)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare form category shares between labelled and new applications, and flag unseen categories."""
    applications = clean_application_values(
        load_all_applications(Tables(spark, data_dir), marked=False)
    )
    return profiles.categorical_drift(applications, CATEGORICAL_FORM_COLUMNS)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric form column against defaults in the TRAIN sample."""
    applications = clean_application_values(
        load_labelled_applications(Tables(spark, data_dir))
    )
    return profiles.univariate_auc(
        applications.where(F.col(SAMPLE) == TRAIN), NUMERIC_FORM_COLUMNS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the mart's numeric features on TRAIN to identify redundant features."""
    tables = Tables(spark, data_dir)
    return train_correlations(build_mart(load_labelled_applications(tables), tables))
