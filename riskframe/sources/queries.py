"""Ingestion and export queries over a directory of the lender's tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import intake
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import Tables
from riskframe.sources.workspace import new_scratch_path

_RECORD_SCHEMA = SCHEMAS["application_test"]


def application_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the raw application files into a typed table and quarantine the invalid ones."""
    return intake.ingest_lines(
        Tables(spark, data_dir)["application_lines"],
        _RECORD_SCHEMA,
        new_scratch_path(spark, "intake"),
    )


def application_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw application lines that fail validation, with the rejection reason and the invalid column."""
    return intake.rejected_lines(
        intake.validate_lines(
            Tables(spark, data_dir)["application_lines"], _RECORD_SCHEMA
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw file to detect files that deviate from the declared schema."""
    return intake.infer_column_types(
        Tables(spark, data_dir)["application_lines"], _RECORD_SCHEMA
    )
