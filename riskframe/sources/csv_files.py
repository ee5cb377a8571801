"""Read and write CSV files with headers: lossless exports, and source files produced by other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.csv_fields import (
    infer_type_sql,
    is_missing_sql,
    null_if_missing_sql,
)
from riskframe.functions.identifiers import quote_identifier, quote_literal
from riskframe.operators.columns import melt
from riskframe.sources.schemas import Schema, to_ddl

# Standard CSV quoting: quotes are escaped by doubling. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An explicit line separator stops the parser from normalising carriage returns inside values.
_EXPORT_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n"}
# A Unicode noncharacter. With the default nullValue, Spark would also read a quoted empty string as null.
_SENTINEL_CHAR = chr(0xFDD0)


def read_csv(
    spark: SparkSession, directory: str, name: str, schema: Schema
) -> DataFrame:
    """Read a table written by :func:`write_csv`. Fails if a header or value does not match ``schema``."""
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _SENTINEL_CHAR,
    }
    return (
        spark.read.options(**_EXPORT_OPTIONS, **strict_options)
        .schema(to_ddl(schema))
        .csv(f"{directory}/{name}.csv")
    )


def read_header(spark: SparkSession, directory: str, name: str) -> list[str]:
    """Return the column names of a table written by :func:`write_csv`."""
    return spark.read.options(**_EXPORT_OPTIONS).csv(f"{directory}/{name}.csv").columns


def write_csv(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Write ``df`` as a directory of CSV files, overwriting any existing output, and return the data read back."""
    df.write.mode("overwrite").options(**_EXPORT_OPTIONS).csv(f"{directory}/{name}.csv")
    return read_csv(df.sparkSession, directory, name, dict(df.dtypes))


def _read_raw_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST", enforceSchema=False
    ).csv(path)


def infer_source_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> Schema:
    """Infer the schema of CSV files in a single pass over all rows. Column names are lowercased."""
    raw_df = _read_raw_csv(spark, path, multi_line)
    long_df = melt(raw_df, [], raw_df.columns, "name", "text", "string").withColumn(
        "text", F.expr(null_if_missing_sql("text"))
    )
    inferred_types = dict(
        long_df.groupBy("name").agg(F.expr(infer_type_sql("text"))).collect()
    )
    return {name.lower(): inferred_types.get(name, "string") for name in raw_df.columns}


def read_source_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` from CSV files by header name, ignoring order and case. Infer it if omitted.

    Common missing-value markers become null, and integers may be written as ``2.0``. Any other value that cannot be
    cast to its column type fails the job. Use :mod:`riskframe.sources.intake` to quarantine such lines instead.
    """
    schema = schema or infer_source_schema(spark, path, multi_line)
    select_exprs = [
        f"{_value_sql(quote_identifier(name), dtype)} AS {quote_identifier(name)}"
        for name, dtype in schema.items()
    ]
    return _read_raw_csv(spark, path, multi_line).selectExpr(*select_exprs)


def _value_sql(column: str, dtype: str) -> str:
    """Build SQL that casts a string column to ``dtype``, raising an error on invalid values.

    A failed cast throws a JVM exception, which is slow, so missing values and integers like ``2.0`` are handled first.
    """
    if dtype == "string":
        return null_if_missing_sql(column)
    without_decimals = rf"IF(contains({column}, '.'), regexp_replace({column}, r'\.0*\z', ''), {column})"
    cast_sql = f"try_cast({column if dtype in ('float', 'double') else without_decimals} AS {dtype})"
    error_prefix = quote_literal(f"column {column} holds a value that is no {dtype}: ")
    return f"IF({is_missing_sql(column)}, NULL, coalesce({cast_sql}, raise_error({error_prefix} || {column})))"
