"""Dictionary encoding for categorical columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.identifiers import as_column
from riskframe.operators.columns import melt
from riskframe.operators.joins import size_aware_lookup_join, estimate_text_table_bytes
from riskframe.operators.ordered import with_row_number
from riskframe.sources.workspace import materialize


def learn_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``category`` and ``code`` per distinct non-null value, 0-based in code point order."""
    categories_df = materialize(
        melt(df, [], columns, "column_name", "category", "string").dropna().distinct()
    )
    numbered_df = with_row_number(categories_df, ["column_name"], ["category"], "code")
    return materialize(numbered_df.withColumn("code", (F.col("code") - 1).cast("int")))


def encode_with_dictionary(
    df: DataFrame, dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each column. Nulls and unseen categories are encoded as -1."""
    bytes_by_column = dict(
        dictionary_df.groupBy("column_name")
        .agg(estimate_text_table_bytes("category"))
        .collect()
    )
    encoded_df = df
    for column in columns:
        lookup_df = dictionary_df.where(F.col("column_name") == column).select(
            F.col("category").alias(column), F.col("code").alias(f"{column}_code")
        )
        encoded_df = size_aware_lookup_join(
            encoded_df, lookup_df, [column], bytes_by_column.get(column, 0)
        )
    code_cols = [
        F.coalesce(as_column(f"{column}_code"), F.lit(-1)).alias(f"{column}_code")
        for column in columns
    ]
    return encoded_df.select(*map(as_column, df.columns), *code_cols)
