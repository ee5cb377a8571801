"""Document column names, and helpers for passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"

# Matches one word; only ASCII whitespace counts as a separator.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_STRUCT = "row"


def sanitize_text(column: str = TEXT) -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text, used as the key for joining per-text results back to the input rows."""
    return F.unhex(F.sha2(text, 256))


def pack_rows(df: DataFrame, **inputs: Column) -> DataFrame:
    """Nest the original columns in a struct to avoid name collisions with working columns, and add ``inputs``."""
    return df.select(
        F.struct("*").alias(_ROW_STRUCT),
        *(column.alias(name) for name, column in inputs.items())
    )


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and add ``results``, replacing same-named columns in place."""
    original_cols = {
        name: F.col(_ROW_STRUCT)[name]
        for name in packed_df.schema[_ROW_STRUCT].dataType.names
    }
    columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in original_cols.items()
    } | results
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    packed_df = pack_rows(df, result=struct_col)
    return unpack_rows(
        packed_df,
        **{
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        }
    )
