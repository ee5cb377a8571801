"""Row-wise transformations over multiple columns. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskframe.functions.identifiers import as_column, quote_identifier, quote_literal


def recode(
    df: DataFrame, replacements: Mapping[str, Mapping[object, object]]
) -> DataFrame:
    """Replace exact matches, given as ``{column: {old: new}}``. Map a sentinel value to ``None`` to make it null."""
    columns = {}
    for name, mapping in replacements.items():
        column = recoded = as_column(name)
        for old, new in mapping.items():
            recoded = F.when(column == old, new).otherwise(recoded)
        columns[name] = recoded
    return df.withColumns(columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark aggregates skip nulls but treat NaN as a value greater than any other."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: F.when(~F.isnan(as_column(name)), as_column(name))
            for name in float_cols
        }
    )


def one_hot(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Add a 0/1 indicator column ``<column>_<value>`` for each of ``values``."""
    category = as_column(column)
    return df.withColumns(
        {
            f"{column}_{value.lower()}": category.eqNullSafe(value).cast("int")
            for value in values
        }
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def downcast_numeric_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Downcast 64-bit numeric columns to 32 bits, except those listed in ``keep``.

    Doubles outside the float range become infinite. Integer overflow raises an error in ANSI mode.
    """
    downcasts = {"double": "float", "bigint": "int"}
    target_types = {
        name: downcasts[dtype]
        for name, dtype in df.dtypes
        if dtype in downcasts and name not in keep
    }
    return df.withColumns(
        {name: as_column(name).cast(dtype) for name, dtype in target_types.items()}
    )


def pack_columns(df: DataFrame, arrays: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each list of columns with a single array of doubles, appended after the remaining columns."""
    packed_cols = {name for names in arrays.values() for name in names}
    return df.selectExpr(
        *(quote_identifier(name) for name in df.columns if name not in packed_cols),
        *(
            f"CAST(array({', '.join(map(quote_identifier, names))}) AS ARRAY<DOUBLE>) AS {quote_identifier(array_col)}"
            for array_col, names in arrays.items()
        ),
    )


def stack_columns(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    patterns: Mapping[str, str],
    measures: Sequence[str],
    shared_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot column groups into one row per entry of ``patterns``, storing the entry's key in ``label_col``.

    Each pattern is a template for a measure's source column name, as in ``{"last2": "inst_last2_{}"}``. The
    ``shared_cols`` are repeated in every row.
    """
    structs = [
        f"struct({quote_literal(key)} AS {quote_identifier(label_col)}, "
        + ", ".join(
            f"{quote_identifier(pattern.format(measure))} AS {quote_identifier(measure)}"
            for measure in measures
        )
        + ")"
        for key, pattern in patterns.items()
    ]
    stacked_df = df.selectExpr(
        *map(quote_identifier, [*keys, *shared_cols]),
        f"inline(array({', '.join(structs)}))",
    )
    return stacked_df.selectExpr(
        *map(quote_identifier, [*keys, label_col, *shared_cols, *measures])
    )


def melt(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    name: str,
    value: str,
    dtype: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, with column names in ``name`` and values, cast to ``dtype``, in ``value``.

    Unlike with ``DataFrame.unpivot``, the generated code does not grow with each additional column.
    """
    names = f"CAST(array({', '.join(map(quote_literal, columns))}) AS ARRAY<STRING>)"
    values = ", ".join(
        f"CAST({quote_identifier(column)} AS {dtype})" for column in columns
    )
    id_cols = [quote_identifier(column) for column in keep]
    long_df = df.selectExpr(
        *id_cols,
        f"posexplode(CAST(array({values}) AS ARRAY<{dtype}>)) AS (_index, _cell)",
    )
    return long_df.selectExpr(
        *id_cols,
        f"{names}[_index] AS {quote_identifier(name)}",
        f"_cell AS {quote_identifier(value)}",
    )
