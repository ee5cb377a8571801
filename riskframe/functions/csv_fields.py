"""Strict parsing and validation of the fields in a CSV line.

Spark's built-in CSV reader tolerates malformed quoting, trims whitespace around numbers and supports only one null
marker. These expressions detect malformed fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_literal

# Null markers: field values that are treated as missing.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers prevent backtracking, so matching stays linear and long lines cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_NUMBER_PATTERN = r"r'^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_INTEGER_PATTERN = r"r'^[+-]?[0-9]++\z'"
_ZERO_PATTERN = r"r'^[+-]?[0.]++(?:[eE]|\z)'"


def split_fields(line: Column) -> Column:
    """Split a line into fields with their quotes preserved, or return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        line.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"), fields
    )


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a field produced by :func:`split_fields`."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def is_missing_sql(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is null or a null marker."""
    return f"({expr} IS NULL OR array_contains(array({', '.join(map(quote_literal, NULL_VALUES))}), {expr}))"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces null markers in ``expr`` with null."""
    return f"IF({is_missing_sql(expr)}, NULL, {expr})"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses decimal or scientific notation, ``inf`` or ``-inf`` as a double; anything else is null."""
    return f"IF({expr} RLIKE {_NUMBER_PATTERN} OR {expr} IN ('inf', '-inf'), try_cast({expr} AS DOUBLE), NULL)"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses a whole number, such as ``2.0`` or ``1.2e5``, as a 64-bit integer; anything else is null.

    The fractional part is checked on the digits, because casting to double would round long IDs and tiny fractions.
    """
    mantissa = rf"regexp_extract({expr}, r'[0-9.]++', 0)"
    digits = f"replace({mantissa}, '.', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    decimal_places = rf"length(regexp_extract({expr}, r'\.([0-9]*+)', 1))"
    exponent = (
        f"CAST(regexp_extract({expr} || 'e0', '[eE]([+-]?[0-9]++)', 1) AS DOUBLE)"
    )
    return f"""CASE
        WHEN {expr} RLIKE {_INTEGER_PATTERN} THEN try_cast({expr} AS BIGINT)
        WHEN {expr} NOT RLIKE {_NUMBER_PATTERN} THEN NULL
        WHEN {expr} RLIKE {_ZERO_PATTERN} THEN 0
        WHEN {exponent} + {trailing_zeros} - {decimal_places} BETWEEN 0 AND 18
            THEN try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS BIGINT)
        END"""


def try_cast_sql(expr: str, dtype: str) -> str:
    """Return SQL that casts ``expr`` to the SQL type ``dtype``, giving null for invalid values."""
    if dtype == "string":
        return expr
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return f"try_cast({parse_integer_sql(expr)} AS {dtype})"
    if dtype in ("float", "double"):
        return f"CAST({parse_double_sql(expr)} AS {dtype})"
    raise ValueError(f"CSV fields cannot be read as {dtype}")


def infer_type_sql(expr: str) -> str:
    """Return an SQL aggregate that infers the type of a string column whose missing values are already null.

    A column of plain integers with no nulls is ``bigint``. Other numeric columns are ``double``, and the rest ``string``.
    """
    return f"""CASE
        WHEN every(IF({expr} RLIKE {_INTEGER_PATTERN}, try_cast({expr} AS BIGINT), NULL) IS NOT NULL) THEN 'bigint'
        WHEN every({expr} IS NULL OR {expr} RLIKE {_NUMBER_PATTERN} OR {expr} IN ('inf', '-inf')) THEN 'double'
        ELSE 'string' END"""
