"""DuckDB SQL for raw line ingestion, used by the tests as an independent reference implementation."""

from riskframe.sources.schemas import SCHEMAS

_RECORD_SCHEMA = SCHEMAS["application_test"]
_FIELD_PATTERN = """("([^"]|"")*"|[^,"]*)"""
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_RECORDS = f"""
SELECT *, regexp_full_match(line_text, '({_FIELD_PATTERN},){{{len(_RECORD_SCHEMA) - 1}}}{_FIELD_PATTERN}') AS well_shaped,
    [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN text END
        FOR text IN [
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
        ]
    ] AS fields
FROM application_lines
WHERE line_text <> '' AND NOT regexp_matches(line_text || ',', '^(sk_id_curr|"sk_id_curr"),')"""


def _try_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    if dtype == "double":
        return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}|-?inf') THEN TRY_CAST({expr} AS DOUBLE) END"
    is_integer = f"regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND TRY_CAST({expr} AS DECIMAL(38, 18)) % 1 = 0"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(TRY_CAST({expr} AS DECIMAL(38, 18)) AS {dtype}) END"


_COLUMNS = [
    (f"fields[{index}]", name, dtype)
    for index, (name, dtype) in enumerate(_RECORD_SCHEMA.items(), start=1)
]
_VALIDATED_RECORDS = f"""
SELECT *,
    CASE {" ".join(f"WHEN {expr} NOT NULL AND {name} IS NULL THEN '{name}'" for expr, name, _ in _COLUMNS)} END AS bad,
    CASE WHEN NOT well_shaped THEN 'shape' WHEN bad NOT NULL THEN 'number' WHEN sk_id_curr IS NULL THEN 'key'
    END AS reason
FROM (SELECT *, {", ".join(f"{_try_cast_sql(expr, dtype)} AS {name}" for expr, name, dtype in _COLUMNS)} FROM ({_RECORDS}))"""

APPLICATION_CSV_INGEST = f"SELECT line_id, {', '.join(_RECORD_SCHEMA)} FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL"

APPLICATION_CSV_REJECTS = f"""
SELECT line_id, file_name, line_no, line_text, reason,
    CASE reason WHEN 'number' THEN bad WHEN 'key' THEN 'sk_id_curr' END AS bad_column
FROM ({_VALIDATED_RECORDS}) WHERE reason NOT NULL"""

CSV_SCHEMA_INFERENCE = f"""
SELECT file_name, column_name,
    CASE
        WHEN count(TRY_CAST(text AS BIGINT)) FILTER (WHERE regexp_full_match(text, '[+-]?[0-9]+')) = count(*)
            THEN 'bigint'
        WHEN count(*) FILTER (WHERE regexp_full_match(text, '{_NUMBER_PATTERN}|-?inf')) = count(text) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS n_values, count(*) - count(text) AS n_missing
FROM (
    SELECT file_name, unnest({list(_RECORD_SCHEMA)}) AS column_name, unnest(fields) AS text
    FROM ({_RECORDS}) WHERE well_shaped)
GROUP BY file_name, column_name"""
