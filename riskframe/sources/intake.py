"""Ingestion of raw CSV lines: each line is skipped, accepted, or rejected with a reason.

The input is a table of ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Multi-line records are not supported.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.csv_fields import (
    infer_type_sql,
    null_if_missing_sql,
    split_fields,
    try_cast_sql,
    unquote_sql,
)
from riskframe.functions.identifiers import quote_identifier, quote_literal
from riskframe.operators.ordered import with_row_number
from riskframe.sources.quarantine import set_aside
from riskframe.sources.schemas import SCHEMAS, Schema
from riskframe.sources.tables import write_table
from riskframe.sources.workspace import scratch_tables, stage_table

_LINE_COLUMNS = tuple(SCHEMAS["application_lines"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as one row per line. Large files are read and numbered in parallel."""
    lines_df = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    numbered_df = with_row_number(
        stage_table(lines_df, "raw-lines"),
        ["file_name"],
        ["block_start", "line_id"],
        "line_no",
    )
    return numbered_df.select(*_LINE_COLUMNS)


def _parse_records(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Drop empty lines and headers, and split the rest into ``fields``, which is null for malformed lines."""
    line = F.col("line_text")
    first_column = next(iter(schema))
    is_header = F.substring_index(line, ",", 1).isin(first_column, f'"{first_column}"')
    clean_fields_sql = f"transform(transform(fields, raw -> {unquote_sql('raw')}), text -> {null_if_missing_sql('text')})"
    return (
        lines_df.where((line != "") & ~is_header)
        .withColumn("fields", split_fields(line))
        .withColumn(
            "fields",
            F.expr(f"IF(size(fields) = {len(schema)}, {clean_fields_sql}, NULL)"),
        )
    )


def _with_typed_fields(records_df: DataFrame, schema: Schema) -> DataFrame:
    """Cast ``fields`` to typed columns, using one expression per data type.

    One expression per column would generate too much code for the JVM to compile.
    """
    fields_by_type = defaultdict(list)
    column_exprs = []
    for index, (name, dtype) in enumerate(schema.items()):
        column_exprs.append(
            f"_{dtype}_values[{len(fields_by_type[dtype])}] AS {quote_identifier(name)}"
        )
        fields_by_type[dtype].append(f"fields[{index}]")
    cast_exprs = [
        f"transform(array({', '.join(fields)}), text -> {try_cast_sql('text', dtype)}) AS _{dtype}_values"
        for dtype, fields in fields_by_type.items()
    ]
    return records_df.selectExpr("*", *cast_exprs).selectExpr(
        *records_df.columns, *column_exprs
    )


def validate_lines(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse lines into typed columns and add ``reason`` and ``bad_column``, which are null for valid records.

    ``reason`` is the first check that fails: ``shape`` (malformed quoting or wrong field count), ``number`` (a value
    cannot be cast to its column type) or ``key`` (the first column is null).
    """
    rejection_rules = [
        ("fields IS NULL", "shape", "NULL"),
        *(
            (
                f"fields[{index}] IS NOT NULL AND {quote_identifier(name)} IS NULL",
                "number",
                quote_literal(name),
            )
            for index, (name, dtype) in enumerate(schema.items())
            if dtype != "string"
        ),
        ("fields[0] IS NULL", "key", quote_literal(next(iter(schema)))),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, {column} AS bad_column)"
        for condition, reason, column in rejection_rules
    )
    typed_df = _with_typed_fields(_parse_records(lines_df, schema), schema)
    # Spark cannot push a filter on generator output below the generator, so filtering does not re-parse each line.
    return typed_df.selectExpr(
        *_LINE_COLUMNS,
        *map(quote_identifier, schema),
        f"inline_outer(array(CASE {when_clauses} END))",
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed columns of the valid records from :func:`validate_lines`."""
    return validated_df.where(F.col("reason").isNull()).drop(
        *_LINE_COLUMNS[1:], "reason", "bad_column"
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by :func:`validate_lines`, with ``reason`` and ``bad_column``."""
    return validated_df.where(F.col("reason").isNotNull()).select(
        *_LINE_COLUMNS, "reason", "bad_column"
    )


def ingest_lines(lines_df: DataFrame, schema: Schema, output_dir: str) -> DataFrame:
    """Parse the lines once, write the ``accepted`` and ``quarantine`` tables, and return the accepted rows."""
    validated_df = validate_lines(lines_df, schema).withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )
    with scratch_tables(lines_df.sparkSession) as stage:
        staged_df = stage(validated_df)
        set_aside(rejected_lines(staged_df), output_dir, "quarantine")
        return write_table(accepted_rows(staged_df), output_dir, "accepted")


def infer_column_types(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Infer each file's column types from all of its well-formed lines, ignoring the types declared in ``schema``."""
    fields_df = _parse_records(lines_df, schema).selectExpr(
        "file_name", "posexplode_outer(fields) AS (at, text)"
    )
    return (
        fields_df.dropna(subset=["at"])
        .groupBy("file_name", "at")
        .agg(
            F.expr(infer_type_sql("text")).alias("inferred_type"),
            F.count("text").alias("n_values"),
            F.count_if(F.col("text").isNull()).alias("n_missing"),
        )
        .withColumn("at", F.get(F.lit(list(schema)), "at"))
        .withColumnRenamed("at", "column_name")
    )
