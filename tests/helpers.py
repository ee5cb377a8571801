"""Test helpers for building small DataFrames, comparing results and computing brute-force reference metrics."""

import math
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.buckets import BUCKET
from riskframe.sources.schemas import SCHEMAS, to_ddl
from riskframe.sources.small_tables import create_local_table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of the source table ``table_name``."""
    return create_local_table(spark, to_ddl(SCHEMAS[table_name]), rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    scalars = (value for value in row if not isinstance(value, list))
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in scalars
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_types, expected_types = (
        [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]
        for table in tables
    )
    assert actual_types == expected_types
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)
        for table in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            cells = zip(actual.columns, actual_row, expected_row, strict=True)
            assert not [
                cell for cell in cells if not _values_equal(*cell[1:])
            ], f"in the row that begins {actual_row[:3]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def corrupt_other_buckets(root_dir: Path, buckets: Collection[int]) -> int:
    """Corrupt the Parquet files outside ``buckets`` so that reading them fails, and return the number of files."""
    intact_partitions = {f"{BUCKET}={bucket}" for bucket in buckets}
    files = [
        file
        for file in root_dir.rglob(f"{BUCKET}=*/*.parquet")
        if file.parent.name not in intact_partitions
    ]
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)
    return len(files)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on this same DataFrame instance, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_stage_task_count(spark: SparkSession, job_group: str) -> int:
    """Return the maximum task count of any stage in the job group."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def collect_rows_and_max_tasks(df: DataFrame, *columns: str) -> tuple[list[tuple], int]:
    """Return the result of :func:`collect_sorted_rows` and the :func:`max_stage_task_count` of the jobs it ran."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return collect_sorted_rows(df, *columns), max_stage_task_count(
            df.sparkSession, job_group
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every (default, non-default) pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1, None]
    negative_scores = scores[None, labels == 0]
    if not positive_scores.size or not negative_scores.size:
        return None
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + 0.5 * (positive_scores == negative_scores)
        )
    )
