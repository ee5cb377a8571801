"""Read and write tables stored as ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv`` (a file or a directory).

Writers overwrite only the named table, never its parent directory.
"""

import threading
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.names import TARGET
from riskframe.operators.columns import nan_to_null
from riskframe.sources.csv_files import infer_source_schema, read_source_csv
from riskframe.sources.files import exists
from riskframe.sources.schemas import SCHEMAS, Schema, to_ddl
from riskframe.sources.workspace import stage_table


def read_table(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table, using ``schema`` if given and inferring it from the files otherwise."""
    reader = spark.read.schema(to_ddl(schema)) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return read_table(df.sparkSession, folder, name, dict(df.dtypes))


@dataclass(frozen=True)
class Tables(Mapping[str, DataFrame]):
    """The lender's source tables in one directory, loaded lazily with their declared schemas.

    Jobs accept any mapping from table name to DataFrame, so a plain ``dict`` of catalog tables also works.
    A table is read from CSV only if it has no Parquet version. Because jobs scan a table several times, the CSV is
    parsed once, on first access, and staged as Parquet in shared scratch space.

    Attributes:
        elsewhere: Directory overrides, by table name, for tables stored outside ``folder``.
        multi_line: Whether quoted CSV values may contain line breaks. Spark cannot split such files across tasks.
        nan_is_missing: Whether the Parquet files encode missing numeric values as NaN.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, Schema] = field(default_factory=lambda: SCHEMAS)
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False
    nan_is_missing: bool = False
    _parsed: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _parsing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def with_own_form(self) -> "Tables":
        """Return a copy whose application schemas are inferred from ``application_train`` instead of declared."""
        name = "application_train"
        if csv_path := self._csv_path(name):
            train_schema = infer_source_schema(self.spark, csv_path, self.multi_line)
        else:
            train_schema = {
                column.lower(): dtype
                for column, dtype in read_table(
                    self.spark, self._home(name), name
                ).dtypes
            }
        test_schema = {
            column: dtype for column, dtype in train_schema.items() if column != TARGET
        }
        return replace(
            self,
            schemas={
                **self.schemas,
                name: train_schema,
                "application_test": test_schema,
            },
        )

    def _home(self, name: str) -> str:
        return self.elsewhere.get(name, self.folder)

    def _csv_path(self, name: str) -> str | None:
        parquet_path, csv_path = (
            f"{self._home(name)}/{name}.{extension}" for extension in ("parquet", "csv")
        )
        return (
            csv_path
            if not exists(self.spark, parquet_path) and exists(self.spark, csv_path)
            else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        if csv_path := self._csv_path(name):
            with self._parsing:
                if name not in self._parsed:
                    csv_df = read_source_csv(
                        self.spark, csv_path, schema, self.multi_line
                    )
                    self._parsed[name] = stage_table(csv_df, name)
            return self._parsed[name]
        df = read_table(self.spark, self._home(name), name, schema)
        return nan_to_null(df) if self.nan_is_missing else df

    def __iter__(self) -> Iterator[str]:
        return iter(self.schemas)

    def __len__(self) -> int:
        return len(self.schemas)


Sources = str | Mapping[str, DataFrame]


def open_sources(spark: SparkSession, sources: Sources) -> Mapping[str, DataFrame]:
    """Return a job's source tables, given either a directory path or an existing table mapping."""
    return Tables(spark, sources) if isinstance(sources, str) else sources
