"""Small DataFrames built from local Python values, such as one score per feature or trial."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession,
    schema: str | StructType,
    rows: Iterable[Sequence | Mapping] = (),
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null.

    Converting through Arrow embeds the rows in the query plan, so reading them does not start Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
