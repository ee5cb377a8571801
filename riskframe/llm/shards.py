"""Run NumPy kernels on *shards*: batches of whole texts totalling a few megabytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskframe.llm.ragged import chunk_by_weight

SHARD_BYTES = 2 << 20


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    size: int = SHARD_BYTES,
) -> Column:
    """Apply ``kernel`` to the ``inputs`` as an Arrow UDF that returns one result per row.

    Spark's batches are split so that the first input, a text or a list, totals about ``size`` bytes or items per call.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            for row_slice in chunk_by_weight(
                length_fn(columns[0]).fill_null(0).to_numpy(), size
            ):
                yield kernel(*(column[row_slice] for column in columns)).cast(
                    arrow_type
                )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again in any filter on its result.
    return kernel_udf.asNondeterministic()(
        F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )
