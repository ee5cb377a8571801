"""Column helpers for text spans: arrays of zero-based, half-open ``[start, end)`` intervals."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.shards import apply_arrow_kernel

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in ascending order.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def replace_spans(
    content: Column, spans: Column, replacement: str | bytes = ""
) -> Column:
    """Replace each span of ``content`` with ``replacement``. The spans must already be merged.

    A ``str`` replacement implies string content and code point offsets; ``bytes`` implies binary and byte offsets.
    Content is sent to Python only for rows that have spans, and the work is linear regardless of the span count.
    """

    def replace_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for value, row_spans in zip(
            contents.to_pylist(), span_lists.to_pylist(), strict=True
        ):
            starts, ends = [0, *(s["end"] for s in row_spans)], [
                *(s["start"] for s in row_spans),
                None,
            ]
            results.append(
                replacement.join(value[a:b] for a, b in zip(starts, ends, strict=True))
                if row_spans
                else None
            )
        return pa.array(results, contents.type)

    result_type = "string" if isinstance(replacement, str) else "binary"
    return F.coalesce(
        apply_arrow_kernel(
            replace_batch, result_type, F.when(F.size(spans) > 0, content), spans
        ),
        content,
    )
