"""Exact substring deduplication: find every passage that repeats an earlier one verbatim, regardless of context.

A *window* is a fixed number of consecutive words, identified by a 64-bit hash of each of its halves. Each task first
deduplicates windows within a batch. The remaining windows are packed many per row, shuffled into hash buckets and
compared with their first occurrence. This limits skew: even the most frequent passage is shuffled only once per batch.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.corpus import TEXT_ID
from riskframe.llm.ragged import (
    Ragged,
    chunk_by_weight,
    mix64,
    concat_ranges,
    run_offsets,
)
from riskframe.llm.words import hash_shingles
from riskframe.session import shuffle_partition_count

_WINDOW_BATCH_SIZE = 1 << 18

_WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("head", "tail", "rank", "tie", TEXT_ID, "start")]
)
_DUPLICATE_DTYPE = np.dtype([(name, np.int64) for name in (TEXT_ID, "start", "end")])


def find_duplicate_spans(segments: DataFrame, width: int) -> DataFrame:
    """Return the ``text_id``, ``start`` and ``end`` of spans covering all duplicate windows of ``width`` words.

    ``segments`` is a materialized table of the word ranges to search, each at least ``width`` words long. It holds the
    text's ``rank``, ``tie`` and ``text_id``, the ``start`` and ``end`` word offsets, and the word ``hashes``. Neither a
    first occurrence nor a window that overlaps it counts as a duplicate. The returned spans may overlap.
    """
    n_windows = (
        segments.agg(F.sum(F.col("end") - F.col("start") - width + 1)).first()[0] or 0
    )
    n_buckets = max(
        math.ceil(n_windows / _WINDOW_BATCH_SIZE),
        shuffle_partition_count(segments.sparkSession),
    )

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(
                batch["hashes"].value_lengths().to_numpy(), _WINDOW_BATCH_SIZE
            ):
                for records in _judge(_build_windows(batch[chunk], width), width):
                    yield _pack_records(records, n_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        new_duplicates, _ = _judge(_unpack_records(bucket, _WINDOW_DTYPE), width)
        duplicates = np.concatenate(
            [new_duplicates, _unpack_records(bucket, _DUPLICATE_DTYPE)]
        )
        return pa.table({name: duplicates[name] for name in _DUPLICATE_DTYPE.names})

    bucketed = segments.mapInArrow(
        bucket_windows, "bucket bigint, is_copy boolean, records binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, f"{TEXT_ID} bigint, start bigint, end bigint"
    )


def _build_windows(segments: pa.RecordBatch, width: int) -> np.ndarray:
    hashes = Ragged.of_lists(segments["hashes"])
    half_width = (width + 1) // 2
    half_hashes = hash_shingles(
        hashes.values.view(np.uint64), hashes.bounds[:-1], hashes.bounds[1:], half_width
    )
    counts = hashes.lengths - width + 1
    indices = concat_ranges(half_hashes.bounds[:-1], counts)
    keys = half_hashes.values.view(np.int64)
    text_fields = (
        np.repeat(segments[name].to_numpy(), counts)
        for name in ("rank", "tie", TEXT_ID)
    )
    starts = concat_ranges(segments["start"].to_numpy(), counts)
    return np.rec.fromarrays(
        [keys[indices], keys[indices + width - half_width], *text_fields, starts],
        _WINDOW_DTYPE,
    )


def _judge(windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of windows that duplicate an earlier one in ``windows``, and the remaining windows."""
    order = np.lexsort([windows[name] for name in reversed(_WINDOW_DTYPE.names)])
    group_offsets = run_offsets(windows["head"][order], windows["tail"][order])
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = np.repeat(
        order[group_offsets[:-1]], np.diff(group_offsets)
    )
    text_ids = windows[TEXT_ID]
    starts = windows["start"]
    is_duplicate = (text_ids != text_ids[first_occurrence]) | (
        starts >= starts[first_occurrence] + width
    )
    text_ids = text_ids[is_duplicate]
    starts = starts[is_duplicate]
    span_offsets = run_offsets(text_ids, starts - np.arange(len(starts)))
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    return (
        np.rec.fromarrays(
            [text_ids[first], starts[first], starts[last] + width], _DUPLICATE_DTYPE
        ),
        windows[~is_duplicate],
    )


def _pack_records(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition windows or duplicate spans by their first two fields, into one row per non-empty bucket."""
    first_key, second_key = (
        records[name].view(np.uint64) for name in records.dtype.names[:2]
    )
    bucket_ids = (mix64(mix64(first_key) + second_key) % np.uint64(n_buckets)).astype(
        np.int64
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "is_copy": np.full(len(offsets) - 1, records.dtype == _DUPLICATE_DTYPE),
            "records": Ragged(records[order], offsets).to_bytes(),
        }
    )


def _unpack_records(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    rows = bucket["records"].filter(
        bucket["is_copy"].to_numpy() == (dtype == _DUPLICATE_DTYPE)
    )
    return np.frombuffer(b"".join(rows.to_pylist()), dtype)
