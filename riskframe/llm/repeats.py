"""Exact substring deduplication with sparse suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one text. It is a duplicate if an equal window starts earlier.

1. Each window has an *anchor* (minimizer): its short substring with the smallest hash. Equal windows have the same
   anchor at the same offset. Adjacent windows usually share an anchor and are grouped into one *segment*.
2. Anchors are counted across the corpus. A segment with a unique anchor contains no duplicates and is not shuffled.
3. The remaining segments are shuffled by anchor. The suffixes at the anchors and the reversed prefixes before them are
   then sorted (``suffix_sort``). Two windows are equal if and only if their common prefix is long enough in both arrays.

Each shard first runs step 3 locally and shuffles only the segments that contain a first occurrence. To avoid skew,
windows with a very frequent anchor are keyed by their full content instead, so no task receives every context of a
common phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.corpus import (
    DIGEST,
    FIRST_ID,
    TEXT_ID,
    Corpus,
    Magnitudes,
    join_text_results,
)
from riskframe.llm.documents import DOC_ID, TEXT, unpack_rows, sanitize_text
from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    mix64,
    odd_multipliers,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from riskframe.llm.spans import merge_spans, empty_spans, replace_spans, span
from riskframe.llm.suffix_sort import sort_suffixes
from riskframe.sources.workspace import materialize, scratch_tables

MIN_REPEAT_BYTES = 100
SORT_SEGMENTS = 1 << 15

_WINDOW_BATCH_SIZE = 1 << 16
_OFFSET_BITS = 24

# A segment covers the bytes from ``start`` to ``end`` of a text, and has its anchor at ``content[anchor]``.
# A row with null content is a removal span: a byte range to remove, passed through to the result.
_SEGMENT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("key", "rank", "tie", TEXT_ID, "start", "end", "anchor")
        ),
        ("content", "binary"),
    ]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    sort_segments: int = SORT_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Adds ``removed_spans``, the maximal removed byte ranges, and ``kept_bytes``, the remaining UTF-8 bytes. A span can
    split a character, in which case ``kept_text`` has U+FFFD there. Substrings never cross document boundaries, may
    overlap their earlier occurrence, and are matched against the original input.

    Earlier means a smaller ``doc_id`` (nulls last) or a smaller offset in the same text. Different texts with the same
    ``doc_id`` are ordered by SHA-256. Rows with the same ``doc_id`` and text count as one document and get the same
    result. ``sort_segments`` limits task memory and does not affect the result.
    """
    if not 8 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be from 8 to 4096")
    finder = _RepeatFinder(min_bytes, sort_segments)

    def find_bucket_removals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return finder.removals(batches)

    with scratch_tables(docs.sparkSession) as stage:
        corpus = Corpus.of(docs, stage)
        schema = from_arrow_schema(_SEGMENT_SCHEMA).toDDL()
        segments = corpus.map_with_counts(
            finder.anchor_keys, finder.shared_segments, schema
        )
        buckets = segments.groupBy(F.pmod("key", F.lit(corpus.shards)).alias("bucket"))
        removals = stage(
            buckets.applyInArrow(find_bucket_removals, schema).select(
                TEXT_ID, "start", "end"
            )
        )
        spans_by_text = removals.groupBy(TEXT_ID).agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        texts = corpus.texts.join(
            spans_by_text.withColumn("spans", merge_spans(F.col("spans"))),
            TEXT_ID,
            "left",
        )
        texts = materialize(texts.select(DIGEST, FIRST_ID, "n_bytes", "spans"))
    is_duplicate_doc = ~F.col(DOC_ID).eqNullSafe(F.col(FIRST_ID)) & (
        F.col("n_bytes") >= min_bytes
    )
    spans = F.coalesce(
        F.when(is_duplicate_doc, F.array(span(F.lit(0), F.col("n_bytes")))),
        "spans",
        empty_spans(),
    )
    return (
        unpack_rows(join_text_results(docs, texts), removed_spans=spans)
        .withColumn(
            "kept_bytes",
            replace_spans(sanitize_text().cast("binary"), F.col("removed_spans"), b""),
        )
        .withColumn("kept_text", sanitize_text("kept_bytes"))
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds duplicate windows of ``width`` bytes on the executors, sorting about ``capacity`` segments at a time."""

    width: int
    capacity: int

    def anchor_keys(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return the hash of each segment's anchor."""
        return np.concatenate(
            [keys for keys, *_ in self._segments_of(Ragged.of_bytes(texts))]
        )

    def shared_segments(
        self, shard: pa.Table, lookup_magnitudes: Magnitudes
    ) -> pa.Table:
        """Return the removal spans found within a shard, and the segments that may have duplicates in other shards."""
        texts = Ragged.of_bytes(shard[TEXT])
        keys, starts, lengths, anchors = map(
            np.concatenate, zip(*self._segments_of(texts), strict=True)
        )
        magnitudes = lookup_magnitudes(keys)
        hot_keys = keys[magnitudes >= self.capacity.bit_length()].view(np.int64)
        shared_indices = np.flatnonzero(magnitudes > 1)
        results = [_SEGMENT_SCHEMA.empty_table()]
        for offset in range(0, len(shared_indices), self.capacity):
            chunk = shared_indices[offset : offset + self.capacity]
            text_idx = np.searchsorted(texts.bounds, starts[chunk], side="right") - 1
            start = starts[chunk] - texts.bounds[text_idx]
            content = _pieces(texts.values, starts[chunk], lengths[chunk])
            metadata = shard.select(["rank", "tie", TEXT_ID]).take(text_idx)
            removals, pending = self._judge(
                _build_segment_table(
                    metadata, keys[chunk], start, anchors[chunk], content
                )
            )
            has_hot_key = np.isin(pending["key"].to_numpy(), hot_keys)
            results += [
                removals,
                pending.filter(~has_hot_key),
                self._single_windows(pending.filter(has_hot_key)),
            ]
        return pa.concat_tables(results)

    def removals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all removal spans for one anchor bucket, dropping fully duplicated segments early to save memory."""
        pending = _SEGMENT_SCHEMA.empty_table()
        limit = self.capacity
        for batch in batches:
            rows = pa.Table.from_batches([batch]).cast(_SEGMENT_SCHEMA)
            yield from rows.filter(rows["content"].is_null()).to_batches()
            pending = pa.concat_tables(
                [pending, rows.filter(rows["content"].is_valid())]
            )
            if pending.num_rows >= limit:
                removals, pending = self._judge(pending)
                limit = max(limit, 2 * pending.num_rows)
                yield from removals.to_batches()
        if pending.num_rows:
            yield from self._judge(pending)[0].to_batches()

    def _segments_of(self, texts: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of the segments' anchor hashes, starts in ``texts.values``, lengths and anchor offsets."""
        anchor_bytes = 8 * max(1, self.width // 32)
        padded = np.concatenate([texts.values, np.zeros(self.width, np.uint8)])
        tail_lengths = np.minimum(texts.lengths, self.width - 1)
        crosses_boundary = np.zeros(len(texts.values) + 1, bool)
        crosses_boundary[
            concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)
        ] = crosses_boundary[-1] = True
        for offset in range(0, len(crosses_boundary), _WINDOW_BATCH_SIZE):
            hashes = _substring_hashes(
                padded[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1],
                anchor_bytes,
            )
            anchors = _leftmost_minima(hashes, self.width - anchor_bytes + 1)
            anchors[crosses_boundary[offset : offset + _WINDOW_BATCH_SIZE]] = -1
            bounds = run_offsets(anchors)
            is_valid = anchors[bounds[:-1]] >= 0
            starts = bounds[:-1][is_valid]
            window_counts = np.diff(bounds)[is_valid]
            columns = (
                offset + starts,
                window_counts + self.width - 1,
                anchors[starts] - starts,
            )
            yield mix64(hashes[anchors[starts]]), *(
                column.astype(np.int32) for column in columns
            )

    def _judge(self, segments: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return removal spans for duplicate windows in ``segments``, and the segments containing a first occurrence."""
        segments = segments.sort_by(
            [(name, "ascending") for name in ("key", "rank", "tie", "start")]
        )
        content = Ragged.of_bytes(segments["content"])
        anchors = segments["anchor"].to_numpy()
        groups = run_offsets(segments["key"].to_numpy())
        positions = content.bounds[:-1] + anchors
        suffixes = sort_suffixes(content.values, positions, groups, self.width)
        prefixes = sort_suffixes(
            content.values[::-1],
            len(content.values) - positions,
            groups,
            int(anchors.max()) + 1,
        )
        window_counts = content.lengths - self.width + 1
        # One flag per window, plus a false sentinel after each segment.
        flag_offsets = lengths_to_offsets(window_counts + 1)
        is_duplicate = np.zeros(flag_offsets[-1], bool)
        has_first_occurrence = np.zeros(len(window_counts), bool)
        for prefix_len in range(int(anchors.max()) + 1):
            active = np.flatnonzero(
                (anchors >= prefix_len) & (anchors - window_counts < prefix_len)
            )
            window_keys = (
                suffixes.classes(self.width - prefix_len)[active] << 32
                | prefixes.classes(prefix_len)[active]
            )
            earliest = active[np.unique(window_keys, return_index=True)[1]]
            is_duplicate[flag_offsets[active] + anchors[active] - prefix_len] = True
            is_duplicate[flag_offsets[earliest] + anchors[earliest] - prefix_len] = (
                False
            )
            has_first_occurrence[earliest] = True
        run_starts, run_ends = find_true_runs(is_duplicate)
        segment_idx = np.searchsorted(flag_offsets, run_starts, side="right") - 1
        start = (
            segments["start"].to_numpy()[segment_idx]
            + run_starts
            - flag_offsets[segment_idx]
        )
        end = start + run_ends - run_starts + self.width - 1
        return _build_removal_spans(
            segments[TEXT_ID].to_numpy()[segment_idx], start, end
        ), segments.filter(has_first_occurrence)

    def _single_windows(self, segments: pa.Table) -> pa.Table:
        """Explode segments into one segment per window, using the whole window as the anchor."""
        if not segments.num_rows:
            return segments
        content = Ragged.of_bytes(segments["content"])
        window_counts = content.lengths - self.width + 1
        segment_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = concat_ranges(0, window_counts)
        positions = content.bounds[segment_idx] + offsets
        metadata = segments.drop_columns("content").take(segment_idx)
        keys = mix64(_substring_hashes(content.values, self.width)[positions])
        windows = _pieces(
            content.values, positions, np.full(len(positions), self.width)
        )
        return _build_segment_table(
            metadata,
            keys,
            metadata["start"].to_numpy() + offsets,
            np.zeros_like(offsets),
            windows,
        )


def _pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Extract substrings of ``data``. Their lengths are similar, so they are copied as matrix rows and then trimmed."""
    max_length = int(lengths.max())
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    return Ragged(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _build_segment_table(
    metadata: pa.Table,
    keys: np.ndarray,
    start: np.ndarray,
    anchor: np.ndarray,
    content: Ragged,
) -> pa.Table:
    metadata_columns = metadata.select(["rank", "tie", TEXT_ID]).columns
    columns = [
        keys.view(np.int64),
        *metadata_columns,
        start,
        start + content.lengths,
        anchor,
        content.to_bytes(),
    ]
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _build_removal_spans(
    text_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Build removal span rows for the given byte ranges, merging overlapping ranges within each text."""
    start_order = np.lexsort([start, text_ids])
    end_order = np.lexsort([end, text_ids])
    text_ids = text_ids[start_order]
    start = start[start_order]
    end = end[end_order]
    bounds = run_offsets(text_ids, np.cumsum(start > np.roll(end, 1)))
    text_ids = text_ids[bounds[:-1]]
    nulls = pa.nulls(len(bounds) - 1)
    keys = mix64(text_ids.view(np.uint64)).view(np.int64)
    columns = [
        keys,
        nulls,
        nulls,
        text_ids,
        start[bounds[:-1]],
        end[bounds[1:] - 1],
        nulls,
        nulls,
    ]
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position of ``data``, reading one 64-bit word at a time."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    offsets = [*range(0, length - 8, 8), length - 8]
    mix_multiplier, *multipliers = odd_multipliers(len(offsets) + 1)
    words = words * mix_multiplier
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset, multiplier in zip(offsets, multipliers, strict=True):
        hashes += words[offset : offset + len(hashes)] * multiplier
    return hashes


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of hashes, comparing only their high bits."""
    offset_mask = (1 << _OFFSET_BITS) - 1
    minima = hashes.view(np.int64) & ~offset_mask | np.arange(len(hashes))
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & offset_mask
