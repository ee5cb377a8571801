"""Near-duplicate passage removal using MinHash LSH over paragraphs.

A paragraph is a line with at least one word; words and shingles are defined as in ``jaccard``. Comparing whole lines
would miss a passage pasted into the middle of a line, because the surrounding text dilutes the similarity. Shingles are
therefore counted across the corpus first, and when a run of shared shingles spans ``min_words`` words, each line's part
of that run is also treated as a paragraph. The same applies to runs that are more frequent than the shared text around
them, and to runs separated only by edited words. The counts also prune paragraphs with too many unique shingles to be
similar to any other.

Paragraphs with identical shingle sets are deduplicated, and the rest are assigned MinHash band keys. Candidate pairs
are verified by exact Jaccard similarity (``set_join``), and the verified pairs are grouped into connected components.
The earliest paragraph in each component is kept.

A quote from the middle of other shared text has no matching paragraph, so long runs of shared shingles are also
searched for exact duplicates, using a sliding window that crosses line breaks (``verbatim``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.corpus import (
    DIGEST,
    FIRST_ID,
    TEXT_ID,
    Corpus,
    Magnitudes,
    join_text_results,
)
from riskframe.llm.documents import DOC_ID, TEXT, unpack_rows, sanitize_text
from riskframe.llm.minhash import RECALL, Banding
from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from riskframe.llm.set_join import (
    MAX_SETS_PER_BLOCK,
    SIMILARITY_THRESHOLD,
    SetSimilarityJoin,
    as_fraction,
)
from riskframe.llm.shards import apply_arrow_kernel
from riskframe.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    empty_spans,
    replace_spans,
    span,
)
from riskframe.llm.verbatim import find_duplicate_spans
from riskframe.llm.words import SHINGLE_WORDS, Words, hash_shingles
from riskframe.operators.joins import lookup_join
from riskframe.sources.workspace import StageFn, materialize, scratch_tables

MIN_PASSAGE_WORDS = 50

_UNLIMITED_WORDS = 2**31
_SIGNATURE_BATCH_MEMBERS = 1 << 16
# Paragraph rows populate ``set`` and ``members``. Rows for runs of shared shingles populate word ``hashes`` instead.
_CANDIDATE_SCHEMA = (
    f"rank bigint, tie bigint, {TEXT_ID} bigint, start bigint, end bigint, "
    "set binary, members array<bigint>, hashes array<bigint>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Remove paragraphs that have an earlier near duplicate, where they cover at least ``min_words`` consecutive words.

    Adds ``removed_spans`` (code point offsets) and ``kept_text``. An isolated heading or licence line is therefore kept,
    while ``min_words=1`` removes every later copy. Pairs at the threshold are found with probability ``recall``, more
    similar pairs with higher probability, and identical pairs always. Pairs below the threshold are never linked.

    Any sequence of ``max(min_words, shingle_words)`` words is also removed if the same sequence occurs earlier,
    regardless of line breaks. A self-repeating text is kept up to the point where a sequence of that length recurs
    without overlapping its first occurrence.

    "Earlier" means a smaller ``doc_id`` (nulls last), or a smaller start offset within the same text. Different texts
    with the same ``doc_id`` are ordered by their SHA-256. Rows with the same ``doc_id`` and text are treated as one
    document and get the same result.
    """
    if min_words < 1 or shingle_words < 2:
        raise ValueError("min_words must be at least 1, and shingle_words at least 2")
    splitter = _ParagraphSplitter(min_words, as_fraction(threshold), shingle_words)
    banding = Banding.tuned(threshold, recall)
    with scratch_tables(docs.sparkSession) as stage:
        corpus = Corpus.of(docs, stage)
        candidates = stage(
            corpus.map_with_counts(
                splitter.shingle_keys, splitter.candidates, _CANDIDATE_SCHEMA
            )
        )
        paragraphs = candidates.where(F.col("set").isNotNull()).drop("hashes")
        runs = candidates.where(F.col("set").isNull()).drop("set", "members")
        exact_dups = stage(find_duplicate_spans(runs, splitter.window_words))
        near_dups = _find_later_duplicates(
            stage(
                _with_components(
                    paragraphs, banding, splitter.threshold, stage, block_sets
                )
            )
        )
        duplicates = near_dups.select(exact_dups.columns).union(exact_dups)
        spans_by_text = duplicates.groupBy(TEXT_ID).agg(
            F.collect_list(F.struct("start", "end")).alias("words")
        )
        texts = corpus.texts.join(
            spans_by_text.withColumn("words", merge_spans(F.col("words"))),
            TEXT_ID,
            "left",
        )
        texts = materialize(texts.select(DIGEST, FIRST_ID, "words"))
    full_text_span = F.when(
        ~F.col(DOC_ID).eqNullSafe(F.col(FIRST_ID)),
        F.array(span(F.lit(0), F.lit(_UNLIMITED_WORDS))),
    )
    df = unpack_rows(
        join_text_results(docs, texts),
        removed_spans=F.coalesce(full_text_span, "words", empty_spans()),
    )
    removed_spans = F.col("removed_spans")
    affected_text = F.when(F.size(removed_spans) > 0, sanitize_text()).otherwise("")
    df = df.withColumn(
        "removed_spans",
        apply_arrow_kernel(
            splitter.passage_spans, SPANS_TYPE, affected_text, removed_spans
        ),
    )
    return df.withColumn("kept_text", replace_spans(sanitize_text(), removed_spans))


def _with_components(
    paragraphs: DataFrame,
    banding: Banding,
    threshold: Fraction,
    stage: StageFn,
    block_sets: int,
) -> DataFrame:
    """Return each paragraph's position and the ID of its connected ``component`` of near duplicates."""
    distinct_sets = paragraphs.select("set", "members").dropDuplicates(["set"])
    set_columns = {
        "id": F.monotonically_increasing_id(),
        "size": F.size("members").cast("bigint"),
        "keys": apply_arrow_kernel(
            banding.keys,
            "array<bigint>",
            F.col("members"),
            size=_SIGNATURE_BATCH_MEMBERS,
        ),
    }
    sets = stage(distinct_sets.withColumns(set_columns))
    joined = sets.join(
        SetSimilarityJoin(sets, threshold, stage, block_sets).components(), "id", "left"
    )
    components = joined.select("set", F.coalesce("component", "id").alias("component"))
    return lookup_join(paragraphs.drop("members"), components, ["set"]).drop("set")


def _find_later_duplicates(paragraphs: DataFrame) -> DataFrame:
    """Return all but the earliest paragraph of each component. Spans overlapping that paragraph are not duplicates."""
    position = F.struct("rank", "tie", TEXT_ID, "start", "end")
    originals = paragraphs.groupBy("component").agg(F.min(position).alias("original"))
    is_duplicate = f"{TEXT_ID} != original.{TEXT_ID} OR start >= original.end"
    return lookup_join(paragraphs, originals, ["component"]).where(is_duplicate)


def _build_span_table(
    shard: pa.Table,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    **columns: pa.Array,
) -> pa.Table:
    """Convert shard-level word ranges to a table of per-text spans with the given extra ``columns``."""
    text_idx = words.text_of(starts)
    text_keys = {name: shard[name].take(text_idx) for name in ("rank", "tie", TEXT_ID)}
    return pa.table(
        {
            **text_keys,
            "start": starts - words.bounds[text_idx],
            "end": ends - words.bounds[text_idx],
            **columns,
        }
    )


@dataclass(frozen=True)
class _ParagraphSplitter:
    """Executor-side text processing for passage deduplication. Paragraphs are ranges of word indices."""

    min_words: int
    threshold: Fraction
    shingle_words: int

    @property
    def window_words(self) -> int:
        """The minimum length, in words, at which an exact duplicate is removed even if it is not a paragraph."""
        return max(self.min_words, self.shingle_words)

    def shingle_keys(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return the hashes of all shingles in the texts, including those that cross line breaks."""
        words = Words.split(texts)
        return hash_shingles(
            words.hashes(), words.bounds[:-1], words.bounds[1:], self.shingle_words
        ).values

    def candidates(self, shard: pa.Table, lookup_magnitudes: Magnitudes) -> pa.Table:
        """Return paragraphs that may have a near duplicate and runs that may contain an exact duplicate."""
        words = Words.split(shard[TEXT])
        hashes = words.hashes()
        shingles = hash_shingles(
            hashes, words.bounds[:-1], words.bounds[1:], self.shingle_words
        )
        magnitudes = np.zeros(len(hashes), np.uint8)
        magnitudes[concat_ranges(words.bounds[:-1], shingles.lengths)] = (
            lookup_magnitudes(shingles.values)
        )
        magnitudes[np.repeat(words.counts < self.shingle_words, words.counts)] = 0
        tables = [
            self._paragraphs(shard, words, hashes, magnitudes),
            self._runs(shard, words, hashes, magnitudes > 1),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def passage_spans(self, texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        """Convert each text's word ranges to code point spans, dropping ranges shorter than ``min_words``."""
        words = Words.split(texts)
        text_idx = np.repeat(np.arange(len(texts)), word_ranges.value_lengths())
        starts, ends = (
            words.bounds[text_idx] + field.to_numpy()
            for field in word_ranges.flatten().flatten()
        )
        ends = np.minimum(ends, words.bounds[text_idx + 1])
        is_long_enough = ends - starts >= self.min_words
        return words.spans(starts[is_long_enough], ends[is_long_enough])

    def _paragraphs(
        self, shard: pa.Table, words: Words, hashes: np.ndarray, magnitudes: np.ndarray
    ) -> pa.Table:
        """Return candidate lines and pasted passages, with their shingle sets and a 128-bit digest of each set."""
        line_breaks = np.flatnonzero(words.texts.values == ord("\n"))
        line_offsets = np.union1d(
            words.bounds, np.searchsorted(words.starts, line_breaks)
        )
        pasted = [
            self._pasted(words, line_offsets, magnitudes > level)
            for level in range(1, magnitudes.max(initial=0))
        ]
        candidate_ranges = np.hstack(
            [np.stack([line_offsets[:-1], line_offsets[1:]]), *pasted]
        )
        starts, ends = np.unique(
            self._mostly_shared(*candidate_ranges, magnitudes > 1), axis=1
        )
        sets = hash_shingles(hashes, starts, ends, self.shingle_words).as_sets()
        digests = pa.array(
            map(xxhash.xxh3_128_digest, sets.to_bytes().to_pylist()), pa.binary()
        )
        members = Ragged(sets.values.view(np.int64), sets.bounds)
        return _build_span_table(
            shard, words, starts, ends, set=digests, members=members.to_lists()
        )

    def _runs(
        self, shard: pa.Table, words: Words, hashes: np.ndarray, is_shared: np.ndarray
    ) -> pa.Table:
        """Return runs of shared shingles at least one window long. Every occurrence of a repeated window lies in one."""
        starts, ends = find_true_runs(is_shared)
        ends = ends + self.shingle_words - 1
        starts, ends = np.stack([starts, ends])[:, ends - starts >= self.window_words]
        run_hashes = Ragged(
            hashes.view(np.int64)[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        return _build_span_table(
            shard, words, starts, ends, hashes=run_hashes.to_lists()
        )

    def _mostly_shared(
        self, starts: np.ndarray, ends: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        """Keep ranges that have enough shared shingles to reach the threshold, or are shorter than one shingle."""
        shared_cumsum = lengths_to_offsets(is_shared)
        n_shingles = np.maximum(ends - starts - self.shingle_words + 1, 0)
        n_shared = shared_cumsum[starts + n_shingles] - shared_cumsum[starts]
        return np.stack([starts, ends])[
            :,
            n_shared * self.threshold.denominator
            >= n_shingles * self.threshold.numerator,
        ]

    def _pasted(
        self, words: Words, line_offsets: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        """Return long runs of shared shingles, either contiguous or merged across gaps, split at line breaks."""
        starts, ends = find_true_runs(is_shared)
        ends = ends + self.shingle_words - 1
        starts, ends = np.hstack(
            [
                np.stack([starts, ends]),
                *self._bridged(starts, ends, words.text_of(starts)),
            ]
        )
        starts, ends = np.stack([starts, ends])[:, ends - starts >= self.min_words]
        first_line = np.searchsorted(line_offsets, starts, side="right") - 1
        line_counts = np.searchsorted(line_offsets, ends) - first_line
        line_idx = concat_ranges(first_line, line_counts)
        starts = np.repeat(starts, line_counts)
        ends = np.repeat(ends, line_counts)
        return np.stack(
            [
                np.maximum(starts, line_offsets[line_idx]),
                np.minimum(ends, line_offsets[line_idx + 1]),
            ]
        )

    def _bridged(
        self, starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ranges formed by merging adjacent runs within a text, doubling the maximum gap on each iteration.

        The range on each side, combined with the gap, must meet the threshold fraction of shared words. This stops a
        common phrase near a passage from pulling unrelated words into it. A range too short to bridge either adjacent
        gap is treated as part of the gap.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        gap_cumsum = lengths_to_offsets(np.maximum(starts[1:] - ends[:-1], 0))
        # This score increases over a word range if and only if the fraction of its words in runs exceeds the threshold.
        start_score, end_score = (
            (denominator - numerator) * pos - denominator * gap_cumsum
            for pos in (starts, ends)
        )
        first = np.arange(len(starts))
        last = np.arange(len(starts))
        max_gap = 1
        while len(first) > 1:
            left, right = last[:-1], first[1:]
            gains, gap_cost = (
                end_score[last] - start_score[first],
                end_score[left] - start_score[right],
            )
            bridges_next, bridges_prev = (
                (text_idx[left] == text_idx[right]) & (gain >= gap_cost)
                for gain in (gains[:-1], gains[1:])
            )
            can_merge = (
                bridges_next & bridges_prev & (starts[right] - ends[left] <= max_gap)
            )
            keep = np.r_[bridges_next, False] | np.r_[False, bridges_prev]
            merge_starts, merge_ends = find_true_runs(can_merge)
            yield np.stack([starts[first[merge_starts]], ends[last[merge_ends]]])
            first = first[keep & np.r_[True, ~can_merge]]
            last = last[keep & np.r_[~can_merge, True]]
            max_gap = 2 * max_gap
