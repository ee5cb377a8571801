"""Detect and remove benchmark text in training documents, using one FM-index per shard.

Only A-Z are lowercased, and every non-alphanumeric ASCII character is a word separator. A *window* is an n-gram of
``window_words`` consecutive words from a benchmark item, or the entire item if it is shorter but has at least one word.
Words are compared exactly, not by hash. Documents are only shuffled if the benchmark spans multiple blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import (
    TEXT,
    text_digest,
    pack_rows,
    unpack_rows,
    sanitize_text,
)
from riskframe.llm.fm_index import NO_SYMBOL, FmIndex
from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    flat,
    list_array,
    concat_ranges,
    struct_array,
    find_true_runs,
)
from riskframe.llm.shards import apply_arrow_kernel
from riskframe.llm.spans import SPANS_TYPE, replace_spans
from riskframe.llm.words import NOT_ALPHANUMERIC, Words
from riskframe.operators.joins import lookup_join, union_all
from riskframe.operators.ordered import OrderedGroups
from riskframe.sources.workspace import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
ITEM_ID = "item_id"

_BYTES_PER_ITEM = 32
# In a shard's index, this symbol is both the document terminator and the placeholder for out-of-vocabulary words.
_OTHER = 1


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every word in ``docs`` that is covered by a matching window from ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted ids of the items with a matching window),
    ``removed_spans`` (maximal runs of matched words, in code points) and ``kept_text`` (the text without those spans).

    Null text is treated as empty in both inputs. Duplicate items count once. An item with a null id still flags words,
    but is omitted from ``item_ids``. Items are sent to the tasks in blocks of at most ``block_bytes`` plus one item,
    and each block requires one pass over the documents.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    id_type = benchmark.schema[ITEM_ID].dataType.simpleString()

    def scan_block(windows: _Windows, known_hits: Column) -> Column:
        result_type = f"struct<n_words: bigint, hit_words: array<int>, item_ids: array<{id_type}>, spans: {SPANS_TYPE}>"
        return apply_arrow_kernel(windows.scan, result_type, F.col(TEXT), known_hits)

    blocks = (
        _Windows.of(items, window_words)
        for items in _iter_item_blocks(benchmark, block_bytes)
    )
    final_pass_block = next(blocks)
    no_hits = F.array().cast("array<int>")
    packed_df = pack_rows(
        docs, text=sanitize_text(), digest=text_digest(sanitize_text())
    )
    scans = (
        packed_df.select("digest", scan_block(windows, no_hits).alias("found"))
        for windows in blocks
    )
    if prior_hits := [
        materialize(df.where("size(found.hit_words) > 0").dropDuplicates(["digest"]))
        for df in scans
    ]:
        agg_exprs = [
            F.flatten(F.collect_list(f"found.{name}")).alias(name)
            for name in ("hit_words", "item_ids")
        ]
        packed_df = lookup_join(
            packed_df,
            union_all(prior_hits).groupBy("digest").agg(*agg_exprs),
            ["digest"],
        )
    else:
        packed_df = packed_df.withColumns({"hit_words": no_hits, "item_ids": F.array()})
    packed_df, result = packed_df.withColumn(
        "found", scan_block(final_pass_block, F.col("hit_words"))
    ), F.col("found")
    return unpack_rows(
        packed_df,
        n_words=result["n_words"],
        n_hit=F.size(result["hit_words"]).cast("bigint"),
        contaminated=F.size(result["hit_words"]) > 0,
        item_ids=F.sort_array(
            F.array_compact(
                F.array_union(result["item_ids"], F.coalesce("item_ids", F.array()))
            )
        ),
        removed_spans=result["spans"],
        kept_text=replace_spans(F.col(TEXT), result["spans"]),
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in blocks, split by cumulative size. Always yields at least one block."""
    items = benchmark.select(ITEM_ID, sanitize_text().alias(TEXT)).distinct()
    item_bytes = (
        F.octet_length(F.concat_ws("", TEXT, F.col(ITEM_ID).cast("string")))
        + _BYTES_PER_ITEM
    )
    running_totals = (
        OrderedGroups.of(items, [], [F.xxhash64(ITEM_ID, TEXT)])
        .accumulate({"bytes": item_bytes})
        .rows
    )
    block_col = F.floor((F.col("bytes_running") - item_bytes) / block_bytes)
    items = materialize(running_totals.select(ITEM_ID, TEXT, block_col.alias("block")))
    for block_id in sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]:
        yield items.where(F.col("block") == block_id).toArrow()


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of one benchmark block, one per row of ``symbols``, and the ``items`` containing each.

    A word's symbol is derived from its index in ``vocabulary``. Items are stored as indices into ``item_ids``.
    """

    vocabulary: pa.Array
    symbols: np.ndarray
    items: Ragged
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = Words.split(items[TEXT], NOT_ALPHANUMERIC)
        window_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(items.num_rows), window_counts)
        window_ends = concat_ranges(words.bounds[1:] - window_counts + 1, window_counts)
        symbols = np.full((len(window_ends), window_words), NO_SYMBOL, np.int32)
        for column in range(window_words):
            word_indices = window_ends - window_words + column
            in_item = word_indices >= words.bounds[item_indices]
            symbols[in_item, column] = words.ids[word_indices[in_item]] + _OTHER + 1
        unique_windows, inverse, counts = np.unique(
            symbols, axis=0, return_inverse=True, return_counts=True
        )
        items_by_window = Ragged(
            item_indices[np.argsort(inverse)], lengths_to_offsets(counts)
        ).as_sets()
        return cls(
            words.vocabulary, unique_windows, items_by_window, flat(items[ITEM_ID])
        )

    def scan(self, texts: pa.Array, known_hits: pa.Array) -> pa.Array:
        """Index a shard and search for every window. ``known_hits`` holds word indices matched by other blocks, per text."""
        words = Words.split(texts, NOT_ALPHANUMERIC)
        window_ids, match_starts = self._occurrences(words)
        lengths = np.count_nonzero(self.symbols[window_ids] != NO_SYMBOL, axis=1)
        prior_hits = Ragged.of_lists(known_hits)
        is_hit = np.zeros(len(words.ids), bool)
        is_hit[concat_ranges(match_starts, lengths)] = is_hit[
            words.bounds[prior_hits.rows] + prior_hits.values
        ] = True
        hits = np.flatnonzero(is_hit)
        return struct_array(
            n_words=words.counts,
            hit_words=Ragged(
                hits - words.bounds[words.text_of(hits)],
                np.searchsorted(hits, words.bounds),
            ).to_lists(),
            item_ids=self._items_by_text(
                window_ids, words.text_of(match_starts), len(texts)
            ),
            spans=words.spans(*find_true_runs(is_hit, words.bounds)),
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and starting word index of every match."""
        vocab_indices = (
            pc.index_in(words.vocabulary, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.insert(
            (vocab_indices + _OTHER + 1)[words.ids], words.bounds[1:], _OTHER
        )
        index = FmIndex.of(symbols, len(self.vocabulary) + _OTHER + 1)
        window_ids, range_starts, counts = index.search(self.symbols)
        positions = index.locate(concat_ranges(range_starts, counts))
        document_ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
        return np.repeat(window_ids, counts), positions - np.searchsorted(
            document_ends, positions
        )

    def _items_by_text(
        self, window_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> pa.Array:
        matches = Ragged(
            window_ids[np.argsort(text_indices)],
            lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)),
        ).as_sets()
        items = [np.empty(0, np.int64)] * n_texts
        for text_index in np.flatnonzero(matches.lengths):
            items[text_index] = np.unique(
                self.items.take(
                    matches.between(text_index, text_index + 1).values
                ).values
            )
        return list_array(
            self.item_ids.take(np.concatenate(items)),
            lengths_to_offsets(list(map(len, items))),
        )
