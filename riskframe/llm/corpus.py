"""Exact deduplication of a corpus, and corpus-wide frequency counts of shingles or other keys."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import DOC_ID, TEXT, text_digest, pack_rows, sanitize_text
from riskframe.llm.ragged import Ragged, run_offsets
from riskframe.llm.shards import SHARD_BYTES
from riskframe.operators.joins import lookup_join
from riskframe.session import shuffle_partition_count
from riskframe.sources.workspace import StageFn

DIGEST = "digest"
FIRST_ID = "first_id"
TEXT_ID = "text_id"

# Takes all keys of a shard and returns the bit length of each key's corpus-wide count (1 if it occurs only once).
Magnitudes = Callable[[np.ndarray], np.ndarray]

_BYTES_PER_ROW = 64
_MAX_ID = 2**63 - 1


def corpus_sort_keys() -> list[Column]:
    """Return two numeric sort keys for distinct texts: the smallest ``doc_id`` (nulls last), then a SHA-256 prefix."""
    digest_prefix = F.conv(F.hex(F.substring(DIGEST, 1, 7)), 16, 10)
    return [
        F.coalesce(FIRST_ID, F.lit(_MAX_ID)).alias("rank"),
        digest_prefix.cast("bigint").alias("tie"),
    ]


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack ``docs``, keeping ``doc_id`` as a column, and join ``results``, which must have one row per ``digest``."""
    return lookup_join(
        pack_rows(docs, doc_id=F.col(DOC_ID), digest=text_digest(sanitize_text())),
        results,
        [DIGEST],
    )


@dataclass(frozen=True)
class Corpus:
    """A materialized table of distinct texts, so that exact duplicates are processed only once.

    Attributes:
        texts: Each ``text`` with its ``digest``, its smallest ``doc_id`` as ``first_id``, and a unique ``text_id``.
        shards: Number of shards the texts are hash-partitioned into.
    """

    texts: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, stage: StageFn) -> "Corpus":
        """Build a corpus by deduplicating ``docs`` on text, with map-side partial aggregation."""
        distinct_texts = docs.groupBy(sanitize_text().alias(TEXT)).agg(
            F.min(DOC_ID).cast("bigint").alias(FIRST_ID)
        )
        metadata_cols = {
            DIGEST: text_digest(F.col(TEXT)),
            TEXT_ID: F.monotonically_increasing_id(),
            "n_bytes": F.octet_length(TEXT),
        }
        texts = stage(distinct_texts.withColumns(metadata_cols))
        total_bytes = (
            texts.agg(F.sum(F.col("n_bytes") + _BYTES_PER_ROW)).first()[0] or 0
        )
        return cls(
            texts,
            max(
                math.ceil(total_bytes / SHARD_BYTES),
                shuffle_partition_count(docs.sparkSession),
            ),
        )

    def map_with_counts(
        self,
        key_fn: Callable[[pa.ChunkedArray], np.ndarray],
        map_fn: Callable[[pa.Table, Magnitudes], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit keys that ``key_fn`` extracts, then apply ``map_fn`` to each shard and its count lookup.

        A shard has ``text``, ``text_id``, and ``rank`` and ``tie`` from :func:`corpus_sort_keys`. Each shard shuffles
        partial counts of its distinct keys to hash buckets, which sum them and return one byte per key. Even a hot key
        therefore costs only one entry per shard, and nothing is broadcast.

        Keys are truncated to 32 bits within a bucket, and the few that collide share a combined count. A count is never
        an underestimate and is consistent across shards. Use counts to prune candidates, never to confirm a match.
        """
        num_buckets = self.shards

        def to_slots(keys: np.ndarray) -> np.ndarray:
            return keys % np.uint64(num_buckets << 32)

        def count_shard_keys(shard: pa.Table) -> pa.Table:
            unique_slots, counts = np.unique(
                to_slots(key_fn(shard[TEXT])), return_counts=True
            )
            bucket_ids = (unique_slots >> np.uint64(32)).astype(np.int64)
            offsets = run_offsets(bucket_ids)
            return pa.table(
                {
                    "bucket": bucket_ids[offsets[:-1]],
                    "sender": np.full(len(offsets) - 1, shard["shard"][0].as_py()),
                    "keys": Ragged(unique_slots.astype(np.uint32), offsets).to_bytes(),
                    "counts": Ragged(counts.astype(np.uint32), offsets).to_bytes(),
                }
            )

        def merge_bucket_counts(partial_counts: pa.Table) -> pa.Table:
            keys, counts = (
                Ragged.of_bytes(partial_counts[name], np.uint32)
                for name in ("keys", "counts")
            )
            _, inverse = np.unique(keys.values, return_inverse=True)
            _, bit_lengths = np.frexp(np.bincount(inverse, counts.values))
            magnitudes = Ragged(bit_lengths.astype(np.uint8)[inverse], keys.bounds)
            return partial_counts.select(["bucket", "sender"]).append_column(
                "magnitudes", magnitudes.to_bytes()
            )

        def map_shard(shard: pa.Table, merged_counts: pa.Table) -> pa.Table:
            magnitudes = Ragged.of_bytes(
                merged_counts.sort_by("bucket")["magnitudes"]
            ).values
            return map_fn(
                shard,
                lambda keys: magnitudes[
                    np.unique(to_slots(keys), return_inverse=True)[1]
                ],
            )

        shard_id = F.pmod(F.xxhash64(DIGEST), F.lit(self.shards)).alias("shard")
        shards = self.texts.select(
            shard_id, TEXT, TEXT_ID, *corpus_sort_keys()
        ).groupBy("shard")
        partial_df = shards.applyInArrow(
            count_shard_keys, "bucket bigint, sender bigint, keys binary, counts binary"
        )
        merged_df = partial_df.groupBy("bucket").applyInArrow(
            merge_bucket_counts, "bucket bigint, sender bigint, magnitudes binary"
        )
        return shards.cogroup(merged_df.groupBy("sender")).applyInArrow(
            map_shard, schema
        )
