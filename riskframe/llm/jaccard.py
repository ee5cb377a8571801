"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets.

Only A-Z are lowercased, and words are split on whitespace. A text shorter than one shingle is treated as a single
shingle. A text that is null or has no words yields an empty set and matches nothing, not even its exact duplicates.
Shingles are compared by their 64-bit hashes.

Overlaps are the product of the document-by-shingle incidence matrix with its transpose (see ``set_join``). The matrix is
first pruned with bounds derived from set sizes, which lose no matches. At threshold ``t``, a set of ``n`` shingles must
share ``ceil(t n)`` with any match, so shingles unique to one text are dropped, as are texts with too few shared shingles.
Prefix filtering then applies: two matching sets must overlap within the rarest ``n - ceil(t n) + 1`` shingles of each.
Only these prefixes determine which blocks are multiplied, so boilerplate generates no candidate pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier
from riskframe.llm.corpus import (
    DIGEST,
    FIRST_ID,
    TEXT_ID,
    Corpus,
    Magnitudes,
    corpus_sort_keys,
    join_text_results,
)
from riskframe.llm.documents import (
    DOC_ID,
    TEXT,
    WORD_PATTERN,
    text_digest,
    pack_rows,
    unpack_rows,
    sanitize_text,
)
from riskframe.llm.ragged import Ragged, concat_ranges
from riskframe.llm.set_join import (
    MAX_SETS_PER_BLOCK,
    SIMILARITY_THRESHOLD,
    SetSimilarityJoin,
    as_fraction,
)
from riskframe.llm.words import SHINGLE_WORDS, Words, hash_shingles
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import top_n_per_group
from riskframe.sources.workspace import materialize, scratch_tables


def with_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Rows are matched on text only, so rows that share a ``doc_id`` may end up in different groups. Rows with a null
    ``doc_id`` are matched as usual; ``component_id`` is null only if every ``doc_id`` in the group is null.
    """
    joined_df = join_text_results(
        docs, _cluster_texts(docs, threshold, shingle_words, block_sets)
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col(DOC_ID)
    )
    return unpack_rows(
        joined_df, n_shingles=F.col("n_shingles"), component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Keep one row per near-duplicate group, plus all rows that have no words.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by the SHA-256 of the text, then by the
    remaining columns cast to string. Identical rows are deduplicated to one.
    """
    representatives = (
        _cluster_texts(docs, threshold, shingle_words, block_sets)
        .where("is_leader")
        .select(DIGEST)
    )
    has_words = sanitize_text().rlike(WORD_PATTERN)
    tiebreaker = F.struct(
        *(
            docs[name]
            for name in map(quote_identifier, docs.columns)
            if name != quote_identifier(TEXT)
        )
    ).cast("string")
    packed_df = pack_rows(
        docs.where(has_words),
        digest=text_digest(sanitize_text()),
        doc_id=F.col(DOC_ID),
        others=tiebreaker,
    )
    deduped_df = top_n_per_group(
        packed_df, [DIGEST], [F.col(DOC_ID).asc_nulls_last(), "others"], 1, "copy"
    )
    return unpack_rows(deduped_df.join(representatives, DIGEST, "left_semi")).union(
        docs.where(~has_words)
    )


def find_near_duplicate_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return each near-duplicate pair of distinct texts once, as ``left_id``, ``right_id`` and ``similarity``.

    A text is identified by its smallest ``doc_id``, so exact duplicates add no rows. A cluster of ``n`` near duplicates
    can still produce up to ``n (n - 1) / 2`` pairs; :func:`with_near_duplicate_groups` avoids that cost.
    """
    with scratch_tables(docs.sparkSession) as stage:
        corpus = Corpus.of(docs, stage)
        exact_threshold = as_fraction(threshold)
        pairs = stage(
            SetSimilarityJoin(
                stage(_build_incidence_rows(corpus, exact_threshold, shingle_words)),
                exact_threshold,
                stage,
                block_sets,
            ).links()
        )
        for side in ("left", "right"):
            id_lookup = corpus.texts.select(
                F.col(TEXT_ID).alias(side), F.col(FIRST_ID).alias(f"{side}_id")
            )
            pairs = lookup_join(pairs, id_lookup, [side])
        sorted_ids = F.array_sort(F.array("left_id", "right_id"))
        return materialize(
            pairs.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "similarity",
            )
        )


def _cluster_texts(
    docs: DataFrame, threshold: float, shingle_words: int, block_sets: int
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``is_leader`` (marks the group's representative) per ``digest``."""
    with scratch_tables(docs.sparkSession) as stage:
        corpus = Corpus.of(docs, stage)
        exact_threshold = as_fraction(threshold)
        sets = stage(_build_incidence_rows(corpus, exact_threshold, shingle_words))
        components = SetSimilarityJoin(
            sets, exact_threshold, stage, block_sets
        ).components()
        texts = (
            corpus.texts.withColumnRenamed(TEXT_ID, "id")
            .join(sets, "id")
            .join(components, "id", "left")
        )
        texts = stage(
            texts.select(
                DIGEST,
                FIRST_ID,
                "size",
                F.coalesce("component", "id").alias("component"),
            )
        )
        representatives = texts.groupBy("component").agg(
            F.min(F.struct(*corpus_sort_keys(), DIGEST, FIRST_ID)).alias("leader")
        )
        groups = lookup_join(texts, representatives, ["component"]).select(
            DIGEST,
            F.col("size").alias("n_shingles"),
            F.col("leader")[FIRST_ID].alias("component_id"),
            (F.col("leader")[DIGEST] == F.col(DIGEST)).alias("is_leader"),
        )
        return materialize(groups)


def _build_incidence_rows(
    corpus: Corpus, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each text's set ``size`` and, if it can match, its shared shingles with the rarest as prefix ``keys``."""
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def build_shingle_sets(texts: pa.ChunkedArray) -> Ragged:
        words = Words.split(texts)
        return hash_shingles(
            words.hashes(), words.bounds[:-1], words.bounds[1:], shingle_words
        ).as_sets()

    def prune_shard(shard: pa.Table, get_magnitudes: Magnitudes) -> pa.Table:
        sets = build_shingle_sets(shard[TEXT])
        magnitudes = get_magnitudes(sets.values)
        min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
        prefix_lengths = sets.where(magnitudes > 1).lengths - min_overlap + 1
        keep_mask = (magnitudes > 1) & np.repeat(prefix_lengths > 0, sets.lengths)
        members = Ragged(sets.values.view(np.int64), sets.bounds).where(keep_mask)
        rarest_first = Ragged(
            members.values[np.lexsort([magnitudes[keep_mask], members.rows])],
            members.bounds,
        )
        prefix_keys = rarest_first.where(
            concat_ranges(0, members.lengths) < prefix_lengths[members.rows]
        )
        columns = [
            shard[TEXT_ID],
            sets.lengths,
            members.to_lists(),
            prefix_keys.to_lists(),
        ]
        return pa.table(columns, ["id", "size", "members", "keys"])

    schema = "id bigint, size bigint, members array<bigint>, keys array<bigint>"
    return corpus.map_with_counts(
        lambda texts: build_shingle_sets(texts).values, prune_shard, schema
    )
