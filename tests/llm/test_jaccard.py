import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, local_components
from riskframe.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    with_near_duplicate_groups,
)
from riskframe.llm.overlaps import overlap_counts
from riskframe.llm.ragged import Ragged
from riskframe.llm.set_join import MAX_SETS_PER_BLOCK, SetSimilarityJoin
from riskframe.sources.small_tables import create_local_table
from riskframe.sources.workspace import scratch_tables
from tests.helpers import collect_sorted_rows, session_settings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    replace_random_words,
    create_documents_df_with_ids,
    generate_text,
)


def _generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold, a chain, a shared template, exact duplicates and edge cases."""
    base = generate_text(1, 120)
    chain = generate_text(2, 400).split()
    template = generate_text(3, 90)
    long_text = generate_text(4, 30_000)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(120)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{template} {generate_text(seed, seed % 30 + 1)}" for seed in range(100, 160)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two\tthree",
        base.replace("ka", "KA"),
        long_text,
        replace_random_words(long_text, 0, 200),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_overlap_counts_include_rare_and_frequent_elements():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(20), 12) + rng.sample(range(20, 3000), 40))
        for _ in range(150)
    ]
    left, right = (
        Ragged.of_lists(pa.array(list(map(sorted, block))))
        for block in (sets[:80], sets[80:])
    )
    assert overlap_counts(left, right).tolist() == [
        [len(a & b) for b in sets[80:]] for a in sets[:80]
    ]
    assert overlap_counts(left, left).tolist() == [
        [len(a & b) for b in sets[:80]] for a in sets[:80]
    ]


def test_connected_components_handle_chains_stars_and_cycles(spark, small_slices):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((node, 499) for node in range(200, 499)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    edges += [(rng.randrange(70, 200), rng.randrange(70, 200)) for _ in range(80)]
    expected = brute_force.components(500, edges)
    assert local_components(500, *np.array(edges).T).tolist() == expected
    with scratch_tables(spark) as stage:
        actual = collect_sorted_rows(
            connected_components(
                create_local_table(spark, "a bigint, b bigint", edges), stage
            )
        )
    assert actual == [
        (node, label) for node, label in enumerate(expected) if node != label
    ]


@pytest.mark.parametrize("block_sets", [MAX_SETS_PER_BLOCK, 12])
def test_groups_match_all_pairs_comparison(spark, block_sets):
    texts = _generate_near_duplicate_texts()
    shingle_sets = list(map(brute_force.shingle_set, texts))
    expected = brute_force.components(
        len(texts), brute_force.similar_pairs(shingle_sets)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        grouped_df = with_near_duplicate_groups(
            create_documents_df(spark, texts), block_sets=block_sets
        )
    assert collect_sorted_by_id(grouped_df, "n_shingles", "component_id") == list(
        zip(map(len, shingle_sets), expected, strict=True)
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_near_duplicate_pairs_among_distinct_texts(spark, threshold):
    texts = list(dict.fromkeys(_generate_near_duplicate_texts()))
    expected = brute_force.similar_pairs(
        list(map(brute_force.shingle_set, texts)), threshold
    )
    pairs_df = find_near_duplicate_pairs(
        create_documents_df(spark, texts), float(threshold), block_sets=12
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    assert collect_sorted_by_id(
        with_near_duplicate_groups(create_documents_df(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, replace_random_words(first, 0, 1)),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs_df = create_documents_df_with_ids(spark, [*rows, (8, ""), (9, None)])
    expected = [(None, third), *sorted([(5, first), (5, second)]), (8, ""), (9, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == expected
    groups = collect_sorted_rows(
        with_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 9),
    ]


def test_large_cluster_is_connected_without_comparing_all_block_pairs(
    spark, small_slices, monkeypatch
):
    row_counts = []
    original_multiply = SetSimilarityJoin._multiply

    def multiply_spy(self, candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_multiply(self, candidates_df, *args)

    monkeypatch.setattr(SetSimilarityJoin, "_multiply", multiply_spy)
    members = F.array_remove(
        F.sequence(F.lit(0).cast("bigint"), F.lit(50)), F.col("id") % 50
    )
    cluster_df = spark.range(3000).withColumns(
        {"size": F.lit(50), "members": members, "keys": F.slice(members, 1, 11)}
    )
    with scratch_tables(spark) as stage:
        components_df = SetSimilarityJoin(
            stage(cluster_df), Fraction(4, 5), stage, block_sets=30
        ).components()
        assert collect_sorted_rows(components_df.groupBy("component").count()) == [
            (0, 2999)
        ]
    assert sum(row_counts) < 4 * 3000
