import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.decontamination import BLOCK_BYTES, decontaminate
from riskframe.llm.fm_index import NO_SYMBOL, FmIndex, suffix_array
from riskframe.llm.ragged import concat_ranges
from riskframe.sources.small_tables import create_local_table
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=200)
ITEM_SCHEMA = "item_id bigint, text string"


@settings(deadline=None)
@given(SYMBOL_LISTS, st.sampled_from([4, 2**30]))
def test_suffix_array_sorts_suffixes(symbols, alphabet_size):
    text = [*symbols, 0]
    assert suffix_array(np.array(text), alphabet_size).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    SYMBOL_LISTS, st.lists(st.integers(1, 4), min_size=1, max_size=5), st.integers(1, 9)
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_step):
    index = FmIndex.of(np.array(symbols), 5, sample_step)
    _, first, count = index.search(np.array([[NO_SYMBOL, *pattern]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(concat_ranges(first, count))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 900])
def test_hits_match_brute_force_ngram_search(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, n_words))
        for item_id, n_words in enumerate([30, 25, 10, 9, 2, 1, 40, 12, 11, 30, 15])
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (None, generate_text(99, 12)),
        (21, None),
        (22, "?!"),
        (23, "la " * 12),
        (0, "one"),
    ]
    excerpts = [
        " ".join((text or "").split()[rng.randint(0, 3) : rng.randint(8, 40)])
        for _, text in items * 4
    ]
    texts = [
        f"{generate_text(100 + i, i % 9 + 1)}, {excerpt}; {rng.choice(excerpts)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 20_000, items[2][1][:30], items[2][1][30:]]
    result_df = decontaminate(
        create_documents_df(spark, texts),
        create_local_table(spark, ITEM_SCHEMA, items),
        block_bytes=block_bytes,
    )
    actual = collect_sorted_by_id(
        result_df,
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
        "removed_spans",
        "kept_text",
    )
    for text, row in zip(texts, actual, strict=True):
        hit_mask, matched_ids = brute_force.find_contamination(text, items)
        words = list(
            brute_force.ALPHANUMERIC_WORD_PATTERN.finditer(
                brute_force.ascii_lower(text)
            )
        )
        spans = [
            (words[start].start(), words[end - 1].end())
            for start, end in brute_force.find_true_runs(hit_mask)
        ]
        assert row == (
            len(hit_mask),
            sum(hit_mask),
            any(hit_mask),
            matched_ids,
            spans,
            brute_force.without(text or "", spans),
        )


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    docs_df = (
        create_documents_df(
            spark, ["Ünï: WHAT is\n(two+two)? Four.", "so what is", "two two"]
        )
        .coalesce(1)
        .sort("doc_id")
    )
    result_df = decontaminate(
        docs_df,
        create_local_table(
            spark, "item_id string, text string", [("sum", "What is two + two?")]
        ),
    )
    expected = [("Ünï: )? Four.", ["sum"]), ("so what is", []), ("two two", [])]
    assert collect_sorted_by_id(result_df, "kept_text", "item_ids") == expected


def test_empty_benchmark_matches_nothing_and_plan_has_no_shuffle(spark):
    docs_df = create_local_table(spark, "doc_id int, text string", [(1, "some words")])
    result_df = decontaminate(docs_df, create_local_table(spark, ITEM_SCHEMA))
    assert collect_sorted_by_id(result_df, "n_words", "contaminated", "kept_text") == [
        (2, False, "some words")
    ]
    assert "Exchange" not in get_physical_plan(result_df)
