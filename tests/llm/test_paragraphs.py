import numpy as np
import pytest

from riskframe.llm.minhash import MAX_HASHES, Banding
from riskframe.llm.paragraphs import remove_repeated_passages
from riskframe.llm.ragged import Ragged
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    create_documents_df,
    create_documents_df_with_ids,
    generate_text,
)


def test_tuned_banding_meets_recall_at_threshold_and_rarely_matches_dissimilar_pairs():
    banding = Banding.tuned(0.8, 0.999)
    assert banding.bands * banding.rows <= MAX_HASHES
    shingle_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 50))

    # Return the LSH collision rate for pairs of sets that each have `own` unshared elements.
    def collisions(own: int) -> float:
        sides = [
            Ragged(side.ravel(), np.arange(4001) * (50 - own))
            for side in (shingle_hashes[:, own:], shingle_hashes[:, :-own])
        ]
        left_keys, right_keys = (
            np.array(banding.keys(side.to_lists()).to_pylist()) for side in sides
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collisions(own=5) >= 0.997
    assert collisions(own=20) < 0.02
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, max_hashes=8)


@pytest.mark.parametrize("block_sets", [500, 8])
def test_removed_paragraphs_match_brute_force(spark, block_sets):
    base_texts = [generate_text(seed, 45) for seed in range(3)]
    variants = [
        f"{base_texts[seed % 3]} {generate_text(1000 + seed, 5 + seed % 9)}"
        for seed in range(150)
    ]
    lines = [
        variants[i // 2] if i % 2 else generate_text(2000 + i, 60) for i in range(300)
    ]
    labels = brute_force.components(
        300, brute_force.similar_pairs(list(map(brute_force.shingle_set, lines)))
    )
    expected_lines = [
        line if label == i else ""
        for i, (line, label) in enumerate(zip(lines, labels, strict=True))
    ]
    assert 10 < expected_lines.count("") < 140

    def build_texts(doc_lines: list[str]) -> list[str]:
        return ["\n".join(doc_lines[start : start + 6]) for start in range(0, 300, 6)]

    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, build_texts(lines)), block_sets=block_sets
    )
    assert collect_sorted_by_id(cleaned_df, "kept_text") == build_texts(expected_lines)


def test_removes_duplicate_passages_and_keeps_short_boilerplate(spark):
    passage = generate_text(1, 51)
    multiline_passage = generate_text(2, 60, line_words=7)
    footer = generate_text(3, 30)
    long_passage = generate_text(4, 40_000, 80)
    contexts = [
        (generate_text(10 + i, 70), generate_text(20 + i, 70)) for i in range(7)
    ]
    insertions = [
        passage,
        passage,
        multiline_passage,
        multiline_passage,
        footer,
        footer,
        long_passage,
    ]
    texts = [
        f"{prefix} {insertion} {suffix}\n{footer}"
        for (prefix, suffix), insertion in zip(contexts, insertions, strict=True)
    ]
    repeated_passage = generate_text(5, 55)
    texts += [
        long_passage,
        f"{repeated_passage} and then {repeated_passage} {generate_text(6, 90)}",
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts)),
        "removed_spans",
        "kept_text",
    )
    removed_passages = [
        [text[start:end] for start, end in spans]
        for text, (spans, _) in zip(texts, actual, strict=True)
    ]
    assert removed_passages == [
        [],
        [passage],
        [],
        [multiline_passage],
        [],
        [],
        [],
        [long_passage],
        [repeated_passage],
    ]
    assert all(
        kept_text == brute_force.without(text, spans)
        for text, (spans, kept_text) in zip(texts, actual, strict=True)
    )
    assert actual[-1][1].startswith(repeated_passage)


@pytest.mark.parametrize("line_words", [60, 7])
def test_removes_quote_from_source_with_near_duplicates(spark, line_words):
    source_words = generate_text(1, 200).split()
    near_duplicate = " ".join([*source_words[:-1], "changed"])
    quote = "\n".join(
        " ".join(source_words[70:130][start : start + line_words])
        for start in range(0, 60, line_words)
    )
    prefix = generate_text(2, 70)
    suffix = generate_text(3, 70)
    docs_df = create_documents_df(
        spark, [" ".join(source_words), near_duplicate, f"{prefix} {quote} {suffix}"]
    )
    assert collect_sorted_by_id(remove_repeated_passages(docs_df), "kept_text") == [
        " ".join(source_words),
        "",
        f"{prefix}  {suffix}",
    ]


def test_removes_edited_inline_passages_that_meet_similarity_threshold(spark):
    # Each case is (passage length in words, edits). An edit (start, end, count) replaces words[start:end] with `count` new words.
    cases = [
        (90, [(44, 45, 1)]),
        (90, [(44, 45, 0)]),
        (90, [(45, 45, 8)]),
        (60, [(47, 48, 1)]),
        (140, [(93, 94, 1), (46, 47, 1)]),
        (90, [(60, 61, 1), (30, 31, 1)]),
    ]
    texts, expected, is_similar = [], [], []
    for i, (length, edits) in enumerate(cases):
        passage = generate_text(i, length)
        words = passage.split()
        for start, end, count in edits:
            words[start:end] = [f"new{i}x{start + offset}" for offset in range(count)]
        edited_passage = " ".join(words)
        is_similar.append(
            bool(
                brute_force.similar_pairs(
                    list(map(brute_force.shingle_set, [passage, edited_passage]))
                )
            )
        )
        prefix = generate_text(100 + i, 70)
        suffix = f"{generate_text(200 + i, 4)} {generate_text(99, 5)} {generate_text(300 + i, 70)}"
        source_text = (
            f"{generate_text(400 + i, 70)} {passage} {generate_text(500 + i, 70)}"
        )
        texts += [source_text, f"{prefix} {edited_passage} {suffix}"]
        expected += [
            source_text,
            f"{prefix}  {suffix}" if is_similar[-1] else texts[-1],
        ]
    assert is_similar == [True] * 5 + [False]
    assert (
        collect_sorted_by_id(
            remove_repeated_passages(create_documents_df(spark, texts)), "kept_text"
        )
        == expected
    )


def test_removes_consecutive_repeats_only_for_full_passages(spark):
    passage = generate_text(1, 55)
    repeated_phrase = " ".join([generate_text(2, 3)] * 30)
    docs_df = create_documents_df(spark, [" ".join([passage] * 3), repeated_phrase])
    assert collect_sorted_by_id(remove_repeated_passages(docs_df), "kept_text") == [
        f"{passage} ",
        repeated_phrase,
    ]


def test_empties_duplicate_documents_unless_short_or_identical_rows(spark):
    text = generate_text(1, 50, line_words=20)
    docs_df = create_documents_df_with_ids(
        spark,
        [
            (None, text),
            (2, text),
            (2, text),
            (3, text),
            (4, "a short one"),
            (5, "a short one"),
        ],
    )
    expected = [
        (None, ""),
        (2, text),
        (2, text),
        (3, ""),
        (4, "a short one"),
        (5, "a short one"),
    ]
    assert (
        collect_sorted_rows(remove_repeated_passages(docs_df), "doc_id", "kept_text")
        == expected
    )


def test_min_words_of_one_keeps_only_first_occurrence_of_each_line(spark):
    docs_df = create_documents_df(
        spark, ["Home\nfirst page", "HOME\nsecond page\nhome"]
    )
    assert collect_sorted_by_id(
        remove_repeated_passages(docs_df, min_words=1), "kept_text"
    ) == ["Home\nfirst page", "\nsecond page\n"]
