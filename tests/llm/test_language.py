from itertools import pairwise, product

import numpy as np
import pytest

from riskframe.llm.crf import forward_backward
from riskframe.llm.language import LanguageTrainingConfig, fit_language_model
from riskframe.sources.small_tables import create_local_table
from tests.llm.made_up import collect_sorted_by_id, create_documents_df, generate_text

# Syllables for three synthetic languages. The first two partially overlap.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ka", "lo", "mi", "ne", "su", "tra"),
    "bb": ("ka", "lo", "sch", "ung", "ö", "ber"),
    "cc": ("да", "ни", "ко", "ст", "ве", "ль"),
}


def _create_labelled_df(spark):
    rows = [
        (generate_text(seed, 200, syllables=syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(30)
    ]
    return create_local_table(
        spark,
        "text string, lang string",
        [*rows, (None, "dd"), ("123", "ee"), ("kalo", None)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(_create_labelled_df(spark))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 8, 9, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, positions = list(product(range(3), repeat=end - start)), range(
            start, end
        )
        weights = np.exp(
            [
                scores[positions, path].sum()
                + sum(map(transitions.item, pairwise(path)))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = forward_backward(scores, bounds, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.steps == pytest.approx(transition_counts)


def test_identifies_language_spans_in_unseen_code_switched_text(spark, model):
    span_langs = ["aa", "bb", "cc", "aa", "cc", "bb"] * 10
    segments = [
        generate_text(500 + i, 15, syllables=SYLLABLES_BY_LANGUAGE[lang]).title() + ". "
        for i, lang in enumerate(span_langs)
    ]
    char_labels = [
        lang
        for lang, segment in zip(span_langs, segments, strict=True)
        for _ in segment
    ]
    ((spans, score),) = collect_sorted_by_id(
        model.identify(create_documents_df(spark, ["".join(segments)])),
        "lang_spans",
        "score",
    )
    assert [span.lang for span in spans] == span_langs
    assert (
        np.mean(
            [
                char_labels[i] == span.lang
                for span in spans
                for i in range(span.start, span.end)
            ]
        )
        > 0.98
    )
    assert score == pytest.approx(1 / 3, abs=0.02)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    long_text = f"{generate_text(1, 20_000, syllables=SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 60_000, syllables=SYLLABLES_BY_LANGUAGE['bb'])}"
    texts = [long_text, "ль" * 100_000, "語", None, "", "12 + 3 😀", "́"]
    mixed, one_word, unseen, *no_letters = collect_sorted_by_id(
        model.identify(create_documents_df(spark, texts)), "lang_pred", "score"
    )
    assert mixed == ("bb", pytest.approx(0.75, abs=0.01))
    assert one_word == ("cc", pytest.approx(1))
    assert unseen[0] in SYLLABLES_BY_LANGUAGE and 0 < unseen[1] <= 1
    assert no_letters == [("und", 0.0)] * 4


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted_model = fit_language_model(
        _create_labelled_df(spark)
        .union(_create_labelled_df(spark).limit(9))
        .repartition(5)
    )
    assert refitted_model.languages == model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    untrained_model = fit_language_model(
        _create_labelled_df(spark).where("lang IS NULL")
    )
    assert collect_sorted_by_id(
        untrained_model.identify(create_documents_df(spark, ["kalo mine"])),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            _create_labelled_df(spark), LanguageTrainingConfig(max_languages=2)
        )
