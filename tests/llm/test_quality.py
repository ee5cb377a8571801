import re

from pyspark.sql import functions as F

from riskframe.llm.quality import (
    RULES,
    Rule,
    RuleProfile,
    apply_cascade,
    assess_quality,
    order_rules,
    profile_rules,
)
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text(0, 120, line_words=30)

# One synthetic text per rule, constructed to fail only that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 20)] * 4),
    "odd_word_length": generate_text(3, 80).replace(" ", "abcdefgh "),
    "many_symbols": generate_text(4, 80).replace(" ", "# "),
    "duplicate_lines": CLEAN_TEXT + "\nagain" * 8,
    "few_letters": " ".join(str(1000 + number) for number in range(80)),
    "shouting": generate_text(5, 80).upper(),
    "insults": f"{CLEAN_TEXT} You Idiot, you moron.",
}


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c x a b c",
        " \n \na\na \na",
        generate_text(6, 60_000, 7),
    ]
    metrics_df = apply_cascade(
        create_documents_df(spark, texts), [], report=BASIC_METRICS
    )
    assert collect_sorted_by_id(metrics_df, *BASIC_METRICS) == list(
        map(brute_force.basic_text_stats, texts)
    )


def test_each_rule_rejects_its_violation_regardless_of_rule_order(spark):
    docs = create_documents_df(
        spark,
        [
            CLEAN_TEXT,
            generate_text(7, 50),
            f"{CLEAN_TEXT} trash, trash and idiotic clowning",
            *LOW_QUALITY_TEXTS.values(),
        ],
    )
    expected = [(True, None)] * 3 + [(False, name) for name in LOW_QUALITY_TEXTS]
    for assessed_df in (
        apply_cascade(docs, RULES),
        apply_cascade(docs, RULES[::-1], BASIC_METRICS),
        assess_quality(docs),
    ):
        assert collect_sorted_by_id(assessed_df, "kept", "rejected_by") == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    fails_on_short_texts = Rule(
        "fragile", lambda metrics: F.assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    assessed_df = apply_cascade(
        create_documents_df(spark, [None, "short", CLEAN_TEXT]),
        [RULES[0], fails_on_short_texts],
    )
    assert collect_sorted_by_id(assessed_df, "kept") == [False, False, True]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rule_stats = {
        "slow": (9, {1, 2, 3, 4}),
        "idle": (2, set()),
        "twin": (1.1, {1, 2}),
        "quick": (1, {1, 2}),
    }
    profiles = [
        RuleProfile(Rule(name, None), seconds, frozenset(rejected_rows))
        for name, (seconds, rejected_rows) in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "quick",
        "slow",
        "twin",
        "idle",
    ]


def test_profiling_measures_cost_and_selectivity_on_a_bounded_sample(spark):
    docs = create_documents_df(
        spark, [generate_text(seed, 3000 if seed % 2 else 10) for seed in range(400)]
    )
    too_short, repeated = profile_rules(docs, RULES[:2], sample_rows=200)
    assert (
        60 < len(too_short.rejected) < 140
        and max(too_short.rejected) < 200
        and not repeated.rejected
    )
    assert too_short.seconds < repeated.seconds


def test_filter_plan_splits_text_once_and_has_no_python_udfs(spark):
    plan = get_physical_plan(
        apply_cascade(create_documents_df(spark, [CLEAN_TEXT]), RULES).where("kept")
    )
    assert (
        len(
            re.findall(r"regexp_extract_all\(text#\d+, \[\^\\x20\\x09-\\x0D\]\+,", plan)
        )
        == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)
