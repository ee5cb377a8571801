"""Quality filtering with a short-circuiting rule cascade, using only built-in Spark expressions.

A text is rejected by the first matching rule, and the measures for later rules are never computed for it. Rule order
therefore affects the cost but not which texts are kept. The order is chosen by profiling every rule on a sample.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import TEXT, pack_rows, unpack_rows, sanitize_text
from riskframe.llm.measures import MEASURES, split_words
from riskframe.sources.workspace import cached

SAMPLE_ROWS = 500

_WORDS = "words"


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over ``text``, ``words`` and the measures, keyed by name. A null result never rejects."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


# Baseline rules that should be applied to every corpus.
BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)

RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("duplicate_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("few_letters", lambda m: 100 * m["n_letters"] < 60 * m["word_chars"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    Rule("insults", lambda m: m["n_insults"] >= 2),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample in ``seconds``, and the indices of the sample rows it ``rejected``."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run :func:`apply_cascade` with the rules ordered by profiling them on at most ``sample_rows`` texts."""
    return apply_cascade(
        docs, order_rules(profile_rules(docs, rules, report, sample_rows)), report
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add a ``kept`` flag and a ``rejected_by`` column with the name of the first matching rule.

    The measures listed in ``report`` are computed for every text and added as columns. All measures are 0 for a null or
    empty text, so it counts as too short. Rows are evaluated independently, so duplicate rows get the same result.
    """
    rows = _with_measures(docs, report)
    measures = _measure_columns(report)
    rejection_reasons = [F.when(rule.rejects(measures), rule.name) for rule in rules]
    first_reason = F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    rejected_by = F.col("rejected_by")
    output_columns = {
        **{name: F.col(name) for name in report},
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return unpack_rows(
        _with_nondeterministic_columns(rows, rejected_by=first_reason), **output_columns
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Time each rule separately on a cached sample, subtracting the overhead of a job that only scans the sample."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = (
        docs.select(TEXT)
        .sample(fraction=fraction, seed=0)
        .repartition(1)
        .limit(sample_rows)
    )
    measures = _measure_columns(report)
    with cached(_with_measures(texts, report).select(TEXT, _WORDS, *report)) as sample:

        def profile_condition(condition: Column) -> tuple[float, frozenset[int]]:
            start = time.perf_counter()
            results = sample.select(
                condition, F.octet_length(TEXT) + F.size(_WORDS)
            ).collect()
            return time.perf_counter() - start, frozenset(
                i for i, row in enumerate(results) if row[0]
            )

        sample.count()
        overhead = min(profile_condition(F.lit(False))[0] for _ in range(2))
        runs = [profile_condition(rule.rejects(measures)) for rule in rules]
    # Floor each runtime at 10% of the overhead, since smaller differences are measurement noise.
    return [
        RuleProfile(rule, max(seconds - overhead, overhead / 10), rejected)
        for rule, (seconds, rejected) in zip(rules, runs, strict=True)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by the number of remaining rows they reject per second, breaking ties by lowest runtime."""
    remaining, rejected_rows, ordered = list(profiles), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda profile: (
                len(profile.rejected - rejected_rows) / profile.seconds,
                -profile.seconds,
            ),
        )
        remaining.remove(best)
        rejected_rows |= best.rejected
        ordered.append(best.rule)
    return ordered


def _measure_columns(precomputed: Sequence[str]) -> dict[str, Column]:
    """Map each measure name to a column reference if it is ``precomputed``, or to its expression otherwise."""
    text, words = F.col(TEXT), F.col(_WORDS)
    exprs = {
        name: measure(text, words).cast("bigint")
        for name, measure in MEASURES.items()
        if name not in precomputed
    }
    return {
        TEXT: text,
        _WORDS: words,
        **exprs,
        **{name: F.col(name) for name in precomputed},
    }


def _with_measures(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    rows = _with_nondeterministic_columns(
        pack_rows(docs, text=sanitize_text()), words=split_words(F.col(TEXT))
    )
    measures = _measure_columns(())
    return _with_nondeterministic_columns(
        rows, **{name: measures[name] for name in report}
    )


def _with_nondeterministic_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that Spark treats as nondeterministic, so the optimizer never inlines their expressions downstream."""
    always_true = F.spark_partition_id() >= 0
    return rows.withColumns(
        {name: F.when(always_true, column) for name, column in columns.items()}
    )
