"""Synthetic test texts and helpers for building small document DataFrames."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.small_tables import create_local_table

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tra", "ven", "dor", "pi", "gé", "ßu", "ja")

# Covers null, empty and blank text, control characters, unusual whitespace and scripts, and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "One",
    "one TWO three",
    "a b c\x1cd\x85e",
    "İstanbul ǅ K ſ 😀 日本語のテキスト é",
    "line\r\nline\r\n\n\nline",
    "x" * 3000,
)


def generate_text(
    seed: int,
    n_words: int,
    line_words: int | None = None,
    syllables: Sequence[str] = SYLLABLES,
) -> str:
    """Generate synthetic text deterministically from ``seed``, with ``line_words`` words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    step = line_words or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(
        [pos for pos, word in enumerate(words) if "\n" not in word], n_edits
    ):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text) pairs."""
    return create_local_table(spark, "doc_id bigint, text string", rows).repartition(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as plain values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
