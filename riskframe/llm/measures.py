"""Document-level metrics used by the quality rules, as built-in Spark expressions over a text and its words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.documents import WORD_PATTERN
from riskframe.llm.spans import bind_once

Measure = Callable[[Column, Column], Column]

# English words that are mostly used to insult people.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_PHRASE_WORDS = 3


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _duplicate_key_starts(
    entries: Column,
    key_fn: Callable[[Column], Column],
    start_fn: Callable[[Column], Column],
) -> Column:
    """Return the start positions of entries whose key occurs more than once. Sorting entries must order them by key."""

    def filter_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key_fn(entry).isin(
                *(key_fn(F.get(ordered, i + step)) for step in (-1, 1))
            ),
        )

    return F.transform(bind_once(F.sort_array(entries), filter_duplicates), start_fn)


def _count_repeated_words(_: Column, words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is first packed into an integer, with its hash in the high bits and its start position in the low bits.
    Sorting these integers leaves only a few candidates to verify by string comparison.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_PHRASE_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _PHRASE_WORDS + 1, F.lit(0))
    )
    packed = F.transform(
        first_words, lambda _, i: F.shiftleft(F.xxhash64(*trigram_at(i)), 32) + i
    )
    candidates = _duplicate_key_starts(
        packed,
        lambda n: F.shiftright(n, 32),
        lambda n: n.bitwiseAND(2**31 - 1).cast("int"),
    )
    trigrams = F.transform(
        candidates,
        lambda i: F.struct(
            F.concat_ws(" ", *trigram_at(i)).alias("text"), i.alias("start")
        ),
    )
    duplicate_starts = _duplicate_key_starts(
        trigrams, lambda entry: entry["text"], lambda entry: entry["start"]
    )
    return bind_once(F.sort_array(duplicate_starts), count_covered_words)


def _count_insults(text: Column, _: Column) -> Column:
    """Count the distinct insults in the text."""
    return F.size(
        F.array_intersect(F.split(F.lower(text), r"\P{L}+"), F.lit(list(INSULTS)))
    )


MEASURES: dict[str, Measure] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_lines": lambda text, words: F.regexp_count(
        text, F.lit(rf"{WORD_PATTERN}[^\n]*")
    ),
    "n_letters": lambda text, words: _count_characters(text, r"[\p{L}\p{M}]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_insults": _count_insults,
}
