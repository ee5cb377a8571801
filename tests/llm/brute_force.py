"""Brute-force reference implementations of the text operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. Non-empty input with fewer than ``n`` words yields a single shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def find_true_runs(flags: Iterable[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        if flag:
            spans.append((start, end))
        start = end
    return spans


def basic_text_stats(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text: str | None) -> set:
    return set(word_ngrams(WORD_PATTERN.findall(ascii_lower(text)), 5))


def similar_pairs(
    sets: Sequence[set], threshold: Fraction = Fraction(4, 5)
) -> dict[tuple[int, int], float]:
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def find_contamination(
    text: str | None, items: Sequence[tuple], ngram_size: int = 10
) -> tuple[list[bool], list]:
    """Return a per-word contamination mask and the sorted IDs of the matching benchmark items."""
    words = ALPHANUMERIC_WORD_PATTERN.findall(ascii_lower(text))
    hit_mask = [False] * len(words)
    matched_ids = set()
    for item_id, item_text in items:
        item_ngrams = set(
            word_ngrams(
                ALPHANUMERIC_WORD_PATTERN.findall(ascii_lower(item_text)), ngram_size
            )
        )
        for width in set(map(len, item_ngrams)):
            for start in range(len(words) - width + 1):
                if tuple(words[start : start + width]) in item_ngrams:
                    hit_mask[start : start + width] = [True] * width
                    matched_ids.add(item_id)
    return hit_mask, sorted(matched_ids - {None})


def find_repeated_byte_ranges(
    texts: Iterable[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte ranges covered by previously seen windows, scanning the texts in order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        results.append(find_true_runs(removed_mask))
    return results


def find_repeated_word_positions(
    texts: Iterable[Sequence], ngram_size: int
) -> set[tuple[int, int]]:
    """Return (text index, word position) for each word in an n-gram with an earlier, non-overlapping occurrence."""
    first_ends, positions = {}, set()
    for text_idx, words in enumerate(texts):
        for start in range(len(words) - ngram_size + 1):
            if first_ends.setdefault(
                tuple(words[start : start + ngram_size]), (text_idx, start + ngram_size)
            ) <= (text_idx, start):
                positions.update(
                    (text_idx, pos) for pos in range(start, start + ngram_size)
                )
    return positions


def without[Content: (str, bytes)](
    content: Content, spans: Iterable[tuple[int, int]]
) -> Content:
    for start, end in sorted(spans, reverse=True):
        content = content[:start] + content[end:]
    return content


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])
