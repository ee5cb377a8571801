"""Word-level and document-level language identification with a linear-chain conditional random field (CRF).

A word is a lowercased run of letters and combining marks. Its features are its prefixes and suffixes, its character
n-grams, the word itself, and the languages whose frequent-word lexicon contains it. Learned transition weights add
context, so an ambiguous word takes its neighbours' language while real language switches are still detected.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.crf import forward_backward
from riskframe.llm.documents import TEXT, sanitize_text, with_struct_fields
from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    flat,
    mix64,
    concat_ranges,
    run_offsets,
    struct_array,
)
from riskframe.llm.shards import apply_arrow_kernel
from riskframe.llm.words import Words
from riskframe.names import SEED
from riskframe.sources.small_tables import create_local_table

LANG = "lang"
UNDETERMINED = "und"

_NUM_FEATURE_BUCKETS = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, lang: string>>"
_RESULT_TYPE = f"struct<lang_pred: string, score: double, lang_spans: {_SPANS_TYPE}>"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. The sample has at most ``max_languages * texts_per_language * excerpt_chars`` characters.

    Attributes:
        texts_per_language: Approximate number of distinct texts sampled per language.
        excerpt_chars: Number of characters taken from each sampled text, starting at a random offset.
        lexicon_words: Number of most frequent words in each language's lexicon.
        run_words: Mean number of consecutive words before a training sequence switches to another text.
        sequence_words, batch_sequences, steps, rate: Sequence length, batch size, step count and AdaGrad learning rate.
    """

    max_languages: int = 64
    texts_per_language: int = 400
    excerpt_chars: int = 1000
    lexicon_words: int = 500
    run_words: int = 12
    sequence_words: int = 32
    batch_sequences: int = 64
    steps: int = 200
    rate: float = 0.2
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with ``weights`` indexed by feature bucket and language, and language-to-language ``transitions``.

    ``lexicon`` holds the sorted hashes of all lexicon words, and ``listings`` encodes which languages include each word.
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``. Each row is classified independently, from its text only.

        The score is the predicted language's mean probability over all words. Spans are code point ranges of consecutive
        words with the same most probable language. A text that is null or has no letters gets ``und`` with a score of 0,
        as does every text if the model had no training data. Ties are broken alphabetically by language.
        """
        shard_bytes = (8 << 20) // max(4, len(self.languages))
        return with_struct_fields(
            docs,
            apply_arrow_kernel(
                self._label, _RESULT_TYPE, sanitize_text(), size=shard_bytes
            ),
        )

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ascending word IDs and their feature buckets, one feature family at a time."""
        chars = Ragged.of_bytes(vocabulary, np.uint32)
        all_word_ids = np.arange(len(chars))
        hashes = _hash_words(chars)
        lexicon_idx = np.searchsorted(self.lexicon, hashes)
        lexicon, language_codes = (
            np.append(column, np.uint64(0)) for column in (self.lexicon, self.listings)
        )
        yield all_word_ids, _feature_buckets(hashes, 0)
        yield all_word_ids, _feature_buckets(
            language_codes[lexicon_idx] * (lexicon[lexicon_idx] == hashes), 1
        )
        word_ids = chars.rows
        offset = concat_ranges(0, chars.lengths)
        remaining = chars.lengths[word_ids] - offset
        ngram_hashes = np.zeros(len(word_ids), np.uint64)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = mix64(ngram_hashes + np.roll(chars.values, 1 - size))
            fits = remaining >= size
            family_masks = {
                2: fits & (offset == 0),
                3: remaining == size,
                4: fits & (size <= _MAX_NGRAM_LENGTH),
            }
            for family, mask in family_masks.items():
                yield word_ids[mask], _feature_buckets(ngram_hashes[mask], family)

    def _label(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts if self.languages else pa.repeat("", len(texts)))
        names = pa.array([*self.languages, UNDETERMINED])
        mean_probs = np.zeros((len(texts), len(names)))
        labels = np.zeros(0, np.int64)
        if len(words.ids):
            scores = np.zeros((len(self.languages), len(words.vocabulary)), np.float32)
            for word_ids, buckets in self.features(words.vocabulary):
                scores += [
                    np.bincount(word_ids, column[buckets], scores.shape[1])
                    for column in self.weights.T
                ]
            marginals = forward_backward(
                scores.T[words.ids], words.bounds, self.transitions
            ).marginals
            labels = marginals.argmax(axis=1)
            has_words = words.counts > 0
            totals = np.add.reduceat(
                marginals, words.bounds[:-1][has_words], dtype=np.float64
            )
            mean_probs[has_words, :-1] = totals / totals.sum(axis=1, keepdims=True)
        predictions = np.where(
            words.counts > 0, mean_probs.argmax(axis=1), len(self.languages)
        )
        span_offsets = np.union1d(run_offsets(labels), words.bounds)
        spans = words.spans(
            span_offsets[:-1],
            span_offsets[1:],
            lang=names.take(labels[span_offsets[:-1]]),
        )
        return struct_array(
            lang_pred=names.take(predictions),
            score=mean_probs.max(axis=1),
            lang_spans=spans,
        )


def fit_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a bounded sample of the rows with a label and at least one letter.

    Labels apply to whole texts, so training sequences are built by concatenating runs of words from different texts,
    with each word inheriting its text's label. Row order and duplicate rows do not affect the model.
    """
    sample = _sample_excerpts(labelled_df, config)
    languages, text_labels = np.unique(sample[LANG].to_numpy(), return_inverse=True)
    words = _split_words(flat(sample[TEXT]))
    labels = np.repeat(text_labels, words.counts)
    hashes = _hash_words(Ragged.of_bytes(words.vocabulary, np.uint32))
    language_codes = np.zeros(len(hashes), np.uint64)
    for label, code in enumerate(
        mix64(np.arange(1, len(languages) + 1, dtype=np.uint64))
    ):
        counts = np.bincount(words.ids[labels == label], minlength=len(hashes))
        top_word_ids = np.argsort(-counts, kind="stable")[: config.lexicon_words]
        language_codes[top_word_ids[counts[top_word_ids] > 1]] += code
    lexicon_ids = np.flatnonzero(language_codes)
    lexicon_ids = lexicon_ids[np.argsort(hashes[lexicon_ids])]
    initial_params = [
        np.zeros((n_rows, len(languages)), np.float32)
        for n_rows in (_NUM_FEATURE_BUCKETS, len(languages))
    ]
    model = LanguageModel(
        tuple(languages),
        hashes[lexicon_ids],
        language_codes[lexicon_ids],
        *initial_params,
    )
    if len(labels):
        _train(model, words, labels, config)
    return model


def _train(
    model: LanguageModel,
    words: Words,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
) -> None:
    """Maximize the log-likelihood of synthetic sequences. The gradient is observed minus expected feature counts."""
    word_ids, buckets = map(
        np.concatenate, zip(*model.features(words.vocabulary), strict=True)
    )
    features = Ragged(
        buckets[np.argsort(word_ids, kind="stable")],
        lengths_to_offsets(np.bincount(word_ids)),
    )
    rng = np.random.default_rng(config.seed)
    one_hot = np.eye(len(model.languages), dtype=np.float32)
    offsets = np.arange(config.batch_sequences + 1) * config.sequence_words
    non_start_idx = np.flatnonzero(np.arange(offsets[-1]) % config.sequence_words)
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    for _ in range(config.steps):
        run_lengths = np.diff(
            run_offsets(np.cumsum(rng.random(offsets[-1]) < 1 / config.run_words))
        )
        batch_idx = concat_ranges(
            rng.integers(len(labels), size=len(run_lengths)), run_lengths
        ) % len(labels)
        batch_features = features.take(words.ids[batch_idx])
        targets = one_hot[labels[batch_idx]]
        scores = np.add.reduceat(
            model.weights[batch_features.values], batch_features.bounds[:-1]
        )
        posterior = forward_backward(scores, offsets, model.transitions)
        order = np.argsort(batch_features.values, kind="stable")
        bucket_starts = run_offsets(batch_features.values[order])[:-1]
        active_buckets = batch_features.values[order[bucket_starts]]
        gradient = np.add.reduceat(
            (targets - posterior.marginals)[batch_features.rows[order]], bucket_starts
        )
        weight_sq_grads[active_buckets] += gradient**2
        model.weights[active_buckets] += (
            config.rate * gradient / np.sqrt(weight_sq_grads[active_buckets])
        )
        gradient = (
            targets[non_start_idx - 1].T @ targets[non_start_idx] - posterior.steps
        )
        transition_sq_grads += gradient**2
        model.transitions[:] += config.rate * gradient / np.sqrt(transition_sq_grads)


def _sample_excerpts(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Sample excerpts by text hash, stratified by language. Each cutoff depends on the language's distinct text count."""
    df = labelled_df.select(
        F.col(LANG).cast("string").alias(LANG), sanitize_text().alias(TEXT)
    )
    df = df.where(F.col(LANG).isNotNull() & F.col(TEXT).rlike(r"\p{L}"))
    df = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), TEXT), 1)
    )
    counts = (
        df.groupBy(LANG)
        .agg(F.count_distinct("draw"))
        .limit(config.max_languages + 1)
        .collect()
    )
    if len(counts) > config.max_languages:
        raise ValueError(
            f"there are more than max_languages = {config.max_languages} languages"
        )
    df = df.join(
        F.broadcast(
            create_local_table(
                labelled_df.sparkSession, f"{LANG} string, texts bigint", counts
            )
        ),
        LANG,
    )
    expected_rank = (F.col("draw") / 2.0**63 * F.col("texts")).alias("rank")
    start = (
        F.pmod(
            "draw", F.greatest(F.length(TEXT) - config.excerpt_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = df.select(
        expected_rank, LANG, F.substring(TEXT, start, config.excerpt_chars).alias(TEXT)
    )
    sample = excerpts.where(F.col("rank") < config.texts_per_language).distinct()
    return (
        sample.orderBy(*sample.columns)
        .limit(len(counts) * config.texts_per_language)
        .toArrow()
    )


def _split_words(texts: pa.Array) -> Words:
    """Split texts into words of lowercase code points. A text with combining marks but no letters has no words."""
    strings = texts.to_pylist()
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(list(map(len, strings)))
    counts = np.bincount(codepoints)
    lower_lookup = np.zeros(len(counts), np.uint32)
    letter_lookup = np.zeros(len(counts), bool)
    for codepoint in np.flatnonzero(counts).tolist():
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            lower_lookup[codepoint], letter_lookup[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    lowercased = lower_lookup[codepoints]
    is_letter = letter_lookup[codepoints]
    for start, end in pairwise(offsets.tolist()):
        if not is_letter[start:end].any():
            lowercased[start:end] = 0
    return Words.marked(Ragged(lowercased, offsets), lowercased != 0)


def _hash_words(chars: Ragged) -> np.ndarray:
    chars_with_position = (
        concat_ranges(0, chars.lengths).astype(np.uint64) << np.uint64(32)
        | chars.values
    )
    return np.add.reduceat(mix64(chars_with_position), chars.bounds[:-1])


def _feature_buckets(hashes: np.ndarray, family: int) -> np.ndarray:
    return mix64(hashes + np.uint64(family)).view(np.int64) & (_NUM_FEATURE_BUCKETS - 1)
