"""Word tokenization and shingle hashing for a shard of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    list_array,
    mix64,
    odd_multipliers,
    concat_ranges,
    struct_array,
    find_true_runs,
)

# Word separator bytes: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Words:
    """The words of all texts in a shard, indexed consecutively from 0.

    Attributes:
        texts: The texts as bytes or as code points.
        starts, ends: The offsets of each word in ``texts.values``.
        bounds: The index of each text's first word, followed by the total word count.
        ids: Each word's index in ``vocabulary``, which holds the shard's distinct words.
    """

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ) -> "Words":
        """Lowercase ASCII letters and split the texts on the ``separators`` bytes."""
        raw = Ragged.of_bytes(texts)
        lowered = raw.values.tobytes().lower()
        word_mask = lowered.translate(
            bytes(byte not in separators for byte in range(256))
        )
        return cls.marked(
            Ragged(np.frombuffer(lowered, np.uint8), raw.bounds),
            np.frombuffer(word_mask, bool),
        )

    @classmethod
    def marked(cls, texts: Ragged, word_mask: np.ndarray) -> "Words":
        """Tokenize by treating each run of true values in ``word_mask`` within a text as one word."""
        starts, ends = find_true_runs(word_mask, texts.bounds)
        encoded = (
            Ragged(texts.values[word_mask], lengths_to_offsets(ends - starts))
            .to_bytes()
            .dictionary_encode()
        )
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(
            texts, starts, ends, bounds, encoded.indices.to_numpy(), encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across shards."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def spans(
        self, start_words: np.ndarray, end_words: np.ndarray, **extra_fields: pa.Array
    ) -> pa.Array:
        """Convert ascending word ranges into a list of spans per text, with ``start`` and ``end`` in code points."""
        text_indices = self.text_of(start_words)
        offsets = np.stack(
            [
                self.texts.bounds[text_indices],
                self.starts[start_words],
                self.ends[end_words - 1],
            ]
        )
        if self.texts.values.itemsize == 1:
            continuation_bytes = np.flatnonzero(self.texts.values & 0xC0 == 0x80)
            offsets -= np.searchsorted(continuation_bytes, offsets)
        text_start, start, end = offsets
        spans = struct_array(
            start=start - text_start, end=end - text_start, **extra_fields
        )
        return list_array(
            spans, np.searchsorted(text_indices, np.arange(len(self.bounds)))
        )


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = SHINGLE_WORDS
) -> Ragged:
    """Return the 64-bit hashes of the ``size``-word shingles in each word range, in order.

    A non-empty range shorter than ``size`` yields a single shingle; an empty range yields none.
    """
    lengths = ends - starts
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    bounds = lengths_to_offsets(counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    first_sums = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(odd_multipliers(size)):
        sums += padded[offset : offset + len(hashes)] * multiplier
        in_range = lengths > offset
        first_sums[in_range] = sums[starts[in_range]]
    values = sums[concat_ranges(starts, counts)]
    values[bounds[:-1][counts > 0]] = first_sums[counts > 0]
    return Ragged(mix64(values), bounds)
