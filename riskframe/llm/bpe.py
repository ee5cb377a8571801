"""Byte-level BPE encoding and decoding, in a single map stage with no shuffle."""

import base64
import os
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.llm.documents import sanitize_text, with_struct_fields
from riskframe.llm.piece_model import from_piece, serialize_model, to_piece
from riskframe.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from riskframe.llm.ragged import Ragged, struct_array
from riskframe.llm.shards import apply_arrow_kernel

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_IDS = "token_ids"

# SentencePiece scores are 32-bit floats, which represent ranks exactly only up to 2**24.
_MAX_TOKENS = 1 << 24
_CACHE_MAX_PRE_TOKENS = 300_000
_CACHE_MAX_BYTES = 16 << 20


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer defined by a serialized SentencePiece ``model`` and a pre-tokenizer ``pattern``, with no special tokens."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to the multilingual ranks in ``$TOKENIZER_DIR``.

        The file is read on the driver, and the model is shipped to the executors with the tasks.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
        ) as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, rank_file))
            }
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or len(ranks) > _MAX_TOKENS
            or b"" in ranks
        ):
            raise ValueError(
                f"tokens must be non-empty, and ranked from 0 without gaps to below {_MAX_TOKENS}"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(serialize_model(sorted(ranks, key=ranks.get)), pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens."""
        ids = apply_arrow_kernel(_BpeCodec(self).encode, "array<int>", sanitize_text())
        return docs.withColumn(TOKEN_IDS, ids).withColumn(
            "n_tokens", F.size(TOKEN_IDS).cast("bigint")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, empty for null. Out-of-vocabulary IDs raise an error."""
        ids = F.col(TOKEN_IDS).cast("array<int>")
        return df.withColumn(
            "decoded", apply_arrow_kernel(_BpeCodec(self).decode, "binary", ids)
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and then :meth:`decode` on each shard, using one Python worker instead of two."""
        result_schema = (
            f"struct<{TOKEN_IDS}: array<int>, n_tokens: bigint, decoded: binary>"
        )
        return with_struct_fields(
            docs,
            apply_arrow_kernel(
                _BpeCodec(self).round_trip, result_schema, sanitize_text()
            ),
        )


class _BpeCodec:
    """Per-task codec that loads the model lazily and caches recently encoded pre-tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._splitter = PreTokenizer(tokenizer.pattern)
        self._encoded: dict[str, bytes] = {}
        self._encoded_bytes = 0

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._tokenizer.model, num_threads=1)

    @cached_property
    def _pieces(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(rank): rank
            for rank in range(self._processor.unk_id())
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(from_piece, self._pieces), pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens = list(map(self._splitter.split, texts.to_pylist()))
        if (
            len(self._encoded) > _CACHE_MAX_PRE_TOKENS
            or self._encoded_bytes > _CACHE_MAX_BYTES
        ):
            self._encoded, self._encoded_bytes = {}, 0
        cache_misses = list(set().union(*pre_tokens).difference(self._encoded))
        if self._splitter.review(cache_misses):
            return self.encode(texts)
        self._learn(cache_misses)
        ids = pa.array(
            (
                b"".join(map(self._encoded.get, doc_pre_tokens))
                for doc_pre_tokens in pre_tokens
            ),
            pa.large_binary(),
        )
        return Ragged.of_bytes(ids, np.int32).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        if not np.all((ids.values >= 0) & (ids.values < len(self._tokens))):
            raise ValueError(f"token ids must be from 0 to {len(self._tokens) - 1}")
        tokens = Ragged.of_bytes(self._tokens.take(ids.values))
        return Ragged(tokens.values, tokens.bounds[ids.bounds]).to_bytes()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return struct_array(
            token_ids=ids, n_tokens=ids.value_lengths(), decoded=self.decode(ids)
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        """Encode and cache pre-tokens. One in the vocabulary maps to that single token, even if no merges produce it."""
        pieces = [to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, merged_ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces), strict=True
        ):
            ids = array(
                "i", [self._pieces[piece]] if piece in self._pieces else merged_ids
            ).tobytes()
            self._encoded[pre_token] = ids
            self._encoded_bytes += len(ids)
