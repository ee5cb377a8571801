import base64
import os
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from riskframe.llm.bpe import MULTILINGUAL_RANKS, Tokenizer
from riskframe.llm.pre_tokens import SPLIT_PATTERN
from riskframe.sources.small_tables import create_local_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def tiktoken_encoding(name: str = MULTILINGUAL_RANKS) -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _write_rank_file(output_dir, tokens) -> str:
    path = output_dir / "ranks.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.mark.parametrize("name", [MULTILINGUAL_RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    alphabet = "ab e'tsl \n\t\r\x1c\x85\xa0 ▁é0٣日😀́.<>-"
    random_texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(200)]
    tokenizer_edge_cases = [
        "<|endoftext|> <unk> <s>",
        " " * 500 + "a",
        "=" * 2001,
        "".join(map(chr, range(0x530))),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *tokenizer_edge_cases,
        generate_text(0, 400_000, 12),
    ]
    tokenizer = Tokenizer.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    actual = collect_sorted_by_id(
        tokenizer.decode(tokenizer.encode(create_documents_df(spark, texts))),
        "token_ids",
        "decoded",
    )
    encode = tiktoken_encoding(name).encode_ordinary
    assert actual == [(encode(text or ""), (text or "").encode()) for text in texts]


def test_pre_tokenization_matches_tiktoken_for_recent_unicode_letters_and_digits(spark):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    actual = collect_sorted_by_id(
        Tokenizer.from_rank_file().encode(create_documents_df(spark, texts)),
        "token_ids",
    )
    encode = tiktoken_encoding().encode_ordinary
    assert not [
        text[0] for text, ids in zip(texts, actual, strict=True) if ids != encode(text)
    ]


def test_pre_token_in_vocabulary_is_used_even_if_unreachable_by_merges(spark, tmp_path):
    tokenizer = Tokenizer.from_rank_file(
        _write_rank_file(tmp_path, [*SINGLE_BYTES, b"abc"])
    )
    assert collect_sorted_by_id(
        tokenizer.encode(create_documents_df(spark, ["abc", "abcd"])), "token_ids"
    ) == [[256], [97, 98, 99, 100]]


def test_rejects_vocabulary_with_missing_byte(tmp_path):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_rank_file(_write_rank_file(tmp_path, SINGLE_BYTES[1:]))


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, tmp_path):
    tokenizer = Tokenizer.from_rank_file(_write_rank_file(tmp_path, SINGLE_BYTES))
    tokens_df = create_local_table(
        spark,
        "doc_id int, token_ids array<bigint>",
        [(0, None), (1, [255, 0]), (2, [256])],
    )
    assert collect_sorted_by_id(
        tokenizer.decode(tokens_df.where("doc_id < 2")), "decoded"
    ) == [b"", b"\xff\0"]
    with pytest.raises(PythonException, match="from 0 to 255"):
        tokenizer.decode(tokens_df).collect()
