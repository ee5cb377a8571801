"""Contract tests for all document operators: every input row is preserved, regardless of its values or extra columns."""

import pytest
from pyspark.sql import functions as F

from riskframe.llm.bpe import Tokenizer
from riskframe.llm.chat import RoleModel
from riskframe.llm.decontamination import decontaminate
from riskframe.llm.jaccard import with_near_duplicate_groups
from riskframe.llm.language import LanguageTrainingConfig, fit_language_model
from riskframe.llm.paragraphs import remove_repeated_passages
from riskframe.llm.quality import assess_quality
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.secrets import scan_secrets
from riskframe.llm.url_lists import classify_captures
from riskframe.sources.small_tables import create_local_table
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "result",
    "digest",
    "first_id",
    "words",
    "spans",
    "found",
    "id",
    "size",
    "component",
    "n_bytes",
    "hit_words",
    "entry",
    "at",
    "draw",
    "_salt",
    "a.b `c`",
)


def _format_chat(docs_df):
    labelled_df = docs_df.select(
        F.array(F.struct(F.lit("user").alias("role"), "text")).alias("segments")
    )
    return RoleModel.fit(labelled_df).format(docs_df, "text")


def _evaluate_url_captures(docs_df):
    entries_df = docs_df.selectExpr(
        "source AS list_name",
        "text AS pattern",
        "'block' AS action",
        "doc_id AS listed_at",
    )
    return classify_captures(docs_df, entries_df, url="text", time="doc_id")


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "kept": assess_quality,
    "n_tokens": lambda docs_df: Tokenizer.from_rank_file().encode(docs_df),
    "n_hit": lambda docs_df: decontaminate(
        docs_df, docs_df.selectExpr("doc_id AS item_id", "text")
    ),
    "n_shingles": with_near_duplicate_groups,
    "chat": _format_chat,
    "secrets": scan_secrets,
    "kept_bytes": remove_repeats,
    "lang_pred": lambda docs_df: fit_language_model(
        docs_df, LanguageTrainingConfig(steps=2)
    ).identify(docs_df),
    "verdict": _evaluate_url_captures,
    "kept_text": remove_repeated_passages,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, result
):
    texts = [None if text is None else text.encode() for text in EDGE_CASE_TEXTS] + [
        b"not \xff\xfe UTF-8 \xc3" * 20
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    rows += [
        (doc_id, generate_text(1, 80).encode(), None, None)
        for doc_id in (None, None, 3, 50, 50)
    ] + [(None,) * 4]
    raw_df = create_local_table(
        spark, "doc_id bigint, raw binary, lang string, source string", rows
    )
    colliding_columns = {
        name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, result.upper())
    }
    docs_df = raw_df.withColumns(
        {"text": F.col("raw").cast("string"), **colliding_columns}
    )

    output_df = OPERATORS[result](docs_df)
    actual = output_df.drop("text").collect()
    assert sorted(map(repr, (tuple(row[:4]) for row in actual))) == sorted(
        map(repr, collect_sorted_rows(raw_df))
    )
    assert {row[name] for row in actual for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert [name for name in output_df.columns if name.lower() == result] == [result]
    assert all(row[result] not in (None, "mine") for row in actual)
    first, second = (row[result] for row in actual if row.doc_id == 50)
    assert first == second

    empty_df = OPERATORS[result](docs_df.limit(0))
    assert empty_df.dtypes == output_df.dtypes
    assert empty_df.collect() == []
