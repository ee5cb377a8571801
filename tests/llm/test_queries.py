"""Check the reports on the sample tables against SQL or brute-force reference implementations."""

import zlib

import duckdb
import pytest

from riskframe.llm import queries, sql
from tests.helpers import assert_tables_equal
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.made_up import collect_sorted_by_id
from tests.llm.test_bpe import tiktoken_encoding


@pytest.fixture(scope="module")
def text_tables(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(text_tables):
    return [
        text
        for (text,) in text_tables.sql(
            "SELECT text FROM documents ORDER BY doc_id"
        ).fetchall()
    ]


@pytest.mark.parametrize(
    "name", ["quality_report", "contamination_report", "near_duplicate_groups"]
)
def test_report_matches_reference_sql(spark, data_dir, text_tables, name):
    expected = text_tables.sql(getattr(sql, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, data_dir), expected)


def test_quality_filter_agrees_with_labels(spark, data_dir, text_tables):
    text_tables.register("report", queries.quality_report(spark, data_dir).toArrow())
    keep_rate_sql = "SELECT quality = 1 AND toxic = 0, avg(kept::INT) FROM report JOIN labels USING (doc_id) WHERE n_words >= 50"
    keep_rates = dict(text_tables.sql(f"{keep_rate_sql} GROUP BY 1").fetchall())
    assert keep_rates[True] > 0.98 and keep_rates[False] < 0.15


def test_token_round_trip(spark, data_dir, texts):
    encoded = zip(tiktoken_encoding().encode_ordinary_batch(texts), texts, strict=True)
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in encoded
    ]
    assert (
        collect_sorted_by_id(
            queries.token_round_trip(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_secret_report(spark, data_dir, texts):
    report = collect_sorted_by_id(
        queries.secret_report(spark, data_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for text, (*counts, digest, spans) in zip(texts, report, strict=True):
        baseline_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_baseline_secrets(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in baseline_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(baseline_spans)) and set(
            baseline_spans
        ) <= set(spans.split(","))
    assert any(row[-1] for row in report)


def test_repeated_bytes_report(spark, data_dir, texts):
    expected = []
    for text, spans in zip(
        texts, brute_force.find_repeated_byte_ranges(texts, 100), strict=True
    ):
        kept_bytes = brute_force.without(text.encode(), spans)
        expected.append(
            (
                len(text.encode()),
                len(text.encode()) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
        )
    report = queries.repeated_bytes_report(spark, data_dir)
    assert (
        collect_sorted_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_language_report_is_accurate_on_held_out_documents(
    spark, data_dir, text_tables
):
    labels = text_tables.sql(
        "SELECT doc_id, lang FROM documents ORDER BY doc_id"
    ).fetchall()
    report = collect_sorted_by_id(
        queries.language_report(spark, data_dir), "held_out", "lang_pred", "score"
    )
    assert [row[0] for row in report] == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in labels
    ]
    assert all(0 <= score <= 1 for _, _, score in report)
    is_correct = [
        predicted == lang
        for (_, lang), (held_out, predicted, _) in zip(labels, report, strict=True)
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_repeated_passages_report_flags_only_documents_with_repeats(
    spark, data_dir, texts
):
    def find_docs_with_repeats(ngram_size: int, include_same_doc: bool) -> set[int]:
        """Return the indices of documents containing a word n-gram that also occurs earlier in the corpus."""
        first_seen, doc_indices = {}, set()
        for doc_index, words in enumerate(
            brute_force.ascii_lower(text).split() for text in texts
        ):
            for start in range(len(words) - ngram_size + 1):
                location = (doc_index, start) if include_same_doc else doc_index
                if (
                    first_seen.setdefault(
                        hash(tuple(words[start : start + ngram_size])), location
                    )
                    != location
                ):
                    doc_indices.add(doc_index)
        return doc_indices

    removed_counts = collect_sorted_by_id(
        queries.repeated_passages_report(spark, data_dir), "n_removed"
    )
    modified_docs = {
        doc_index for doc_index, count in enumerate(removed_counts) if count
    }
    assert (
        set()
        < find_docs_with_repeats(51, include_same_doc=False)
        <= modified_docs
        <= find_docs_with_repeats(15, include_same_doc=True)
    )
