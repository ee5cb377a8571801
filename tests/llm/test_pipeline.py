import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm.bpe import Tokenizer
from riskframe.sources.small_tables import create_local_table
from riskframe.sources.tables import read_table, write_table
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(1, 20)
CLEAN = generate_text(2, 200)
LONG = generate_text(3, 50_000, 40)
UNNAMED = generate_text(4, 90)
CONFIG = generate_text(5, 90)
USER_COLUMNS = ("kept", "contaminated", "secrets", "row", "digest", "copy")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # The password is a dummy value, not a real credential.
    texts = [
        CLEAN,
        replace_random_words(CLEAN, 0, 1),
        f"{generate_text(6, 90)} {QUESTION}",
        f"{CONFIG} password=Xk29fLq07Zp",
        LONG,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    docs = create_local_table(
        spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, UNNAMED, None, None, None)]
    )
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    write_table(
        docs.withColumns({name: F.lit("mine") for name in USER_COLUMNS}),
        corpus_dir,
        "documents",
    )
    write_table(
        create_local_table(spark, "item_id bigint, text string", [(1, QUESTION)]),
        corpus_dir,
        "benchmark",
    )
    return corpus_dir


def test_pipeline_applies_every_stage(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    expected = [
        (None, UNNAMED),
        (0, CLEAN),
        (3, f"{CONFIG} password=[SECRET]"),
        (4, LONG),
    ]
    decoded = collect_sorted_rows(
        Tokenizer.from_rank_file().decode(tokens), "doc_id", "decoded", "n_chars"
    )
    assert decoded == [(doc_id, text.encode(), len(text)) for doc_id, text in expected]


@pytest.mark.parametrize(
    ("number", "dropped"), list(enumerate([len(EDGE_CASE_TEXTS), 2, 1, 0, 0]))
)
def test_each_stage_handles_edge_cases_user_columns_and_empty_input(
    spark, folder, number, dropped
):
    docs, (_, stage) = (
        read_table(spark, folder, "documents"),
        corpus_pipeline.STAGES[number],
    )
    output = stage(spark, docs, folder)
    assert collect_sorted_rows(output, *USER_COLUMNS) == [
        ("mine",) * len(USER_COLUMNS)
    ] * (docs.count() - dropped)
    assert output.dtypes == docs.dtypes or number == len(corpus_pipeline.STAGES) - 1
    empty_output = stage(spark, docs.limit(0), folder)
    assert empty_output.dtypes == output.dtypes and empty_output.collect() == []


def test_checkpointed_run_resumes_from_failed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error(F.lit("stopped")).cast("string"))

    (first_name, first_stage), (last_name, last_stage) = corpus_pipeline.STAGES[-2:]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, first_stage), (last_name, failing_stage)],
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, failing_stage), (last_name, last_stage)],
    )
    paths = corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))
    assert list(paths.values()) == [
        f"{tmp_path}/{first_name}/attempt=1",
        f"{tmp_path}/{last_name}/attempt=2",
    ]
    expected = collect_sorted_rows(
        last_stage(spark, spark.read.parquet(paths[first_name]), folder)
    )
    assert collect_sorted_rows(spark.read.parquet(paths[last_name])) == expected

    corpus_pipeline.main([folder, str(tmp_path)])
    assert f"{len(expected)} documents in {paths[last_name]}" in capsys.readouterr().out
