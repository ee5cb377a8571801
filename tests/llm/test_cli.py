import pytest
from pyspark.sql import functions as F

from riskframe.llm.cli import main
from tests.llm.made_up import collect_sorted_by_id, create_documents_df, generate_text

# The password is synthetic test data, as are the URLs and chat turns generated below.
COPIED = generate_text(1, 80)
OWN = "User: my password=Xk29fLq07Zp"


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write a single table with the input columns for every command and return its path."""
    columns = {
        "source": F.lit("web"),
        "lang": F.lit("en"),
        "item_id": F.col("doc_id"),
        "url": F.expr("'https://site' || doc_id || '.test/page'"),
        "fetched_at": F.expr("timestamp'2020-06-01'"),
        "list_name": F.lit("spam"),
        "pattern": F.lit("site1.test"),
        "action": F.lit("block"),
        "listed_at": F.expr("timestamp'2020-01-01'"),
        "transcript": F.lit("User: hello"),
        "segments": F.expr(
            "array(named_struct('role', 'user', 'text', 'User: hello'))"
        ),
    }
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    create_documents_df(spark, [COPIED, COPIED, OWN]).withColumns(columns).coalesce(
        1
    ).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "table_option", "column", "expected"),
    [
        ("quality", None, "kept", [True, True, False]),
        ("near-duplicates", None, "component_id", [0, 0, 2]),
        ("repeated-bytes", None, "kept_text", [COPIED, "", OWN]),
        ("repeated-passages", None, "kept_text", [COPIED, "", OWN]),
        ("decontaminate", "--benchmark", "item_ids", [[0, 1], [0, 1], [2]]),
        ("secrets", None, "kept_text", [COPIED, COPIED, "User: my password=[SECRET]"]),
        ("language", "--labelled", "lang_pred", ["en"] * 3),
        ("urls", "--entries", "kept", [True, False, True]),
        ("chat", "--labelled", "turns", [[("user", "hello")]] * 3),
    ],
)
def test_command_writes_expected_output(
    spark, table, tmp_path, command, table_option, column, expected
):
    output_path = str(tmp_path / "output")
    main(
        [command, table, output_path, *([table_option, table] if table_option else [])]
    )
    assert collect_sorted_by_id(spark.read.parquet(output_path), column) == expected


def test_encode_decode_round_trip(spark, table, tmp_path):
    encoded_path = str(tmp_path / "encoded")
    decoded_path = str(tmp_path / "decoded")
    main(["encode", table, encoded_path])
    main(["decode", encoded_path, decoded_path])
    assert collect_sorted_by_id(spark.read.parquet(decoded_path), "decoded") == [
        text.encode() for text in (COPIED, COPIED, OWN)
    ]


def test_rejects_existing_output_path(spark, table, capsys):
    with pytest.raises(SystemExit):
        main(["quality", table, table])
    assert (
        "exists already" in capsys.readouterr().err
        and spark.read.parquet(table).count() == 3
    )
