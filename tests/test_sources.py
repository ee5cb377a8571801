import csv
import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.sources import intake
from riskframe.sources.buckets import BucketedCopy, collect_bucket_ids
from riskframe.sources.csv_files import read_csv, read_source_csv, write_csv
from riskframe.sources.files import exists
from riskframe.sources.small_tables import create_local_table
from riskframe.sources.tables import Tables, read_table, write_table
from riskframe.sources.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_tables,
    shared_folder,
)
from tests.helpers import (
    collect_sorted_rows,
    session_settings,
    corrupt_other_buckets,
    make_source_df,
)

RECORD_SCHEMA = {"id": "bigint", "name": "string", "size": "int", "amount": "double"}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a, "b" ',
        "x\ny",
        "x\r\ny",
        "x\r",
        "NA",
        "null",
        "#1",
        "\\",
        '\\"',
        "茶園",
        "z" * 70_000,
    ]
    texts += ["\0", "a\0b", chr(0xFEFF), chr(0x2028), '"', '""', "\t\n"]
    amounts = [
        None,
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
    ] * 3
    rows = [
        (2**62 + i, text, -i, amount)
        for i, (text, amount) in enumerate(zip(texts, amounts, strict=True))
    ]
    df = create_local_table(
        spark, "id bigint, name string, size int, amount double", rows
    )
    assert collect_sorted_rows(write_csv(df, str(tmp_path), "table")) == rows

    names_by_id = {}
    for part_path in (tmp_path / "table.csv").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            names_by_id.update(
                {
                    int(record["id"]): record["name"]
                    for record in csv.DictReader(csv_file)
                }
            )
    assert names_by_id == {row_id: text or "" for row_id, text, _, _ in rows}


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.floats(allow_nan=False)),
        min_size=60,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_arbitrary_strings_and_floats(spark, values):
    rows = [(i, *pair) for i, pair in enumerate(values)]
    df = create_local_table(spark, "id int, text string, number double", rows)
    assert (
        collect_sorted_rows(write_csv(df, new_scratch_path(spark, "csv"), "table"))
        == rows
    )


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for write in (write_csv, write_table):
        write(spark.range(10), str(tmp_path), "table")
        assert collect_sorted_rows(write(spark.range(1), str(tmp_path), "table")) == [
            (0,)
        ]
    assert (tmp_path / "notes.txt").read_text() == "keep"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "table", {"other": "bigint"}).collect()


def test_source_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "source.csv"
    path.write_bytes(
        b'AMOUNT,Unused,SIZE,NAME,ID\r\ninf,x,2.0,"a, ""b""",9007199254740993\r\nnan,x,NA,N/A,2\r\n'
    )
    expected = [(2, None, None, None), (9007199254740993, 'a, "b"', 2, math.inf)]
    assert (
        collect_sorted_rows(read_source_csv(spark, str(path), RECORD_SCHEMA))
        == expected
    )
    inferred_schema = {
        "amount": "double",
        "unused": "string",
        "size": "double",
        "name": "string",
        "id": "bigint",
    }
    assert read_source_csv(spark, str(path)).dtypes == list(inferred_schema.items())
    with pytest.raises(Exception, match="holds a value that is no int: x"):
        read_source_csv(spark, str(path), {"unused": "int"}).collect()


def test_tables_support_inferred_schemas_path_overrides_and_nan_as_null(
    spark, tmp_path
):
    (tmp_path / "application_train.csv").write_text(
        "SK_ID_CURR,TARGET,SHOE_SIZE\n1,0,41.5\n"
    )
    (tmp_path / "application_test.csv").write_text("SK_ID_CURR,SHOE_SIZE\n2,39\n")
    write_table(
        make_source_df(spark, "legacy_scores", [(1, math.nan)]),
        str(tmp_path / "other"),
        "legacy_scores",
    )
    path_overrides = {"legacy_scores": str(tmp_path / "other")}
    tables = Tables(
        spark, str(tmp_path), elsewhere=path_overrides, nan_is_missing=True
    ).with_own_form()
    assert tables["application_test"].dtypes == [
        ("sk_id_curr", "bigint"),
        ("shoe_size", "double"),
    ]
    assert collect_sorted_rows(tables["legacy_scores"]) == [(1, None)]


def test_ingest_skips_accepts_or_quarantines_every_line(spark, tmp_path):
    # These malformed lines are synthetic test data.
    skipped = [None, "", "id,name,size,amount", '"id",broken "', "id"]
    accepted = {
        '1,"a, ""b""",2.0,-inf': (1, 'a, "b"', 2, -math.inf),
        '"1", x ,"NA",1.2e5': (1, " x ", None, 120000.0),
        '1e3,"",null,': (1000, None, None, None),
    }
    rejected = {
        '1,"cut': ("shape", None),
        "x,a,1,1,1": ("shape", None),
        " ": ("shape", None),
        ",a,2.5,x": ("number", "size"),
        "1,a,3000000000,1": ("number", "size"),
        "1,a,inf,1": ("number", "size"),
        '1,a,1,"9,5"': ("number", "amount"),
        "ID,name,size,amount": ("number", "id"),
        "NULL,a,1,1": ("key", "id"),
    }
    raw_lines = [*skipped, *accepted, *rejected]
    lines_df = make_source_df(
        spark,
        "application_lines",
        [(i, "file", i + 1, text) for i, text in enumerate(raw_lines)],
    )
    ingested_df = intake.ingest_lines(lines_df, RECORD_SCHEMA, str(tmp_path))
    assert {
        raw_lines[line_id]: tuple(fields) for line_id, *fields in ingested_df.collect()
    } == accepted
    quarantined_rows = read_table(spark, str(tmp_path), "quarantine").collect()
    assert {
        row.line_text: (row.reason, row.bad_column) for row in quarantined_rows
    } == rejected


def test_single_mismatched_value_widens_inferred_column_type_per_file(spark):
    raw_lines = [
        ("a", "1,x,2,NA"),
        ("a", "2,7,3,"),
        ("a", "too,short"),
        ("b", "1,7,2.0,1"),
        ("b", f"{2**63},inf,3,"),
    ]
    lines_df = make_source_df(
        spark,
        "application_lines",
        [(i, file_name, i, text) for i, (file_name, text) in enumerate(raw_lines)],
    )
    assert collect_sorted_rows(intake.infer_column_types(lines_df, RECORD_SCHEMA)) == [
        ("a", "amount", "double", 0, 2),
        ("a", "id", "bigint", 2, 0),
        ("a", "name", "string", 2, 0),
        ("a", "size", "bigint", 2, 0),
        ("b", "amount", "double", 1, 1),
        ("b", "id", "double", 2, 0),
        ("b", "name", "double", 2, 0),
        ("b", "size", "double", 2, 0),
    ]


def test_lookup_reads_only_buckets_matching_batch_keys(spark):
    bucketed_copy = BucketedCopy.of(spark.range(200), "id")
    batch_df = create_local_table(spark, "id int", [(7,), (7,)])
    table_dir = Path(urlsplit(bucketed_copy.stored.inputFiles()[0]).path).parent.parent
    assert corrupt_other_buckets(table_dir, collect_bucket_ids(batch_df, "id"))
    assert (
        collect_sorted_rows(bucketed_copy.matching(batch_df)) == [(7,)]
        and collect_sorted_rows(bucketed_copy.matching(batch_df.limit(0))) == []
    )


def test_scratch_tables_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as stage:
        files = stage(spark.range(3)).inputFiles()
        assert all(exists(spark, file) for file in files)
        raise ZeroDivisionError
    assert files and not any(exists(spark, file) for file in files)


def test_scratch_paths_use_session_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        conf={CHECKPOINT_SETTING: f"file://{tmp_path}/"},
    )
    assert str(tmp_path) in shared_folder(stub_session) == shared_folder(stub_session)
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "purpose")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_line_numbers_are_preserved_across_file_splits(spark, any_slices, tmp_path):
    lines_by_file = {
        "long.csv": [f"{i},é" if i % 9 else "" for i in range(600)],
        "short.csv": ["same", "same"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = intake.read_lines(spark, str(tmp_path)).collect()
    expected = {
        (name, line_no): line
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    }
    assert {
        (row.file_name.split("/")[-1], row.line_no): row.line_text for row in rows
    } == expected
    assert len({row.line_id for row in rows}) == len(expected)


def test_csv_source_is_parsed_once_and_cached_as_parquet(spark, tmp_path):
    (tmp_path / "train_markup.csv").write_text("SK_ID_CURR,SAMPLE\n1,OOS\n")
    tables = Tables(spark, str(tmp_path))
    first_df = tables["train_markup"]
    second_df = tables["train_markup"]
    assert collect_sorted_rows(second_df) == [(1, "OOS")]
    assert first_df.inputFiles() == second_df.inputFiles() and all(
        path.endswith(".parquet") for path in first_df.inputFiles()
    )
