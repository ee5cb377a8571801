import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators.columns import (
    melt,
    nan_to_null,
    downcast_numeric_columns,
    one_hot,
    recode,
)
from riskframe.operators.concurrency import map_concurrently
from riskframe.operators.dictionary import encode_with_dictionary, learn_dictionary
from riskframe.operators.joins import semi_join, join_all, lookup_join
from riskframe.operators.ordered import (
    OrderedGroups,
    top_n_per_group,
    newest_first,
    with_row_number,
)
from riskframe.operators.skew import (
    CUT_CHARACTERS,
    groups_fit_one_task,
    compute_range_bounds,
    find_hot_groups,
    split_into_batches,
)
from riskframe.sources.small_tables import create_local_table
from tests.helpers import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_skewed_rows(num_rows=3000):
    """Generate rows with a hot key (a third of the rows), null keys, and tied or null days."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdefghi")
    days = [None, *range(-200, 0)]
    return [
        (rng.choice(keys), rng.choice(days), row_id, rng.randint(-5, 9))
        for row_id in range(num_rows)
    ]


def test_running_totals_match_python_reference(spark, any_slices):
    rows = generate_skewed_rows()
    df = create_local_table(spark, "key string, day int, id int, amount int", rows)
    groups = OrderedGroups.of(df, ["key"], [*newest_first("day"), "id"])
    result_df = (
        groups.accumulate({"amount": F.col("amount")})
        .accumulate({"twice": F.col("amount_running")})
        .rows
    )

    running_sums = Counter()
    nested_sums = Counter()
    totals = Counter()
    expected = []
    for key, _, _, amount in rows:
        totals[key] += amount
    for key, _, row_id, amount in sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    ):
        running_sums[key] += amount
        nested_sums[key] += running_sums[key]
        expected.append((row_id, running_sums[key], totals[key], nested_sums[key]))
    assert collect_sorted_rows(
        result_df, "id", "amount_running", "amount_total", "twice_running"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "day",
    ["id", "IF(id % 3 = 0, id, 5000)", "7"],
    ids=["distinct", "mostly copies", "copies"],
)
def test_row_number_splits_large_group_across_partitions(spark, small_slices, day):
    df = spark.range(20_000).selectExpr("1 AS key", f"{day} AS day")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, ["key"], ["day"], "n").select(
            "n", "day", F.spark_partition_id()
        )
        row_numbers, days, partition_ids = zip(
            *collect_sorted_rows(numbered_df), strict=True
        )
    assert list(row_numbers) == list(range(1, 20_001))
    assert list(days) == sorted(days)
    assert max(Counter(partition_ids).values()) < 20_000 / 3


def test_long_strings_are_truncated_in_range_bounds_but_sorted_by_full_value(
    spark, small_slices
):
    texts = [None, *(f"{i % 200:03}{'é' * 1000}{i * 7 % 2000}" for i in range(2000))]
    df = create_local_table(spark, "text string", zip(texts))
    bounds = compute_range_bounds(df, F.struct(F.lit(0).alias("group"), "text"))
    lengths = [len(bound.text) for bound in df.select(bounds.values).first()[0]]
    assert len(lengths) > 10 and max(lengths) == CUT_CHARACTERS
    numbered_df = with_row_number(df, [], ["text"], "n")
    assert collect_sorted_rows(numbered_df, "n", "text") == list(
        enumerate([None, *sorted(texts[1:])], start=1)
    )


def test_row_number_is_correct_when_recomputation_changes_row_order(
    spark, small_slices
):
    df = spark.range(0, 9000, 1, 6).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "IF(id % 2 = 0, id, 7) AS day"
    )
    random_order_df = df.sortWithinPartitions(
        F.expr("java_method('java.lang.Math', 'random')")
    )
    expected_df = df.selectExpr(
        "*", "CAST(row_number() OVER (PARTITION BY key ORDER BY day) AS BIGINT) AS n"
    )
    assert_tables_equal(
        with_row_number(random_order_df, ["key"], ["day"], "n"), expected_df
    )


def test_row_number_uses_plain_window_for_large_table_with_small_groups(
    spark, small_slices
):
    numbered_df = with_row_number(
        spark.range(20_000).selectExpr("id", "id DIV 4 AS key"), ["key"], ["id"], "n"
    )
    assert all(row.n == row.id % 4 + 1 for row in numbered_df.collect())
    assert "Join" not in get_physical_plan(numbered_df)


def test_groups_fit_one_task_when_row_count_or_share_is_small(spark):
    assert groups_fit_one_task(spark, 1, 1000) and groups_fit_one_task(
        spark, 10_000, 10**6
    )
    assert not groups_fit_one_task(spark, 3, 10**9)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert not groups_fit_one_task(spark, 540, 10**8)
        assert split_into_batches(spark, range(10), 10**8) == [
            range(4),
            range(4, 8),
            range(8, 10),
        ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert not groups_fit_one_task(spark, 500, 10**9)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = create_local_table(
        spark, "key int, day int", [(1, -3), (1, None), (1, -1), (1, -2), (2, None)]
    ).repartition(3)
    latest_df = top_n_per_group(df, ["key"], newest_first("day"), 2, "n")
    assert collect_sorted_rows(latest_df) == [(1, -2, 2), (1, -1, 1), (2, None, 1)]
    assert "2, Partial" in get_physical_plan(latest_df)


def test_hot_key_detection_skips_small_tables(spark, request):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    assert find_hot_groups(df, ["key"]) == [{}]
    request.getfixturevalue("small_slices")
    (hot_groups,) = find_hot_groups(df, ["key"])
    assert list(hot_groups) == list(spark.sql("SELECT xxhash64(-1L)").first())


def test_lookup_join_without_hot_keys_reuses_aggregate_partitioning(
    spark, small_slices
):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "id % 1000 AS key")
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined_df.collect()) == {60: 60_000}
        assert get_physical_plan(joined_df).count("Exchange") == 2


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_joins_spread_hot_key_across_partitions_even_for_duplicate_rows(
    spark, small_slices, key_type
):
    key_expr = f"CAST(CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 1 END AS {key_type}) AS key"
    df = spark.range(0, 60_000, 1, 24).selectExpr(key_expr)
    with session_settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        lookup_rows = (
            lookup_join(df, df.groupBy("key").count(), ["key"])
            .select("count", F.spark_partition_id())
            .collect()
        )
        semi_join_rows = (
            semi_join(df, spark.range(20).toDF("key"))
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert Counter(count for count, _ in lookup_rows) == {
        1: 6000,
        None: 6000,
        48_000: 48_000,
    }
    assert Counter(key for key, _ in semi_join_rows) == {0: 1, 10: 1, 1: 48_000}
    for rows in (lookup_rows, semi_join_rows):
        assert (
            max(Counter(partition_id for _, partition_id in rows).values())
            < len(rows) / 3
        )


def test_join_all_preserves_schema_of_wide_and_narrow_tables(spark):
    wide_df = spark.range(2).selectExpr(
        "id", *(f"CAST(id + {i} AS INT) AS `w.{i}`" for i in range(9))
    )
    narrow_df = spark.range(1, 5).selectExpr("id", "'x' AS text")
    joined_df = join_all(
        spark.range(3).selectExpr("'row' AS label", "id"), [wide_df, narrow_df], "id"
    )
    assert joined_df.dtypes == [
        ("label", "string"),
        *wide_df.dtypes,
        ("text", "string"),
    ]
    assert collect_sorted_rows(joined_df) == [
        ("row", 0, *range(9), None),
        ("row", 1, *range(1, 10), "x"),
        ("row", 2, *[None] * 9, "x"),
    ]


@pytest.mark.parametrize(("broadcast_bytes", "fits"), [(10_000, False), (20_000, True)])
def test_dictionary_encoding_uses_code_point_order(
    spark, any_slices, monkeypatch, broadcast_bytes, fits
):
    monkeypatch.setattr("riskframe.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    categories = [
        "b",
        "B",
        "a ",
        "a",
        "é",
        "～",
        "🙂",
        *(f"value {i}" for i in range(200)),
    ]
    dictionary = learn_dictionary(
        create_local_table(spark, "kind string", zip([*categories, *categories, None])),
        ["kind"],
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        input_df = create_local_table(
            spark, "kind string", zip([*categories, "unseen", None])
        )
        encoded_df = encode_with_dictionary(input_df, dictionary, ["kind"])
        assert dict(encoded_df.collect()) == {
            **{text: code for code, text in enumerate(sorted(categories))},
            "unseen": -1,
            None: -1,
        }
        assert ("BroadcastHashJoin" in get_physical_plan(encoded_df)) == fits


def test_column_operators(spark):
    df = create_local_table(
        spark,
        "id bigint, n bigint, x double, s string",
        [(1, 2, math.nan, "a"), (2, 3, 1e60, None)],
    )
    assert collect_sorted_rows(
        recode(df, {"n": {2: 3, 3: None}, "s": {"A": "b"}}), "n", "s"
    ) == [(None, None), (3, "a")]
    assert collect_sorted_rows(one_hot(df, "s", ["a", "B"]), "s_a", "s_b") == [
        (0, 0),
        (1, 0),
    ]
    downcast_df = downcast_numeric_columns(nan_to_null(df), keep=["id"])
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "bigint",
        "int",
        "float",
        "string",
    ]
    assert collect_sorted_rows(downcast_df, "x") == [(None,), (math.inf,)]
    melted_df = melt(df, ["id"], ["n", "s"], "name", "value", "string")
    assert collect_sorted_rows(melted_df) == [
        (1, "n", "2"),
        (1, "s", "a"),
        (2, "n", "3"),
        (2, "s", None),
    ]
    assert melt(df, ["id"], [], "name", "value", "double").count() == 0


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 20]
    ) == [30, 1, 20]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
