"""Test operators against brute-force implementations on data with skewed keys, ties and nulls."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from wattledger.operators import joins, latest, ranking, sequences
from wattledger.operators.components import find_connected_components
from wattledger.operators.constraints import find_key_violations, count_orphans
from wattledger.operators.expectations import filter_valid_rows, evaluate_rules

KEYS = ["hot", "hot", "hot", "a", "b", None]


def generate_random_rows(seed, num_rows, *value_pools):
    rng = Random(seed)
    return [tuple(rng.choice(pool) for pool in value_pools) for _ in range(num_rows)]


def nulls_first_key(row):
    return [(value is not None, value) for value in row]


def hour(offset):
    return datetime(1969, 12, 29) + timedelta(hours=offset)


@pytest.fixture
def series():
    """Return a time series spanning the Unix epoch, with at most one value per key and hour."""
    rows = generate_random_rows(5, 500, "ab", range(150), [-2.5, 0.0, 1.0, 3.0, 1e12])
    return {(key, offset): value for key, offset, value in rows}


def make_series_df(spark, series):
    rows = [(key, hour(offset), value) for (key, offset), value in series.items()]
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")


def test_get_latest_per_key_breaks_ties_by_remaining_columns(spark):
    rows = generate_random_rows(1, 40, KEYS, [None, "x", "y"], [None, 1, 2])
    df = spark.createDataFrame(rows, "k string, rest string, seq int")
    sorted_rows = sorted(rows, key=lambda row: nulls_first_key([row[2], row[1]]))
    expected = {row[0]: row for row in sorted_rows}.values()
    assert_same_rows(latest.get_latest_per_key(df, ["k"], ["seq"]), expected)


def test_join_latest_per_key_keeps_unmatched_keys(spark):
    sources = {
        "left": spark.createDataFrame(
            [("a", 1), ("a", 2), ("b", 1)], "k string, seq int"
        ),
        "right": spark.createDataFrame([("b", 5), ("c", 6)], "k string, seq int"),
    }
    latest_df = latest.join_latest_per_key(sources, ["k"], ["seq"])
    expected = [("a", 2, None), ("b", 1, 5), ("c", None, 6)]
    assert_same_rows(latest_df.select("k", "left.seq", "right.seq").collect(), expected)


@pytest.mark.parametrize(("order", "winner"), [(["seq"], 5), ([], 3)])
def test_merge_by_key(spark, order, winner):
    target = spark.createDataFrame(
        [("kept", 1), ("both", 5), (None, 1)], "k string, seq int"
    )
    updates = spark.createDataFrame(
        [("new", 1), ("both", 3), (None, 2)], "k string, seq int"
    )
    expected = [("kept", 1), ("new", 1), ("both", winner), (None, 2)]
    assert_same_rows(latest.merge_by_key(target, updates, ["k"], order), expected)


def test_incremental_inner_join_returns_only_new_matches(spark):
    def make_input_df(seed):
        return spark.createDataFrame(
            generate_random_rows(seed, 6, KEYS, [1, 2]), f"k string, v{seed % 3} int"
        )

    old_dfs = [make_input_df(seed) for seed in (0, 1, 2)]
    new_dfs = [make_input_df(seed) for seed in (3, 4, 5)]
    joined_df = joins.join_all(
        [old.union(new) for old, new in zip(old_dfs, new_dfs)], ["k"]
    )
    expected_df = joined_df.exceptAll(joins.join_all(old_dfs, ["k"]))
    assert_same_rows(joins.incremental_inner_join(old_dfs, new_dfs, ["k"]), expected_df)


@pytest.mark.parametrize("max_key_rows", [1, 50, 1000])
def test_with_lag_matches_window_lag_regardless_of_key_splitting(
    spark, configure, max_key_rows
):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = generate_random_rows(2, 200, KEYS, [None, 1, 1, 2, 3], [None, 1.0, 2.0])
    df = spark.createDataFrame(rows, "k string, seq int, v double")
    window_lag = F.lag("v").over(Window.partitionBy("k").orderBy("seq", "v"))
    lagged_df = sequences.with_lag(df, ["k"], ["seq"], ["v"], max_key_rows)
    assert_same_rows(lagged_df, df.withColumn("previous_v", window_lag))


def test_with_lag_by_block_skips_empty_blocks(spark):
    df = spark.createDataFrame(
        generate_random_rows(3, 60, KEYS, [None, *range(90)]), "k string, seq int"
    )
    window_lag = F.lag("seq").over(Window.partitionBy("k").orderBy("seq"))
    lagged_df = sequences.with_lag_by_block(
        df, ["k"], ["seq"], ["seq"], expr("seq div 5")
    )
    assert_same_rows(lagged_df, df.withColumn("previous_seq", window_lag))


def test_with_lag_differences_sorts_nulls_first_and_propagates_null_values(spark):
    expected = [
        ("a", None, 10, None),
        ("a", 1, 4, -6),
        ("a", 2, None, None),
        ("a", 3, 9, None),
        ("a", 7, 10, 1),
        ("b", 1, 5, None),
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "k string, seq int, v int"
    )
    assert_same_rows(
        sequences.with_lag_differences(df, ["k"], ["seq"], {"step": "v"}), expected
    )


@pytest.mark.parametrize(
    ("min_hours", "block_hours"), [(1, 1), (4, 3), (6, 7), (2, 1000)]
)
def test_consecutive_runs_span_block_boundaries(spark, series, min_hours, block_hours):
    expected = []
    indexed_hours = enumerate(sorted(series))
    for (key, _), run in groupby(
        indexed_hours, lambda item: (item[1][0], item[1][1] - item[0])
    ):
        offsets = [offset for _, (_, offset) in run]
        peak = max(series[key, offset] for offset in offsets)
        if len(offsets) >= min_hours:
            expected.append(
                (key, hour(offsets[0]), hour(offsets[-1]), len(offsets), peak)
            )
    df = make_series_df(spark, series)
    runs_df = sequences.find_consecutive_runs(
        df, ["k"], "t", {"v": F.max}, min_hours, block_hours
    )
    assert_same_rows(runs_df, expected)


@pytest.mark.parametrize(
    ("hours", "periods_per_block"), [(1, 1), (5, 1), (7, 3), (168, 12)]
)
def test_rolling_aggregates_use_time_based_windows(
    spark, series, hours, periods_per_block
):
    expected = []
    for (key, offset), value in series.items():
        window_keys = [(key, offset - lag) for lag in range(hours)]
        values = [
            series[window_key] for window_key in window_keys if window_key in series
        ]
        expected.append(
            (key, hour(offset), value, len(values), sum(values), max(values))
        )
    df = make_series_df(spark, series)
    rolling_df = sequences.with_rolling_aggregates(
        df, ["k"], "t", "v", hours, periods_per_block
    )
    assert_same_rows(rolling_df, expected)


def test_ranks_and_medians_are_exact(spark):
    numbers = [-1e300, -2.0, -1e-12, 0.0, 1e-12, 1.0, 1.0, 1.0001, 1.0002, 50.0, 1e300]
    rows = generate_random_rows(4, 80, "aaabcdefg", numbers)
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = spark.createDataFrame(rows, "k string, v double")

    ranks = [
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in rows
    ]
    assert_same_rows(ranking.with_descending_rank(df, ["k"], "v", "rank"), ranks)
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(ranking.compute_medians(df, ["k"], "v", "median"), medians)


def test_connected_components_resolve_long_shuffled_chain(spark):
    chain = Random(6).sample(range(30), 30)
    edges = [(node, label) for label in range(29) for node in chain[label : label + 2]]
    star = [(node, 100) for node in range(40, 50)]
    memberships_df = spark.createDataFrame(
        [*edges, *star, (99, 200)], "node int, label int"
    )
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 40) for node in range(41, 50)
    ]
    assert_same_rows(
        find_connected_components(memberships_df, "node", ["label"]), expected
    )


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = spark.createDataFrame([(1,), (2,), (7,), (None,)], "x int")
    rules = {"small": "x < 5", "odd": "x % 2 = 1", "any": "true"}
    assert_same_rows(filter_valid_rows(df, rules), [(1,)])
    assert_same_rows(
        evaluate_rules(df, rules), [("small", 2, 2), ("odd", 2, 2), ("any", 4, 0)]
    )
    assert_same_rows(
        evaluate_rules(df.filter("false"), rules), [(rule, 0, 0) for rule in rules]
    )


def test_find_key_violations_reports_duplicates_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", None)], "k string, y int"
    )
    expected = [("k", "a", None, 3), ("k,y", "a", 1, 2), ("k,y", "b", None, 1)]
    assert_same_rows(find_key_violations(df, ["k"], ["k", "y"]), expected)


def test_count_orphans_includes_empty_child_tables(spark):
    parent_df = spark.createDataFrame([("a",), ("a",)], "k string")
    child_df = spark.createDataFrame(
        [("a",), ("b",), ("b",), ("c",), (None,)], "k string"
    )
    counts_df = count_orphans(
        {"full": child_df, "empty": child_df.filter("false")}, parent_df, "k"
    )
    assert_same_rows(counts_df, [("full", 5, 1, 3, 2), ("empty", 0, 0, 0, 0)])
