"""Test operators against brute-force results on skewed random data where one hot key has a third of the rows."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tellerhouse.operators import joins, temporal
from tellerhouse.operators.dedup import deduplicate, deduplicate_with_counts
from tellerhouse.operators.lookback import Lookback
from tellerhouse.operators.running import (
    with_quantile_scores,
    with_running_totals,
    with_previous_row,
)
from tellerhouse.operators.skew import Salting, build_range_partitioner, fits_broadcast
from tellerhouse.session import session_settings
from tests.builders import make_df, make_timestamp
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

EVENTS_SCHEMA = "key string, ts timestamp, amount bigint, tag string"
HOUR = timedelta(hours=1)


def nulls_first(values):
    return [(value is not None, value) for value in values]


@pytest.fixture(scope="module")
def events():
    """Generate events on a coarse time grid, some offset by a microsecond, to exercise ties and window boundaries."""
    rng = random.Random(5)
    return [
        (
            "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(80)}",
            make_timestamp(
                rng.randrange(150) * 1200
                + rng.choice([0, 0, 0, 1e-6, 5, 15, 599, 600, 601])
            ),
            rng.choice([None, -3, 1, 2, 50]),
            rng.choice([None, "a", "b", f"t{rng.randrange(200)}"]),
        )
        for _ in range(1500)
    ]


def test_deduplication_is_independent_of_partitioning(spark, events):
    rows = [*events, (None, None, 2, "x"), (None, None, None, "y")]
    key_counts = Counter(row[0] for row in rows)
    expected = [
        min((row for row in rows if row[0] == key), key=nulls_first)
        for key in key_counts
    ]
    order_by = ["ts", "amount", "tag"]
    shuffled_df = make_df(spark, EVENTS_SCHEMA, rows).repartition(7)
    assert_rows_equal(
        collect_sorted_rows(
            deduplicate(deduplicate(shuffled_df, "key", order_by), "key", order_by)
        ),
        expected,
    )
    assert_rows_equal(
        collect_sorted_rows(deduplicate_with_counts(shuffled_df, "key", order_by)),
        [(*row, key_counts[row[0]]) for row in expected],
    )


def test_hot_keys_are_detected_and_salted(spark, events):
    df = make_df(spark, EVENTS_SCHEMA, events)
    salting = Salting.for_rows(df, "key")
    assert set(collect_sorted_rows(df.filter(salting.is_hot()), "key")) == {("hot",)}
    assert (
        max(
            size
            for *_, size in collect_sorted_rows(
                salting.scatter(df).groupBy(*salting.on).count()
            )
        )
        < len(events) / 20
    )


def test_salting_distributes_identical_rows_deterministically(spark):
    duplicates_df = spark.range(0, 1600, numPartitions=16).select(
        F.lit("hot").alias("key")
    )
    salt_counts_df = (
        Salting.for_rows(duplicates_df, "key")
        .scatter(duplicates_df)
        .groupBy("_salt")
        .count()
    )
    assert salt_counts_df.count() >= 8
    assert collect_sorted_rows(salt_counts_df) == collect_sorted_rows(
        salt_counts_df.select("*")
    )


def test_range_partitions_are_balanced_and_cover_each_row_once(spark, events):
    df = make_df(spark, EVENTS_SCHEMA, events)
    partitioner = build_range_partitioner(df, ["key", "ts"], parts=10)
    partitioned_df = partitioner.numbered(df, "range")
    sizes = dict(collect_sorted_rows(partitioned_df.groupBy("range").count()))
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) < len(events) / 6
    for range_id in (0, 4, 9):
        assert partitioned_df.filter(
            partitioner.holds(range_id) != (F.col("range") == range_id)
        ).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, no_broadcast, how):
    fact_df = make_df(spark, EVENTS_SCHEMA, [*events, (None, None, 1, None)])
    dim_df = make_df(
        spark,
        "key string, owner int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert not fits_broadcast(dim_df)
    assert_rows_equal(
        collect_sorted_rows(joins.join_dimension(fact_df, dim_df, "key", how)),
        collect_sorted_rows(fact_df.join(dim_df, "key", how)),
    )


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(spark, "k string, a int", [("x", 1), (None, 2), ("y", 3)])
    right_df = make_df(spark, "k string, b int", [("x", 7), (None, 8), ("z", 9)])
    assert collect_sorted_rows(
        joins.null_safe_semi_join(left_df, right_df.select("k"))
    ) == [(None, 2), ("x", 1)]
    assert collect_sorted_rows(
        joins.null_safe_anti_join(left_df, right_df.select("k"))
    ) == [("y", 3)]
    joined_df = joins.full_outer_join_all(["k"], left_df, right_df)
    assert collect_sorted_rows(joined_df) == [
        (None, 2, 8),
        ("x", 1, 7),
        ("y", 3, None),
        ("z", None, 9),
    ]


@pytest.mark.parametrize("group_by", ["key", None])
def test_running_totals(spark, events, group_by):
    rows = sorted(events + [events[0]] * 300, key=nulls_first)
    expected = []
    for _, group in groupby(rows, key=lambda row: group_by and row[0]):
        group = list(group)
        running_sums = accumulate(row[2] or 0 for row in group)
        expected += [
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(zip(group, running_sums), start=1)
        ]
    order_by = [name for name in ("key", "ts", "amount", "tag") if name != group_by]
    totals = {"place": F.lit(1), "so_far": F.col("amount")}
    assert_rows_equal(
        collect_sorted_rows(
            with_running_totals(
                make_df(spark, EVENTS_SCHEMA, rows[::-1]), order_by, totals, group_by
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values", [[], [7], [1, 1, 1, 1, 2], [n * n % 37 for n in range(203)] + [5] * 100]
)
def test_quantile_scores(spark, values):
    scored_df = with_quantile_scores(
        make_df(spark, "v int", [(value,) for value in values]),
        {"score": F.col("v")},
        levels=5,
    )
    assert_rows_equal(
        collect_sorted_rows(scored_df),
        [
            (v, 1 + 5 * sum(other < v for other in values) // len(values))
            for v in values
        ],
    )


def test_lookback(spark, events):
    expected = []
    for key, ts, amount, tag in events:
        history = [row for row in events if row[0] == key and row[1] < ts]
        count_1h = sum(ts - row[1] <= HOUR for row in history)
        amount_24h = sum(row[2] or 0 for row in history if ts - row[1] <= 24 * HOUR)
        is_new = tag and all(row[3] != tag for row in history)
        expected.append(
            (
                key,
                ts,
                amount,
                tag,
                count_1h,
                amount_24h,
                max((row[1] for row in history), default=None),
                is_new,
            )
        )
    lookback = Lookback(
        "key",
        "ts",
        {"n": (F.lit(1), HOUR), "moved": (F.col("amount"), 24 * HOUR)},
        {"new": "tag"},
    )
    incomplete_rows = [(None, make_timestamp(), 1, "a"), ("hot", None, 1, "a")]
    assert_rows_equal(
        collect_sorted_rows(
            lookback.apply(make_df(spark, EVENTS_SCHEMA, events + incomplete_rows))
        ),
        expected,
    )


def test_lookback_parallelism_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(400_000 * cores).selectExpr(
        "id DIV 10 AS key", "timestamp_seconds(id) AS ts"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = Lookback("key", "ts", {"earlier": (F.lit(1), HOUR)}).apply(df)
        partition_stats = collect_sorted_rows(
            result_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.sum("earlier")
            )
        )
    assert (
        sum(prior_count for *_, prior_count in partition_stats) == 45 * 40_000 * cores
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 300_000


def test_hot_key_burst_within_one_hour_is_distributed_across_partitions(
    spark, no_broadcast
):
    is_hot, id_col = F.col("id") % 3 == 0, F.col("id")
    df = spark.range(9000, numPartitions=4).select(
        F.when(is_hot, -1).otherwise(id_col).alias("key"),
        F.timestamp_millis(id_col * 100).alias("ts"),
        "id",
    )
    results = {
        "partner": temporal.asof_join(
            df, df.toDF("key", "at", "partner"), "key", ("ts", "at"), HOUR
        ),
        "previous.id": temporal.find_successors_within(df, ["key"], "ts", HOUR),
        "3 * (earlier - 1)": Lookback("key", "ts", {"earlier": (F.lit(1), HOUR / 2)})
        .apply(df)
        .filter("earlier > 0"),
    }
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for prev_id_expr, result_df in results.items():
            actual = collect_sorted_rows(
                result_df.selectExpr(
                    "id", f"{prev_id_expr} AS before", "spark_partition_id()"
                )
            )
            assert [row[:2] for row in actual] == [
                (i, i - 3) for i in range(3, 9000, 3)
            ]
            assert (
                max(Counter(partition_id for *_, partition_id in actual).values())
                < len(actual) / 2
            )


def test_with_previous_row_handles_duplicates(spark, events):
    rows = sorted([row[:2] for row in events] + [events[0][:2]] * 300)
    expected = [
        (*row, prev_row[1])
        for prev_row, row in zip(rows, rows[1:])
        if prev_row[0] == row[0]
    ]
    result_df = with_previous_row(
        make_df(spark, "key string, ts timestamp", rows[::-1]), ["key"], ["ts"]
    )
    assert_rows_equal(
        collect_sorted_rows(
            result_df.select("key", "ts", F.col("previous.ts").alias("before"))
        ),
        expected,
    )


def test_bloom_prefilter_keeps_matches_with_few_false_positives_and_no_shuffle(
    spark, no_broadcast
):
    df = spark.range(50_000).select(F.nullif("id", F.lit(7)).alias("key"))
    filtered_df = joins.bloom_prefilter(
        df, make_df(spark, "key long", [(None,), *[(key,) for key in range(100, 600)]])
    )
    assert filtered_df.filter("key IS NULL OR key BETWEEN 100 AND 599").count() == 501
    assert filtered_df.count() < 1000
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_asof_join(spark, events):
    left_rows = events[:900]
    right_rows = [(key, ts, i) for i, (key, ts, *_) in enumerate(events[900:])]
    expected = []
    for row in left_rows:
        candidates = [
            right[1:]
            for right in right_rows
            if right[0] == row[0] and row[1] - HOUR <= right[1] < row[1]
        ]
        expected += [(*row, *max(candidates))] if candidates else []
    right_df = make_df(
        spark,
        "key string, at timestamp, number int",
        [*right_rows, (None, make_timestamp(), 0), ("hot", None, 0)],
    )
    left_df = make_df(
        spark, EVENTS_SCHEMA, [*left_rows, (None, make_timestamp(1), 0, None)]
    )
    assert_rows_equal(
        collect_sorted_rows(
            temporal.asof_join(
                left_df, right_df, "key", ("ts", "at"), HOUR, [F.desc("number")]
            )
        ),
        expected,
    )


def test_finds_successors_within_max_gap(spark, events):
    max_gap = timedelta(minutes=10)
    rows = sorted((key, ts, i) for i, (key, ts, *_) in enumerate(events))
    expected = [
        (row[2], prev[2])
        for prev, row in zip(rows, rows[1:])
        if prev[0] == row[0] and row[1] - prev[1] <= max_gap
    ]
    result_df = temporal.find_successors_within(
        make_df(spark, "key string, ts timestamp, n int", rows), ["key"], "ts", max_gap
    )
    assert_rows_equal(
        collect_sorted_rows(result_df.select("n", F.col("previous.n").alias("before"))),
        expected,
    )


def test_sessionization(spark, events):
    gap, expected = timedelta(minutes=10), []
    for key, ts in sorted(row[:2] for row in events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))
    batch_dfs = [
        make_df(spark, EVENTS_SCHEMA, batch) for batch in (events[:700], events[700:])
    ]
    partial_sessions_df = joins.union_all(
        temporal.sessionize_by_slot(df, "key", "ts", gap, {"n": F.count("*")})
        for df in batch_dfs
    )
    assert_rows_equal(
        collect_sorted_rows(temporal.merge_sessions(partial_sessions_df, "key", gap)),
        expected,
    )
