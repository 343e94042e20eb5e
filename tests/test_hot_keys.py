"""Skew-handling operators must match their naive equivalents and distribute hot keys across partitions."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from py4j.clientserver import JavaClient
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, when

from metropanel.operators.ordering import (
    exact_medians,
    exact_quantiles,
    with_ranks,
    with_row_numbers,
)
from metropanel.operators.ranges import Ranges
from metropanel.operators.skew import (
    compute_salt_factor,
    join_distinct,
    join_lookup,
    filter_by_values,
)
from metropanel.operators.temporal import as_of_join_max, build_scd2_history
from tests.builders import (
    make_df,
    hour,
    sort_rows,
    largest_partition_share,
    collect_sorted,
)

# In the inputs below, one key or value accounts for over half the rows. Each task must get less than a third.
MAX_TASK_SHARE = 1 / 3
SCORES_SCHEMA = "id int, team string, score double"


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def scores(draw):
    def random_score():
        return draw.choice(
            [0.0] * 8
            + [-0.0, draw.gauss(0, 1), draw.gauss(0, 1), float(draw.randrange(3))]
        )

    skewed_rows = [
        (i, draw.choice(["big"] * 10 + ["small", None]), random_score())
        for i in range(1500)
    ]
    gaussian_rows = [(2000 + i, "spread", draw.gauss(0, 1)) for i in range(200)]
    return [
        *skewed_rows,
        *gaussian_rows,
        (-1, "one", 4.0),
        (-2, "two", -9.0),
        (-3, "two", 11.0),
    ]


@pytest.mark.parametrize(
    "value",
    ["id / 7", "string(id)", "struct(nullif(id % 3, 0) AS first, id AS second)"],
)
def test_range_buckets_are_ordered_and_balanced(spark, value):
    df = spark.range(4000).select(expr(value).alias("value"))
    ranges = Ranges.of(df, col("value"), 10)
    buckets = [
        bucket
        for (bucket,) in df.orderBy("value")
        .select(ranges.number(col("value")))
        .collect()
    ]
    assert buckets == sorted(buckets) and set(buckets) == set(range(ranges.count))
    assert max(map(buckets.count, set(buckets))) < 800


def test_range_bucketing_avoids_py4j_call_per_range(spark, monkeypatch):
    original_send = JavaClient.send_command
    call_counter = itertools.count()

    def counting_send(*args, **kwargs):
        next(call_counter)
        return original_send(*args, **kwargs)

    monkeypatch.setattr(JavaClient, "send_command", counting_send)
    df = spark.range(160_000)
    ranges = Ranges.of(df, col("id"), 80_000)
    assert df.where(ranges.number(col("id")) != floor(col("id") / 2)).count() == 0
    assert next(call_counter) < ranges.count / 4


def test_non_broadcast_lookup_join_distributes_hot_key(spark, large_data_plans):
    df = spark.range(6000).select(
        when(col("id") < 4000, 7).otherwise(col("id")).alias("key"), "id"
    )
    joined_df = join_lookup(
        df,
        make_df("key int, label string", [(7, "hot"), (5000, "cold")]),
        ["key"],
        "left",
    )
    assert collect_sorted(joined_df.groupBy("label").count()) == [
        (None, 1999),
        ("cold", 1),
        ("hot", 4000),
    ]
    assert largest_partition_share(joined_df) < MAX_TASK_SHARE


def test_uniform_keys_need_no_salting(spark):
    assert compute_salt_factor(spark.range(50_000), ["id"]) is None
    assert compute_salt_factor(spark.range(0), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_data_plans, how):
    id_col = col("id")
    distinct_df = spark.range(6000).select(
        when(id_col < 4000, 7).when(id_col < 5900, id_col % 50).alias("key"), "id"
    )
    lookup_df = make_df(
        "key int, label string", [(7, "hot"), (8, "cold"), (999, "unused")]
    )
    joined_df = join_distinct(distinct_df.union(distinct_df), lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        distinct_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key(spark, configure, large_data_plans):
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(40_000).withColumn("key", greatest("id", lit(30_000)))
    lookup_df = df.groupBy("key").count()
    assert largest_partition_share(df.join(lookup_df, "key")) > 0.75
    assert (
        largest_partition_share(join_distinct(df, lookup_df, ["key"])) < MAX_TASK_SHARE
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("10MB", True), ("100", False)])
def test_filter_by_values_respects_broadcast_threshold(
    spark, configure, capsys, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(4000).select(
        least("id", lit(20)).alias("key"), (col("id") % 3).alias("rest")
    )
    filtered_df = filter_by_values(
        df, "key", df.where("key >= 17").groupBy("key").count()
    )
    filtered_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted(filtered_df) == [
        (17, 2),
        (18, 0),
        (19, 1),
        (20, 0),
        (20, 1),
        (20, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(scores, partitions):
    numbered_df = with_row_numbers(
        make_df(SCORES_SCHEMA, scores).repartition(partitions), ["team", "id"], "place"
    )
    expected = sort_rows((team, row_id) for row_id, team, _ in scores)
    assert [(row.place, (row.team, row.id)) for row in numbered_df.collect()] == list(
        enumerate(expected, start=1)
    )
    assert largest_partition_share(numbered_df) < MAX_TASK_SHARE


def test_rank_is_one_plus_count_of_greater_rows(scores, large_data_plans):
    ranked_df = with_ranks(
        make_df(SCORES_SCHEMA, scores), "score", {"overall": [], "in_team": ["team"]}
    )
    expected = [
        (
            row_id,
            1 + sum(row[2] > score for row in scores),
            1 + sum(row[2] > score for row in scores if row[1] == team),
        )
        for row_id, team, score in scores
    ]
    assert collect_sorted(ranked_df, "id", "overall", "in_team") == sort_rows(expected)
    assert largest_partition_share(ranked_df) < MAX_TASK_SHARE


@pytest.mark.parametrize("tasks", ["1", "8", "50"])
def test_medians_are_exact(scores, configure, tasks):
    configure("spark.sql.shuffle.partitions", tasks)
    teams = {team for _, team, _ in scores}
    expected = [
        (team, statistics.median(row[2] for row in scores if row[1] == team))
        for team in teams
    ]
    assert collect_sorted(
        exact_medians(make_df(SCORES_SCHEMA, scores), ["team"], "score", "median")
    ) == sort_rows(expected)


@pytest.mark.parametrize("tasks", ["1", "8"])
def test_quantiles_use_nearest_rank(scores, configure, tasks):
    configure("spark.sql.shuffle.partitions", tasks)
    expected = []
    for team in {team for _, team, _ in scores}:
        sorted_scores = sorted(row[2] for row in scores if row[1] == team)
        ranks = (
            max(math.ceil(decile * len(sorted_scores) / 10), 1) for decile in range(11)
        )
        expected.append((team, [sorted_scores[rank - 1] for rank in ranks]))
    assert collect_sorted(
        exact_quantiles(
            make_df(SCORES_SCHEMA, scores), ["team"], "score", 10, "deciles"
        )
    ) == sort_rows(expected)


def test_ordering_operators_handle_empty_input():
    empty_df = make_df(SCORES_SCHEMA, [])
    assert with_row_numbers(empty_df, ["id"], "place").count() == 0
    assert with_ranks(empty_df, "score", {"rank": ["team"]}).count() == 0
    assert exact_medians(empty_df, ["team"], "score", "median").count() == 0


def test_as_of_join_returns_max_fact_at_or_before_timestamp(draw, large_data_plans):
    facts = [
        (draw.randrange(i + 5), hour(i)) for i in range(5, 60, 3) for _ in range(2)
    ]
    queries = [
        (row_id, hour(draw.choice([20, 20, draw.randrange(70)])))
        for row_id in range(1200)
    ]
    joined_df = as_of_join_max(
        make_df("id int, asked timestamp_ntz", queries),
        "asked",
        make_df("level int, known timestamp_ntz", facts),
        "known",
    )
    expected = [
        (
            *query,
            *max((fact for fact in facts if fact[1] <= query[1]), default=(None, None)),
        )
        for query in queries
    ]
    assert collect_sorted(joined_df) == sort_rows(expected)
    assert largest_partition_share(joined_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    ("hot_rows", "volatility"), [(30, 0.5), (3000, 0.5), (3000, 0.002), (3000, 0)]
)
def test_scd2_history_matches_reference_implementation(draw, hot_rows, volatility):
    rows = []
    for key, count in (("hot", hot_rows), ("cold", 40), ("single", 1)):
        value = None
        for ts in range(count):
            value = (
                draw.choice([None, 1.0, 2.0]) if draw.random() < volatility else value
            )
            rows.append((key, hour(ts - ts % 3 // 2), value))

    observations = defaultdict(lambda: defaultdict(list))
    for key, ts, value in rows:
        observations[key][ts] += [] if value is None else [value]
    expected = []
    for key, values_by_ts in observations.items():
        max_by_ts = {
            ts: max(values, default=None) for ts, values in values_by_ts.items()
        }
        versions = [
            (value, next(times))
            for value, times in itertools.groupby(sorted(max_by_ts), max_by_ts.get)
        ]
        end_times = [start for _, start in versions[1:]] + [None]
        expected += [
            (key, i + 1, *version, end_times[i]) for i, version in enumerate(versions)
        ]

    history_df = build_scd2_history(
        make_df("key string, at timestamp_ntz, value double", rows),
        ["key"],
        "at",
        "value",
    )
    assert collect_sorted(history_df) == sort_rows(expected)
