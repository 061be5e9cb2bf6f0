"""Test the generic operators against brute-force results on small data with nulls and hot keys."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobledger.operators import joins
from jobledger.operators.changesets import apply_changes, compute_changeset
from jobledger.operators.components import connected_components
from jobledger.operators.filters import KeyBloomFilter
from jobledger.operators.intervals import point_in_time_join, sum_over_spans
from jobledger.operators.ranks import exact_quantiles, value_ranks
from jobledger.operators.spelling import correct_spelling
from jobledger.operators.timelines import apply_over_timelines, with_neighbours
from tests.support import assert_same_rows, at, make_df, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("hot_keys")

KEYS = ["hot"] * 6 + [None] * 4 + ["warm"] * 3 + ["", "a", "b", "b", "missing"]


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "k string, n int", [{"k": key, "n": n % 3} for n, key in enumerate(KEYS)]
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "k string, v string",
        [{"k": key, "v": f"{key}!"} for key in ("hot", None, "", "b", "z")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_plain_join(rows, lookup, how, nulls_match):
    expected_df = joins.join_on(rows, lookup, ["k"], how, nulls_match)
    assert_same_rows(
        joins.lookup_join(rows, lookup, ["k"], how, nulls_match), expected_df
    )


def test_hot_keys_over_broadcast_limit_are_still_joined(rows, lookup, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert set(to_sorted_tuples(joins.HotKeys(rows, ["k"], 2).hot(rows), "k")) == {
        ("hot",)
    }
    assert_same_rows(
        joins.lookup_join(rows, lookup, ["k"]), rows.join(lookup, "k", "left")
    )


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark):
    spark.conf.set(joins.HOT_KEY_SETTING, "100")
    skewed_df = spark.range(9000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("k")
    )
    lookup_df = spark.range(9000).groupBy(F.col("id").alias("k")).count().hint("merge")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["k"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(
        task for key, task in to_sorted_tuples(joined_df, "k", "task") if key == 0
    )
    assert len(rows_per_task) == 6 and sum(rows_per_task.values()) == 3000


def test_anti_join_keeps_duplicates_and_null_keys(rows, lookup):
    assert Counter(to_sorted_tuples(joins.anti_join(rows, lookup, ["k"]), "k")) == {
        (None,): 4,
        ("warm",): 3,
        ("a",): 1,
        ("missing",): 1,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    table_df = spark.range(200_000).select(
        F.nullif(F.col("id"), F.lit(0)).cast("string").alias("k")
    )
    batch_df = table_df.filter(F.coalesce(F.col("k").cast("long") % 10, F.lit(0)) == 0)
    matched_keys = set(
        to_sorted_tuples(KeyBloomFilter(batch_df, ["k"]).narrow(table_df))
    )
    assert set(to_sorted_tuples(batch_df)) <= matched_keys
    assert len(matched_keys) < 20_100
    with pytest.raises(TypeError):
        KeyBloomFilter(batch_df, ["k"]).narrow(table_df.select(F.col("k").cast("long")))


@pytest.mark.parametrize("step", [1, 2, 17])
def test_neighbours_are_correct_across_hot_key_slices(spark, step):
    spark.conf.set(joins.HOT_KEY_SETTING, "60")
    rng = random.Random(1)
    start = at("1969-12-31 20:00")
    minutes_by_key = {
        "hot": rng.sample(range(600), 400),
        "pair": [5, 400],
        "single": [7],
    }
    timeline_df = make_df(
        spark,
        "k string, t timestamp_ntz, v int",
        [
            {"k": k, "t": start + timedelta(minutes=m), "v": m}
            for k, minutes in minutes_by_key.items()
            for m in minutes
        ],
    )

    def take_every_nth(df):
        sampled_df = with_neighbours(df, "k", "t", F.col("v")).filter(
            F.col("position") % step == 0
        )
        return with_neighbours(sampled_df, "k", "t", F.col("v"))

    expected = set()
    for key, minutes in minutes_by_key.items():
        padded = [None, *sorted(minutes)[step - 1 :: step], None]
        expected |= {
            (key, *padded[n - 1 : n + 2], n) for n in range(1, len(padded) - 1)
        }
    result_df = apply_over_timelines(timeline_df, "k", "t", take_every_nth)
    assert (
        set(to_sorted_tuples(result_df, "k", "previous", "v", "following", "position"))
        == expected
    )


def test_hot_key_timeline_is_split_even_within_one_second(spark):
    spark.conf.set(joins.HOT_KEY_SETTING, "1000")
    timeline_df = spark.range(20_000).select(
        F.lit("hot").alias("k"),
        F.expr(
            "TIMESTAMP_NTZ '2026-08-01 00:00:00' + id * INTERVAL '0.000001' SECOND"
        ).alias("t"),
    )

    def add_slice_size(df):
        slice_window = Window.partitionBy(*[name for name in df.columns if name != "t"])
        return df.withColumn("size", F.count("*").over(slice_window))

    sizes = to_sorted_tuples(
        apply_over_timelines(timeline_df, "k", "t", add_slice_size), "size"
    )
    assert len(sizes) == 20_000 and max(sizes) <= (1000,)


def test_ranks_and_quantiles_are_exact(spark):
    rng = random.Random(2)
    values_by_group = {
        None: [rng.choice([-1e6, -0.25, 0.0, 1e-9, 7.0, 1e300]) for _ in range(41)],
        "close": [100_000 + rng.randrange(40) / 4 for _ in range(200)],
        "one": [5.0],
        "two": [1.0, 2.0],
    }
    df = make_df(
        spark,
        "g string, x double",
        [
            {"g": g, "x": x}
            for g, values in values_by_group.items()
            for x in [*values, None]
        ],
    )
    assert set(to_sorted_tuples(value_ranks(df, ["g"], "x"))) == {
        (group, x, values.count(x), sum(other < x for other in values), len(values))
        for group, values in values_by_group.items()
        for x in values
    }
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    for group, total, *quantiles in to_sorted_tuples(
        exact_quantiles(df, ["g"], "x", probabilities)
    ):
        assert total == len(values_by_group[group])
        assert quantiles == pytest.approx(
            list(np.quantile(values_by_group[group], list(probabilities.values())))
        )


def test_sum_over_spans_sums_all_spans_covering_each_point(spark):
    rng = random.Random(3)
    spans = [
        {
            "g": rng.choice([None, "a"]),
            "start": rng.randrange(33),
            "end": rng.randrange(33),
            "n": n,
        }
        for n in range(60)
    ] + [{"g": "all", "start": 0, "end": 32, "n": 1}]
    expected = defaultdict(int)
    for span in spans:
        for point in range(span["start"], span["end"]):
            expected[span["g"], point] += span["n"]
    result_df = sum_over_spans(
        make_df(spark, "g string, start int, end int, n long", spans), ["g"], ["n"], 32
    )
    assert {
        (group, point): n for group, point, n in to_sorted_tuples(result_df)
    } == expected


def test_point_in_time_join_skips_expired_intervals(spark):
    rng = random.Random(4)
    base_times = [
        at("0001-01-02"),
        at("1969-12-31 23:59:59.999990"),
        at("2026-08-01"),
        at("9999-12-30"),
    ]
    times = [time + timedelta(microseconds=n) for time in base_times for n in range(20)]
    intervals = [
        {"k": key, "since": start, "until": rng.choice([None, *times])}
        for key, count in [("hot", 50), ("cold", 2), (None, 3)]
        for start in rng.sample(times, count)
    ]
    points = [
        {"k": key, "t": time}
        for key in ("hot", "hot", "cold", "other", None)
        for time in [None, *times]
    ]

    def find_latest_covering(key, time):
        covering = [
            (interval["since"], interval["until"])
            for interval in intervals
            if key
            and time
            and interval["k"] == key
            and interval["since"] <= time < (interval["until"] or time.max)
        ]
        return max(covering, default=(None, None))

    result_df = point_in_time_join(
        make_df(spark, "k string, t timestamp_ntz", points),
        make_df(spark, "k string, since timestamp_ntz, until timestamp_ntz", intervals),
        "k",
        "t",
        "since",
        "until",
    )
    expected = Counter(
        (point["k"], point["t"], *find_latest_covering(point["k"], point["t"]))
        for point in points
    )
    assert Counter(to_sorted_tuples(result_df, "k", "t", "since", "until")) == expected


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(99, leaf) for leaf in range(10, 60)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    edges_df = make_df(
        spark, "a int, b int", [{"a": a, "b": b} for a, b in [*edges, (4, None)]]
    )
    expected = {
        **dict.fromkeys(range(101, 400), 100),
        **dict.fromkeys([*range(11, 60), 99], 10),
        2: 1,
    }
    assert to_sorted_tuples(connected_components(edges_df)) == sorted(expected.items())


def test_spelling_corrects_single_typos_to_much_more_frequent_names(spark):
    weights = {
        "northwind freight": 100,
        "northwynd freight": 2,
        "northwind freigt": 1,
        "northwind freightt": 0,
        "nortwhind freight": 25,
        "nortwhind freighx": 1,
        "northwind fright": 26,
        "nerthwynd fraight": 1,
        "studio 5400": 50,
        "studio 5401": 1,
        "acme": 50,
        "acne": 3,
    }
    names_df = make_df(
        spark,
        "name string, weight long",
        [{"name": n, "weight": w} for n, w in weights.items()],
    )
    misspelt = [
        "northwind freightt",
        "northwind freigt",
        "northwynd freight",
        "nortwhind freight",
        "nortwhind freighx",
    ]
    assert to_sorted_tuples(correct_spelling(names_df)) == [
        (name, "northwind freight") for name in misspelt
    ]


def test_applying_changeset_reproduces_new_table(spark):
    def make_table(**values):
        return make_df(
            spark,
            "k string, v int",
            [{"k": None if k == "null" else k, "v": v} for k, v in values.items()],
        )

    old_df = make_table(null=1, same=None, gone=2, edited=None)
    new_df = make_table(null=2, same=None, edited=3, added=None)
    changes_df = compute_changeset(old_df, new_df, ["k"])
    assert set(to_sorted_tuples(changes_df)) == {
        (None, "changed", 2),
        ("gone", "removed", None),
        ("edited", "changed", 3),
        ("added", "added", None),
    }
    assert_same_rows(
        apply_changes(old_df, changes_df.withColumn("n", F.lit(1)), ["k"], "n"), new_df
    )


def test_point_in_time_join_returns_one_match_for_tied_start_times(spark):
    start, point = at("2026-08-01"), at("2026-08-05")
    intervals = [
        {"k": "a", "since": start, "until": start + timedelta(days=n)}
        for n in (1, 9, 9, 2)
    ]
    result_df = point_in_time_join(
        make_df(spark, "k string, t timestamp_ntz", [{"k": "a", "t": point}]),
        make_df(spark, "k string, since timestamp_ntz, until timestamp_ntz", intervals),
        *["k", "t", "since", "until"],
    )
    assert to_sorted_tuples(result_df, "until") == [(at("2026-08-10"),)]


@pytest.mark.parametrize("old_versions", [0, 300])
def test_point_in_time_join_breaks_ties_consistently_on_both_code_paths(
    spark, old_versions
):
    start = datetime(2026, 8, 1)
    hour = timedelta(hours=1)
    tied_intervals = [("z", start + 2 * hour), ("a", None), ("b", None)]
    rows = [{"name": name, "start": start, "end": end} for name, end in tied_intervals]
    rows += [
        {"start": start - n * hour, "end": start - hour} for n in range(2, old_versions)
    ]
    schema = "key string, name string, start timestamp_ntz, end timestamp_ntz"
    intervals_df = make_df(spark, schema, [row | {"key": "k"} for row in rows])
    points_df = make_df(
        spark, "key string, at timestamp_ntz", [{"key": "k", "at": start + hour}]
    )
    result_df = point_in_time_join(points_df, intervals_df, "key", "at", "start", "end")
    assert to_sorted_tuples(result_df, "name") == [("b",)]


def test_spelling_is_stricter_for_short_names_and_scales_to_long_names(spark):
    long_name = "ab" * 100_000
    weights = {
        "amazon": 100,
        "amazn": 1,
        "nova": 10,
        "nola": 1,
        long_name: 9,
        f"ba{long_name[2:]}": 1,
    }
    names_df = spark.createDataFrame(list(weights.items()), "name string, weight long")
    assert set(to_sorted_tuples(correct_spelling(names_df))) == {
        ("amazn", "amazon"),
        (f"ba{long_name[2:]}", long_name),
    }
