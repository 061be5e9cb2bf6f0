"""Test retractable aggregates against a full recomputation over the remaining rows."""

import math
import random

from pyspark.sql import functions as F

from jobledger.operators.retractable import RetractableAggregates
from jobledger.scratch import materialize
from tests.support import assert_same_rows, make_df, to_sorted_tuples

SCHEMA = "k string, name string, x double, sign int"


def make_aggregates():
    x = F.col("x")
    aggregates = (
        RetractableAggregates("k", where=F.lit(True))
        .count("rows")
        .distinct("names", F.col("name"))
    )
    return aggregates.mean("mean", x).least("least", x).greatest("greatest", x)


def make_signed_changes(spark, inserted=(), went=()):
    rows = [(*row, 1) for row in inserted] + [(*row, -1) for row in went]
    return make_df(
        spark, SCHEMA, [dict(zip(("k", "name", "x", "sign"), row)) for row in rows]
    )


def append_ledger_entries(spark, ledger_df, inserted=(), went=()):
    entries_df = materialize(
        make_aggregates().entries(
            make_signed_changes(spark, inserted, went), ledger_df
        ),
        "entries",
    )
    return entries_df if ledger_df is None else ledger_df.unionByName(entries_df)


def test_aggregates_match_full_recomputation_after_inserts_and_retractions(
    spark, hot_keys
):
    rng = random.Random(4)
    current_rows = []
    ledger_df = None
    column_values = (
        [None, "", "a", "b"],
        [None, "", *"pqr"],
        [None, -0.0, 0.1, 0.7, -3.0, 1e15],
    )
    for insert_count in (30, 12, 3):
        rng.shuffle(current_rows)
        inserted = [tuple(map(rng.choice, column_values)) for _ in range(insert_count)]
        retracted = current_rows[5:]
        current_rows = current_rows[:5] + inserted
        ledger_df = append_ledger_entries(spark, ledger_df, inserted, retracted)
        agg_exprs = [
            F.count("*"),
            F.count_distinct("name"),
            F.avg("x"),
            F.min("x"),
            F.max("x"),
        ]
        expected_df = (
            make_signed_changes(spark, current_rows).groupBy("k").agg(*agg_exprs)
        )
        assert_same_rows(make_aggregates().figures(ledger_df), expected_df)


def test_retraction_is_exact_for_extreme_values_and_drops_empty_groups(spark):
    extreme_rows = [
        ("a", "p", x) for x in (1e300, 999_999_999_999.9, math.inf, math.nan)
    ]
    ledger_df = append_ledger_entries(
        spark, None, [("a", "q", 0.1), ("b", "p", 5.0), *extreme_rows]
    )
    (_, mean), _ = to_sorted_tuples(make_aggregates().figures(ledger_df), "k", "mean")
    assert math.isnan(mean)
    ledger_df = append_ledger_entries(
        spark, ledger_df, went=[("b", "p", 5.0), *extreme_rows]
    )
    assert to_sorted_tuples(make_aggregates().figures(ledger_df)) == [
        ("a", 1, 1, 0.1, 0.1, 0.1)
    ]


def test_noop_update_produces_no_ledger_entries(spark):
    rows = [("a", "p", 1.5), (None, None, None)]
    assert (
        make_aggregates()
        .entries(
            make_signed_changes(spark, rows, rows),
            append_ledger_entries(spark, None, rows),
        )
        .isEmpty()
    )
