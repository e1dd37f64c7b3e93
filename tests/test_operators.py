"""Tests for distributed operators against pure Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from math import copysign

from pyspark.sql.functions import col, desc

from farehouse.operators.graphs import find_chain_heads
from farehouse.operators.intervals import daily_peak_concurrency
from farehouse.operators.keyed import filter_first_arrivals
from farehouse.operators.ordered import percentiles, running_totals
from farehouse.operators.sampling import stratified_sample
from farehouse.session import create_local_df
from tests.comparison import to_tuples
from tests.samples import row_multiset, values


def test_first_arrivals_match_sequential_incremental_loads(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(30)]), rng.randint(-1, 3)) for _ in range(200)]
    loaded_keys, expected = {1, 2}, Counter()
    for arrival in range(-1, 4):
        new_rows = [
            row for row in rows if row[1] == arrival and row[0] not in loaded_keys
        ]
        expected.update(new_rows)
        loaded_keys |= {key for key, _ in new_rows}
    existing_keys_df = create_local_df(spark, [(1,), (1,), (2,)], "key int")
    assert (
        row_multiset(
            filter_first_arrivals(
                create_local_df(spark, rows, "key int, at int"),
                ["key"],
                existing_keys_df,
                col("at"),
            )
        )
        == expected
    )


def test_running_totals_span_range_partitions_and_treat_null_as_a_group(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    positions = [-1e300, -7.0, -0.001, 0.0, 0.001, 0.002, 3.0, 3.0001, 1e300]
    rows = [
        (group, position, step)
        for group in (None, "a")
        for step, position in enumerate(positions, -3)
    ]
    df = create_local_df(spark, rows, "name string, position double, step int")
    totals_df = running_totals(df, ["name"], ["position"], ["step"])
    expected = {
        (position, running_total, 9): 2
        for position, running_total in zip(positions, accumulate(range(-3, 6)))
    }
    assert row_multiset(totals_df, "position", "step_so_far", "step_total") == expected
    assert len(totals_df.inputFiles()) > 4


def test_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        n: sorted(rng.choice([5, rng.randint(-9, 10**6)]) for _ in range(n))
        for n in (1, 2, 10, 100, 333)
    }
    df = create_local_df(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size int, value bigint",
    )
    actual = (
        percentiles(df, ["size"], "value", {"p1": 1, "p50": 50, "p90": 90})
        .orderBy("size")
        .collect()
    )
    assert actual == [
        (n, n, *[groups[n][-(-n * percent // 100) - 1] for percent in (1, 50, 90)])
        for n in groups
    ]


def test_daily_peak_concurrency_matches_brute_force_count(spark):
    rng = random.Random(3)
    origin = datetime(1969, 12, 28)
    intervals = [
        (start, start + rng.choice([1, 2, 48, 130]))
        for start in rng.choices(range(0, 400, 4), k=40)
    ]
    expected = {}
    for tick in range(600):
        timestamp, concurrency = origin + timedelta(minutes=30 * tick), sum(
            start <= tick < end for start, end in intervals
        )
        if concurrency > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = concurrency, timestamp
    rows = [
        (0, *[origin + timedelta(minutes=30 * tick) for tick in interval])
        for interval in intervals
    ]
    peaks_df = daily_peak_concurrency(
        create_local_df(spark, rows, "fleet int, a timestamp, b timestamp"),
        ["fleet"],
        "a",
        "b",
    )
    assert {
        day: (peak, timestamp) for _, day, peak, timestamp in to_tuples(peaks_df)
    } == expected


def test_each_linked_node_resolves_to_its_chain_head(spark):
    chains = [list(range(37)), [100, 99], [203, 201, 202]]
    edges_df = create_local_df(
        spark,
        [pair for chain in chains for pair in pairwise(chain)],
        "before int, node int",
    )
    assert row_multiset(find_chain_heads(edges_df), "node", "head") == {
        (node, chain[0]): 1 for chain in chains for node in chain[1:]
    }


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    df = spark.range(450_000).selectExpr(
        "IF(id % 3 = 0, -double(0), id) AS value", "IF(id = 1, 'one', NULL) AS kind"
    )
    sample_df = stratified_sample(df, ["kind"], one_in=100)
    assert row_multiset(sample_df, "kind", "stratum_rows") == {
        (None, 449_999): 4500,
        ("one", 1): 1,
    }
    duplicates = values(sample_df.filter("value = 0"), "value")
    assert abs(len(duplicates) - 1500) < 150 and all(
        copysign(1, value) < 0 for value in duplicates
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).selectExpr("id div 2 AS value", "0 AS kind")
    baseline = row_multiset(stratified_sample(df, ["kind"], 20))
    assert (
        row_multiset(
            stratified_sample(
                df.repartition(5).sortWithinPartitions(desc("value")), ["kind"], 20
            )
        )
        == baseline
    )
    assert row_multiset(stratified_sample(df, ["kind"], 20, seed=1)) != baseline
