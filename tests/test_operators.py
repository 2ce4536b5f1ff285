"""Tests for distributed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.operators import distributions, sketches
from marketloom.operators.components import connected_components
from marketloom.operators.layout import SKEWED_LAYOUT, KeyLayout
from marketloom.operators.ordered import (
    GROUP_LIMIT_SETTING,
    OrderedScan,
    get_top_n_per_group,
)
from marketloom.operators.pairs import find_cooccurring_pairs, build_memberships
from tests.comparing import assert_rows_equal, get_final_plan, collect_sorted_rows
from tests.marketplace import to_decimal


@pytest.mark.parametrize("way", ["small", "small_and_large", "large"])
def test_ordered_scan_matches_sequential_scan_per_group(spark, configure, way):
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [
        (rng.choice(keys), step, rng.randint(-5, 5), rng.choice([None, step]))
        for step in rng.sample(range(1000), 120)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        running_sums = list(accumulate(row[2] for row in group))
        tags = [None, *(row[3] for row in group), None]
        expected += [
            (
                *row,
                index + 1,
                running_sums[index],
                running_sums[-1],
                tags[index],
                tags[index + 2],
                tags[1],
            )
            for index, row in enumerate(group)
        ]

    configure(GROUP_LIMIT_SETTING, 30 if way == "small_and_large" else 1000)
    df = spark.createDataFrame(rows, "key string, step int, n int, tag int")
    scan = OrderedScan(["key"], ["step"], sums=["n"], neighbours=["tag"])
    result_df = (
        scan.over_large_groups(df) if way == "large" else scan.over_small_groups(df)
    )
    assert_rows_equal(result_df.collect(), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = get_top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "Partial" in get_final_plan(top_df)


def test_summary_statistics_match_numpy(spark):
    rng = random.Random(2)
    values = [rng.choice([1, 1, 1, rng.randint(-50, 50)]) for _ in range(102)]
    rows = [(value, None, None) for value in values] + [(None, 7, None)]
    df = spark.createDataFrame(rows, "many int, one int, none int")
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    expected = [
        (
            "many",
            102,
            float(np.mean(values)),
            float(np.std(values, ddof=1)),
            *quantiles,
        ),
        ("one", 1, 7.0, None, *[7.0] * 5),
        ("none", 0, *[None] * 7),
    ]
    assert_rows_equal(distributions.describe(df, df.columns).collect(), expected)


def test_histogram_bins_boundary_values_exactly(spark):
    rows = [(to_decimal(value), 4, None) for value in (0, 0.1, 0.3, 0.3, 0.5, None)]
    df = spark.createDataFrame(rows, "price decimal(12,2), constant int, nothing int")
    bins_df = distributions.compute_histograms(
        df, {"price": 5, "constant": 2, "nothing": 3}
    )
    counts = (1, 1, 0, 2, 1)
    expected = [
        ("price", n, n / 10, (n + 1) / 10, count) for n, count in enumerate(counts)
    ]
    expected += [("constant", 0, 3.5, 4.0, 0), ("constant", 1, 4.0, 4.5, 6)]
    assert_rows_equal(bins_df.collect(), expected)


@pytest.mark.parametrize(
    ("seed", "layout"), [(3, KeyLayout(is_even=True)), (4, SKEWED_LAYOUT)]
)
def test_cooccurring_pairs_match_brute_force_counts(spark, seed, layout):
    rng = random.Random(seed)
    sizes = [40, 25, 25, *(rng.randint(1, 5) for _ in range(60))]
    groups = {
        f"g{index}": rng.sample(range(50), size) for index, size in enumerate(sizes)
    }
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    support = Counter(member for members in groups.values() for member in members)
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]

    rows = [(group, member) for group, members in groups.items() for member in members]
    rows += [*rows[:50], (None, 1), (None, 2), ("g0", None), ("g1", None)]
    memberships = build_memberships(
        spark.createDataFrame(rows, "a string, b int"), layout
    )
    assert_rows_equal(
        find_cooccurring_pairs(memberships, block_size=4).collect(), expected
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    large_df = spark.range(200_000).select(
        F.lit("huge").alias("group"), F.col("id").alias("member")
    )
    small_df = spark.range(3).select(F.lit("small"), "id")
    pairs_df = find_cooccurring_pairs(
        build_memberships(large_df.union(small_df), SKEWED_LAYOUT)
    )
    assert collect_sorted_rows(pairs_df.drop("groups_a", "groups_b")) == [
        (0, 1, 2),
        (0, 2, 2),
        (1, 2, 2),
    ]


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(450, 480))]
    edges += [tuple(rng.sample(range(60), 2)) for _ in range(35)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = {}
    for start in sorted(neighbours):
        frontier = {start} - expected.keys()
        while frontier:
            expected.update(dict.fromkeys(frontier, start))
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - expected.keys()
            )

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows_equal(components_df.collect(), expected.items())


def test_distinct_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_distinct(df):
        sketch = sketches.distinct_sketch(F.col("id"))
        return df.agg(sketches.distinct_estimate(sketch)).first()[0]

    ids_df = spark.range(100_000)
    assert estimate_distinct(ids_df) == pytest.approx(100_000, rel=0.03)
    assert estimate_distinct(
        ids_df.union(ids_df.filter("id > 5000"))
    ) == estimate_distinct(ids_df)
    assert (
        estimate_distinct(spark.createDataFrame([("",), (" ",), (None,)], "id string"))
        == 2
    )


def test_finds_heavy_hitters_with_exact_counts(spark):
    value_expr = (
        F.when(F.col("id") < 600, -1)
        .when(F.col("id") % 100 == 0, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(60_000, numPartitions=5).select(value_expr.alias("v"))
    df = df.union(spark.range(60_000).select(F.lit(None)))
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, "v", 0.01)) == [
        (-1, 600)
    ]
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, "v", 0.005)) == [
        (-2, 594),
        (-1, 600),
    ]
