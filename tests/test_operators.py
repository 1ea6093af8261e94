"""Tests comparing the generic operators with brute-force results on small random inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelake.errors import RuleViolationError
from farelake.operators.copies import expand_copies
from farelake.operators.graphs import connected_components, pagerank, shortest_paths
from farelake.operators.medians import compute_lower_medians
from farelake.operators.placement import repartition_by_group, split_batches
from farelake.operators.profile import profile_completeness, profile_numeric_columns
from farelake.operators.quality import Rule, enforce_rules
from farelake.operators.regression import fit_linear_regressions
from farelake.operators.running import with_running_aggregate
from farelake.operators.sampling import stratified_sample
from tests import brute_force
from tests.compare import bag


def test_fail_rules_also_check_rows_removed_by_drop_rules(frame):
    rules = [Rule("paid", "fare > 0", "drop"), Rule("keyed", "id > 0", "fail")]
    result = enforce_rules(frame("id int, fare int", (1, 5), (2, 0), (3, None)), rules)
    assert (bag(result.kept), result.failed_rows) == (
        {(1, 5): 1},
        {"paid": 2, "keyed": 0},
    )
    with pytest.raises(RuleViolationError, match="keyed"):
        enforce_rules(frame("id int, fare int", (1, 5), (None, 0)), rules)


def test_profile_stddev_is_null_for_fewer_than_two_values(frame):
    df = frame("one int, none double", (3, None), (None, None))
    profile = profile_numeric_columns(df, df.columns)
    assert bag(profile) == bag(
        [("one", 1, 3, None, 3, 3), ("none", 0, None, None, None, None)]
    )


def test_distinct_estimates_ignore_order_partitioning_and_duplicates(spark):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "id % 2 AS key", "id", "id % 999 x"
    )
    shuffled_df = df.union(df).repartition(7).sortWithinPartitions(F.hash("id"))
    profile = bag(profile_completeness(df, "key").drop("row_count"))
    assert profile == bag(profile_completeness(shuffled_df, "key").drop("row_count"))
    for _, column, _, estimate in profile:
        assert estimate == pytest.approx({"id": 15_000, "x": 999}[column], rel=0.03)


def test_expand_copies_spreads_hot_key_across_partitions(frame):
    counts_df = frame(
        "key string, copies bigint", ("hot", 1001), (None, 2), ("none", 0)
    )
    expanded_df = expand_copies(counts_df, chunk_rows=10)
    assert bag(expanded_df) == {("hot",): 1001, (None,): 2}
    assert max(bag(expanded_df.select(F.spark_partition_id())).values()) < 200


def test_groups_do_not_share_partitions(spark):
    df = spark.range(300).withColumn("key", F.expr("nullif(id % 3, 0)"))
    repartitioned_df = repartition_by_group(
        df, F.col("key"), {None: 1, 1: 4, 2: 1}, F.col("id")
    )
    pairs = bag(repartitioned_df.select("key", F.spark_partition_id()))
    assert Counter(key for key, _ in pairs) == {None: 1, 1: 4, 2: 1}
    assert (
        len({partition_id for _, partition_id in pairs}) == 6 and pairs.total() == 300
    )


def test_batches_are_sorted_numerically_with_nulls_first(frame):
    df = frame("key int", (10,), (None,), (9,), (-1,), (9,))
    batches = [(key, bag(batch_df)) for key, batch_df in split_batches(df, "key")]
    assert batches == [
        (key, {(key,): n}) for key, n in ((None, 1), (-1, 1), (9, 2), (10, 1))
    ]


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregate_matches_window_function(frame, aggregate):
    rng = random.Random(2)
    rows = [(rng.choice([*"aab", None]), t, rng.randint(-9, 99)) for t in range(200)]
    df = frame("key string, t int, x bigint", *rows, ("c", 0, None), ("c", 50, 1))
    window = (
        Window.partitionBy("key")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_running_aggregate(
        df,
        aggregate,
        "x",
        into="so_far",
        keys=["key"],
        order=["t"],
        block=F.expr("t div 16"),
    )
    assert bag(result_df) == bag(df.withColumn("so_far", aggregate("x").over(window)))


def test_lower_medians_are_exact(frame):
    rng = random.Random(3)
    pool = [-math.inf, -5.5, 0.0, 1e-9, 10.0, 10.01, 10.02, 1e300, math.inf]
    groups = {key: rng.choices(pool, k=key) for key in range(1, 30)}
    groups[30] = [rng.uniform(10, 11) for _ in range(500)]
    rows = [(key, x) for key, values in groups.items() for x in values]
    rows += [
        (None, 1.0),
        (None, 1.0),
        (5, None),
        (31, math.nan),
        (31, math.inf),
        (31, 1.0),
    ]
    expected = [
        (key, sorted(xs)[(len(xs) - 1) // 2], len(xs)) for key, xs in groups.items()
    ]
    medians_df = compute_lower_medians(
        frame("key int, x double", *rows), ["key"], "x", min_rows=2
    )
    assert bag(medians_df) == bag([*expected[1:], (31, math.inf, 3)])


def test_stratified_sample_has_exact_sizes_regardless_of_input_order(frame):
    rows = [(None, 1), *(("a", n) for n in range(101)), *(("b", n) for n in range(30))]
    df = frame("stratum string, n int", *rows)
    sample = bag(stratified_sample(df, "stratum", one_in=10))
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (None, 1.0): 1,
        ("a", 101 / 11): 11,
        ("b", 10.0): 3,
    }
    assert bag(stratified_sample(df.repartition(5), "stratum", one_in=10)) == sample
    assert bag(stratified_sample(df, "stratum", one_in=10, seed=1)) != sample


@pytest.mark.parametrize("one_in", [1, 2, 3])
def test_samples_exact_count_without_replacement_for_any_stratum_size(spark, one_in):
    df = spark.range(1, 300).selectExpr("id AS size", "explode(sequence(1, id)) AS n")
    sample = bag(stratified_sample(df, "size", one_in))
    assert set(sample.values()) == {1}
    assert Counter(row[0] for row in sample) == {
        n: math.ceil(n / one_in) for n in range(1, 300)
    }


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    df = spark.range(3000).selectExpr(
        "id AS stratum", "explode(array(0, 0, 0, 1, 2)) AS n"
    )
    sample = bag(stratified_sample(df, "stratum", one_in=5).select("n"))
    assert [sample[n,] / 3000 for n in range(3)] == pytest.approx(
        [0.6, 0.2, 0.2], abs=0.03
    )


def test_duplicates_are_sampled_proportionally(frame):
    df = frame("stratum int, n int", *[(1, -1)] * 1000, *((1, n) for n in range(2000)))
    sample = bag(stratified_sample(df, "stratum", one_in=100))
    assert (sample.total(), sample[1, -1, 100.0]) == (30, 10)


def test_connected_components_handles_chains_and_hubs(frame):
    chain = [(n, n + 1) for n in range(150)]
    hub = [(1000, n) for n in range(1001, 1100)]
    edges_df = frame(
        "source int, target int", *chain, *hub, (-1, -2), (-2, -1), (-5, -5)
    )
    stats_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert bag(stats_df.drop("component")) == bag([(0, 151), (1000, 100), (-2, 2)])


def test_pagerank_handles_sinks_loops_and_source_nodes(frame):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (2, 2, 3),
        (2, 3, 4),
        (4, 1, 1),
        (4, 5, 9),
        (1, 3, 2),
    ]
    scores = dict(
        pagerank(frame("source int, target int, weight bigint", *edges)).collect()
    )
    assert scores == pytest.approx(brute_force.pagerank(edges), abs=1e-9)


def test_shortest_paths_break_ties_by_fewest_hops(frame):
    rng = random.Random(4)
    lengths = {(n, n + 1): 1 for n in range(20)} | {(0, 2): 2, (0, 20): 50, (30, 31): 1}
    lengths |= {(n, rng.randrange(n)): rng.randint(1, 4) for n in range(3, 20, 2)}
    edges = [(*pair, length) for pair, length in lengths.items()]
    paths_df = shortest_paths(frame("source int, target int, length bigint", *edges))
    assert bag(paths_df) == bag(brute_force.shortest_paths(edges))


def test_graph_algorithms_handle_empty_input(frame):
    edges_df = frame("source int, target int, weight bigint, length bigint")
    assert all(
        fn(edges_df).isEmpty()
        for fn in (connected_components, pagerank, shortest_paths)
    )


def test_regressions_match_least_squares_and_are_null_when_rank_deficient(frame):
    points = np.random.default_rng(5).normal(size=(50, 3))
    rows = [("free", *point) for point in points.tolist()]
    rows += [("on a line", y, a, 3 * a + 0.1) for y, a, _ in points.tolist()]
    rows += [("constant", y, 0.1, b) for y, _, b in points.tolist()]
    fits_df = fit_linear_regressions(
        frame("key string, y double, a double, b double", *rows), ["key"], *"yab"
    )
    fits = {key: values for key, _, *values in fits_df.collect()}
    assert fits["free"] == pytest.approx(
        brute_force.least_squares(points[:, 1:], points[:, 0])
    )
    assert fits["on a line"] == fits["constant"] == [None] * 4
