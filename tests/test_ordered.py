"""Tests for sliced scans, exact medians and connected components against reference implementations."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ordered
from stockflow.operators.components import find_connected_components
from stockflow.operators.medians import compute_exact_medians, value_counts
from stockflow.operators.ordered import OrderedGroups
from stockflow.session import session_settings
from tests.support import DISTRIBUTED_SETTINGS, values


def make_skewed_rows(num_rows=300):
    """Return (key, position, value) rows, where about half share one hot key and many have a null key."""
    rng = Random(2)
    keys = ["hot"] * 30 + [None] * 10 + [f"cold {n}" for n in range(20)]
    return [
        (rng.choice(keys), position, rng.randrange(-9, 10))
        for position in rng.sample(range(num_rows), num_rows)
    ]


def group_and_sort_rows(rows):
    return [
        sorted(row[1:] for row in rows if row[0] == key)
        for key in {row[0] for row in rows}
    ]


def build_sliced_groups(df, keys, order_by, slices):
    """Build OrderedGroups, slicing every group larger than the average shuffle partition."""
    with session_settings(
        df.sparkSession,
        {**DISTRIBUTED_SETTINGS, "spark.sql.shuffle.partitions": str(slices)},
    ):
        return OrderedGroups.of(df, keys, order_by)


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
def test_scan_results_are_independent_of_slice_boundaries(spark, slices):
    rows = make_skewed_rows()
    value_col = F.col("value")
    source_df = spark.createDataFrame(rows, "key string, place int, value int")
    scanned = build_sliced_groups(source_df, ["key"], ["place"], slices).scan(
        number=ordered.row_number(),
        running=ordered.running_sum(value_col),
        whole=ordered.group_sum(value_col),
        least=ordered.min_before(value_col),
        greatest=ordered.max_before(value_col),
        previous=ordered.lag(value_col),
        following=ordered.lead(value_col),
        last_large=ordered.forward_fill(F.when(value_col > 7, value_col)),
    )

    expected = []
    for group in group_and_sort_rows(rows):
        group_values = [value for _, value in group]
        for i, (position, value) in enumerate(group):
            preceding = group_values[:i]
            large_values = [None, *(v for v in group_values[: i + 1] if v > 7)]
            min_max = min(preceding, default=None), max(preceding, default=None)
            lag_lead = [None, *group_values][i], [*group_values, None][i + 1]
            expected.append(
                (
                    position,
                    i + 1,
                    sum(preceding) + value,
                    sum(group_values),
                    *min_max,
                    *lag_lead,
                    large_values[-1],
                )
            )
    assert values(scanned.rows.drop("key", "value")) == sorted(expected)


def test_chained_scan_handles_slices_emptied_by_filter(spark):
    rows = make_skewed_rows()
    source_df = spark.createDataFrame(rows, "key string, place int, value int")
    scanned = (
        build_sliced_groups(source_df, ["key"], ["place"], slices=40)
        .scan(running=ordered.running_sum(F.col("value")))
        .where(F.col("value") > 7)
        .scan(earlier=ordered.lag(F.col("running")))
    )

    expected = []
    for group in group_and_sort_rows(rows):
        running_total, previous_total = 0, None
        for position, value in group:
            running_total += value
            if value > 7:
                expected.append((position, previous_total))
                previous_total = running_total
    assert values(scanned.rows, "place", "earlier") == sorted(expected)


def test_scan_without_keys_treats_all_rows_as_one_group(spark):
    ranked = build_sliced_groups(spark.range(50), [], [F.desc("id")], slices=6).scan(
        rank=ordered.row_number()
    )
    assert values(ranked.rows) == [(row_id, 50 - row_id) for row_id in range(50)]


@pytest.mark.parametrize("order", ["id", "key"], ids=["different places", "all tied"])
def test_hot_key_is_balanced_across_partitions(spark, order):
    skewed_df = spark.range(40_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    scanned_df = (
        build_sliced_groups(skewed_df, ["key"], [order], slices=16)
        .scan(number=ordered.row_number())
        .rows
    )
    with session_settings(
        spark, {**DISTRIBUTED_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        partition_sizes = values(
            scanned_df.groupBy(F.spark_partition_id()).agg(
                F.count("number").alias("rows")
            ),
            "rows",
        )
    assert max(partition_sizes)[0] < 1.5 * 40_000 / 16


def test_only_large_groups_in_large_inputs_are_sliced(spark):
    skewed_df = spark.range(1_000).withColumn(
        "key", F.greatest(F.floor(F.col("id") / 100), F.lit(4))
    )
    assert OrderedGroups.of(skewed_df, ["key"], ["id"]).sliced is None
    assert (
        values(build_sliced_groups(skewed_df, ["key"], ["id"], slices=8).sliced, "key")
        == [(4,)] * 500
    )


def test_sliced_scan_is_stable_after_shuffle_output_loss(spark, distributed):
    skewed_df = spark.range(1_000).withColumn("key", F.greatest("id", F.lit(900)))
    scanned_df = (
        OrderedGroups.of(skewed_df, ["key"], ["key"])
        .scan(number=ordered.row_number())
        .rows
    )
    expected = sorted(scanned_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(scanned_df.collect()) == expected


def test_medians_are_exact(spark, distributed):
    rows = [
        *make_skewed_rows(),
        ("one", 0, 4),
        ("two", 0, 1),
        ("two", 1, 2),
        ("two", 2, None),
        ("none", 0, None),
    ]
    source_df = spark.createDataFrame(rows, "key string, place int, value int")
    medians_df = compute_exact_medians(
        value_counts(source_df, ["key"], "value"), ["key"], "value", "median"
    )
    non_null_pairs = [(key, value) for key, _, value in rows if value is not None]
    assert dict(values(medians_df)) == {
        key: statistics.median(v for k, v in non_null_pairs if k == key)
        for key, _ in non_null_pairs
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        values(
            find_connected_components(
                spark.createDataFrame(edges, "node int, target int")
            )
        )
        == expected
    )
