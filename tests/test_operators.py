"""Test the operators against brute-force implementations and check how they handle key skew."""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.operators.components import connected_components, link_by_shared_value
from cuadre.operators.hierarchy import descendant_totals, trace_to_root
from cuadre.operators.intervals import max_covering_candidate
from cuadre.operators.joins import (
    skew_join,
    flag_selected_keys,
    skew_left_join,
    filter_known_keys,
    with_new_key,
)
from cuadre.operators.ordering import ascending, descending, sort_rows, top_per_key
from cuadre.operators.quantiles import interpolated, nearest_rank, ranked_values
from cuadre.operators.running import with_running_aggregates, running_max, running_sum
from cuadre.operators.shaping import conform_to_schema, select_and_rename
from cuadre.session import temporary_settings
from tests.compare import assert_same_rows
from tests.tables import values

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_dataframe(spark, schema, rows):
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("sort", [False, True])
def test_running_aggregates_match_window_semantics(spark, sort):
    rng = Random(1)
    keys = ["hot"] * 6 + [None, "", "ñ", 'q"\\']
    positions = [None, *[5] * 30, *range(60)]
    rows = [
        (
            rng.choice(keys),
            rng.choice(positions),
            rng.choice([None, None, *range(-5, 9)]),
        )
        for _ in range(1500)
    ] + [("nulls", position, None) for position in range(100)]
    aggregates = {"sum": running_sum("value"), "max": running_max("value")}
    result_df = with_running_aggregates(
        create_dataframe(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        aggregates,
        sort=sort,
    )

    def sort_key(position):
        return -1 if position is None else position

    expected = []
    for key, position, value in rows:
        frame = [
            v
            for k, p, v in rows
            if k == key and sort_key(p) <= sort_key(position) and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(frame) if frame else None,
                max(frame, default=None),
            )
        )
    actual = result_df.collect()
    assert_same_rows(actual, expected)
    if sort:
        order = [
            (row.key is None, row.key or "", sort_key(row.place)) for row in actual
        ]
        assert order == sorted(order)


def test_range_boundaries_from_another_table_do_not_change_result(spark):
    df = spark.range(300).selectExpr("id % 3 AS key", "id")
    other_df = spark.range(100, 5000, 7).selectExpr("id % 2 AS key", "id")
    for boundary_source_df in (other_df, other_df.limit(0)):
        counts_df = with_running_aggregates(
            df, ["key"], ["id"], {"n": running_sum(F.lit(1))}, boundary_source_df
        )
        assert sorted(values(counts_df, "id", "n")) == [
            (row_id, row_id // 3 + 1) for row_id in range(300)
        ]


@pytest.mark.parametrize("place", ["id", "0"], ids=["distinct places", "all rows tie"])
@pytest.mark.parametrize("sort", [False, True])
def test_single_hot_key_is_distributed_across_partitions(spark, place, sort):
    df = spark.range(0, 64_000, 1, 64).selectExpr("'hot' AS key", f"{place} AS place")
    with temporary_settings(spark, NO_COALESCING_CONF):
        assert (
            get_max_partition_fraction(
                with_running_aggregates(
                    df, ["key"], ["place"], {"n": running_sum(F.lit(1))}, sort=sort
                )
            )
            < 0.3
        )


def test_query_plan_stays_small_with_many_shuffle_partitions(spark, capsys):
    df = spark.range(0, 100_000, 1, 4).selectExpr("id % 2 AS key", "id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        counts_df = with_running_aggregates(
            df, ["key"], ["id"], {"n": running_sum(F.lit(1))}
        )
    mismatches_df = counts_df.filter("NOT n <=> id div 2 + 1")
    mismatches_df.explain()
    assert len(capsys.readouterr().out) < 2_000_000
    assert mismatches_df.count() == 0


def test_sort_distributes_ties_and_treats_null_as_largest(spark):
    tied_df = spark.range(0, 6400, 1, 32).selectExpr("id div 6000 AS key")
    with temporary_settings(spark, NO_COALESCING_CONF):
        assert get_max_partition_fraction(sort_rows(tied_df, *ascending("key"))) < 0.3
    df = create_dataframe(spark, "key int", [(1,), (None,), (2,)])
    assert values(sort_rows(df, *ascending("key")), "key") == [1, 2, None]
    assert values(sort_rows(df, *descending("key")), "key") == [None, 2, 1]


def test_top_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], descending("id"), 2
    )
    assert sorted(values(top_df, "key", "place", "id")) == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_aqe_splits_skewed_partitions_for_skew_joins_but_not_plain_join(spark, capsys):
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "sha1(string(id)) AS filler"
    )
    lookup_df = spark.range(0, 1000, 1, 4).groupBy(F.expr("id div 2 AS key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }

    def is_skew_optimized(joined_df):
        summary_df = joined_df.groupBy("key").agg(F.max("filler"), F.max("count"))
        summary_df.collect()
        summary_df.explain()
        return "skew=true" in capsys.readouterr().out

    with temporary_settings(spark, skew_conf):
        assert is_skew_optimized(skew_join(skewed_df, lookup_df, "key"))
        assert not is_skew_optimized(skewed_df.join(lookup_df, "key", "left"))
        assert is_skew_optimized(skew_left_join(lookup_df, skewed_df, "key"))
        assert not is_skew_optimized(skew_join(lookup_df, skewed_df, "key"))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint here and int there"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_joins_handle_null_and_duplicate_keys(spark):
    df = create_dataframe(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    keys_df = create_dataframe(spark, "key string", [("a",), ("a",), ("z",), (None,)])
    assert values(filter_known_keys(df, keys_df, "key"), "key") == ["a", "a"]
    assert values(with_new_key(df, keys_df, "key"), "key") == ["b"]
    for broadcast_threshold in ("-1", "10m"):
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            joined_rows = skew_left_join(
                df, keys_df.withColumn("detail", F.lit(1)), "key"
            ).collect()
        assert_same_rows(joined_rows, [("a", 1)] * 4 + [("b", None), (None, None)])
    flagged_rows = flag_selected_keys(df, keys_df, "key", "mark").collect()
    assert_same_rows(flagged_rows, [("a", 1), ("a", 1), ("b", None), (None, None)])


def test_shaping_handles_special_characters_in_column_names(spark):
    renamed_df = select_and_rename(
        create_dataframe(spark, "a int, b int", [(1, 2)]),
        {"b": "A.R.L", "a": "AÑO `x` ? "},
    )
    assert renamed_df.first().asDict() == {"A.R.L": 2, "AÑO `x` ? ": 1}
    assert conform_to_schema(
        renamed_df, StructType.fromDDL("absent double, `A.R.L` string")
    ).first() == (None, "2")


def test_quantiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "hot": [rng.choice([7.0, rng.random()]) for _ in range(1001)],
        None: [3.0, 1.0],
        "one": [5.0],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    ranked_df = ranked_values(
        create_dataframe(spark, "key string, x double", rows), ["key"], "x"
    )
    quantiles = [0.1, 0.25, 0.5, 0.75, 1.0]
    result_df = ranked_df.groupBy("key").agg(
        F.array(*map(nearest_rank, quantiles)), F.array(*map(interpolated, quantiles))
    )
    assert result_df.count() == len(groups)
    for key, by_rank, by_interpolation in result_df.collect():
        sorted_values = sorted(groups[key])
        assert by_rank == [
            sorted_values[math.ceil(len(sorted_values) * quantile) - 1]
            for quantile in quantiles
        ]
        assert by_interpolation == pytest.approx(np.quantile(sorted_values, quantiles))


def generate_parent_map():
    """Build a parent map with shuffled IDs: a long chain, a star, cycles of various lengths with tails, and random edges."""
    rng = Random(3)
    parents = (
        {0: None}
        | {node: node - 1 for node in range(1, 70)}
        | dict.fromkeys(range(70, 120), 5)
    )
    for start, length in ((120, 2), (122, 3), (125, 4), (129, 37)):
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
    parents |= {166: 120} | {node: node - 1 for node in range(167, 190)}
    parents |= {
        node: rng.choice([None, *set(range(110, 260)) - {node}])
        for node in range(190, 260)
    }
    shuffled_ids = dict(zip(parents, rng.sample(range(len(parents)), len(parents)))) | {
        None: None
    }
    return {
        shuffled_ids[node]: shuffled_ids[parent] for node, parent in parents.items()
    }


def get_ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


HIERARCHIES = {
    "tangled": generate_parent_map(),
    "one circle": {node: (node + 1) % 9 for node in range(9)},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_hierarchy_operators_match_naive_traversal(spark, parents):
    nodes_df = create_dataframe(
        spark,
        "node int, parent int, amount int",
        [(node, parent, node) for node, parent in parents.items()],
    )
    paths = {node: get_ancestor_path(node, parents) for node in parents}
    expected_traces = [
        (
            (node, parents[node], path[-1], len(path) - 1, sum(path), False)
            if parents[path[-1]] is None
            else (node, parents[node], None, None, None, True)
        )
        for node, path in paths.items()
    ]
    assert sorted(map(tuple, trace_to_root(nodes_df).collect())) == sorted(
        expected_traces
    )
    descendants_by_node = {
        node: [other for other, path in paths.items() if node in path[1:]]
        for node in parents
    }
    expected_totals = [
        (node, node, len(descendants), sum(descendants))
        for node, descendants in descendants_by_node.items()
    ]
    assert sorted(map(tuple, descendant_totals(nodes_df).collect())) == sorted(
        expected_totals
    )


def test_connected_components_match_naive_set_merging(spark):
    rng = Random(4)
    chain = rng.sample(range(150), 150)
    node_values = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [(node, "hot") for node in range(150, 300)]
    node_values += [
        (rng.randrange(290, 600), f"v{rng.randrange(250)}") for _ in range(300)
    ]
    edges_df = link_by_shared_value(
        create_dataframe(spark, "node int, value string", node_values),
        "node",
        ["value"],
    )
    assert edges_df.count() < len(node_values)

    components = {node: {node} for node, _ in node_values}
    for value in Counter(value for _, value in node_values):
        merged = set().union(
            *(
                components[node]
                for node, node_value in node_values
                if node_value == value
            )
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_max_covering_candidate_matches_brute_force(spark):
    rng = Random(5)

    def generate_date():
        return rng.choice([date(1969, 12, 1), date(2025, 1, 1)]) + timedelta(
            rng.randrange(90)
        )

    starts = [(rng.choice("aaabc"), generate_date()) for _ in range(120)]
    intervals = [
        (key, day, day + timedelta(rng.randrange(-2, 20)), rng.randrange(500))
        for key, day in starts
    ]
    intervals += [
        ("c", date(1900, 1, 1), date.max, 250),
        ("b", date(2025, 3, 1), date.max, 400),
    ]
    probes = [(rng.choice("abcd"), generate_date()) for _ in range(600)]
    result_df = max_covering_candidate(
        create_dataframe(
            spark,
            "key string, day date",
            [*probes, ("a", None), (None, generate_date())],
        ),
        create_dataframe(
            spark, "key string, first_day date, last_day date, candidate int", intervals
        ),
        "key",
    )
    matches = {
        (key, day): [
            candidate
            for interval_key, start, end, candidate in intervals
            if interval_key == key and start <= day <= end
        ]
        for key, day in probes
    }
    assert_same_rows(
        result_df.collect(),
        [
            (*probe, max(candidates))
            for probe, candidates in matches.items()
            if candidates
        ],
    )
