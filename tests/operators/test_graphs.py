"""Tests for the graph algorithms against a pure-Python breadth-first search."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from streamgauge.operators import graphs, joins
from streamgauge.session import default_settings
from streamgauge.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows

LONG_CHAIN = list(pairwise(Random(1).sample(range(100, 140), 40)))
CYCLE = list(pairwise([200, 201, 202, 203, 204, 200]))
STAR = [(300, leaf) for leaf in range(301, 320)] + [
    (leaf, 300) for leaf in range(290, 299)
]
RANDOM_EDGES = [divmod(pair, 30) for pair in Random(2).sample(range(30 * 30), 35)]
EDGES = [*LONG_CHAIN, *CYCLE, *CYCLE, *STAR, *RANDOM_EDGES, (400, 400)]


@pytest.fixture
def edges(spark):
    rows = [{"source": source, "target": target} for source, target in EDGES]
    return create_local_dataframe(spark, rows, "source int, target int")


def compute_hop_distances(origin, edge_list):
    hops, queue = {origin: 0}, [origin]
    for node in queue:
        for target in (target for source, target in edge_list if source == node):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


@pytest.mark.parametrize("tile_rows", [250, 4], ids=["whole hubs", "tiled hubs"])
def test_shortest_paths(edges, monkeypatch, tile_rows):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    expected = [
        (origin, node, hops)
        for origin in dict(EDGES)
        for node, hops in compute_hop_distances(origin, EDGES).items()
        if hops
    ]
    assert_same_rows(
        graphs.shortest_paths(edges).select("source", "target", "hops"), expected
    )


@pytest.mark.parametrize(
    "jumps_per_edge", [0, 8], ids=["single steps", "doubling strides"]
)
def test_distances_from_multiple_origins(spark, edges, monkeypatch, jumps_per_edge):
    monkeypatch.setattr(graphs, "MAX_JUMPS_PER_EDGE", jumps_per_edge)
    origins = [
        LONG_CHAIN[0][0],
        LONG_CHAIN[20][0],
        200,
        290,
        RANDOM_EDGES[0][0],
        400,
        999,
    ]
    origins_df = create_local_dataframe(
        spark, [{"origin": origin} for origin in origins], "origin int"
    )
    expected = [
        (origin, node, hops)
        for origin in origins
        for node, hops in compute_hop_distances(origin, EDGES).items()
    ]
    distances_df = graphs.compute_distances_from(origins_df, edges)
    assert_same_rows(distances_df.select("origin", "node", "hops"), expected)


def test_path_doubling_reaches_all_nodes_in_long_cycle_with_shortcuts(spark):
    edge_list = [*pairwise([*range(400), 0]), (30, 37), (100, 103), (250, 240)]
    rows = [{"source": source, "target": target} for source, target in edge_list]
    distances_df = graphs.compute_distances_from(
        spark.range(1).toDF("origin"),
        create_local_dataframe(spark, rows, "source bigint, target bigint"),
        steps_per_pass=3,
    )
    assert_same_rows(
        distances_df.select("node", "hops"), compute_hop_distances(0, edge_list).items()
    )


def test_search_through_tiled_hub_finds_all_reachable_nodes(spark, edges, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    expected = [
        (origin, *node_hops)
        for origin in range(290, 299)
        for node_hops in compute_hop_distances(origin, EDGES).items()
    ]
    origins_df = spark.range(290, 299).selectExpr("int(id) as origin")
    distances_df = graphs.compute_distances_from(origins_df, edges, steps_per_pass=3)
    assert_same_rows(distances_df.select("origin", "node", "hops"), expected)


def test_skewed_join_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    writers_df = session.range(2_000).selectExpr(
        "id as writer", "id div 2000 as output"
    )
    readers_df = session.range(2_000).selectExpr("id as reader", "id div 2000 as input")
    with default_settings(session, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        skewed_keys = joins.Hubs.among(session.sql("values (0L, 2000, 2000)"))
        joined_df = skewed_keys.join(
            writers_df, col("output"), readers_df, col("input"), "inner"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 2_000**2
        and len(partition_sizes) >= 6
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_connected_components(edges):
    undirected_edges = EDGES + [(target, source) for source, target in EDGES]
    component_by_node = {
        node: min(compute_hop_distances(node, undirected_edges))
        for node in dict(undirected_edges)
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert_same_rows(graphs.components(edges), expected)
