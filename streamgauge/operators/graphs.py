"""Graph algorithms over a DataFrame of edges from `source` to `target`.

All algorithms run to convergence and support cycles and arbitrary depth. Each iteration is
materialized to shared storage, which truncates the query plan and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from streamgauge.operators.joins import Hubs, lookup
from streamgauge.storage.workspace import materialize, materialize_with_metrics

# BFS stops doubling its stride if high-degree nodes would grow the edge count beyond this factor.
MAX_JUMPS_PER_EDGE = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `source` to every other reachable node (`target`).

    Each iteration doubles the search depth: a shortest path longer than k consists of a shortest
    path of length k followed by an already known path.
    """
    simple_edges = edges.filter("source != target").distinct()
    paths = materialize(simple_edges.withColumn("hops", lit(1)))
    depth = max_hops = 1
    while max_hops == depth:
        prefixes = paths.filter(col("hops") == depth).selectExpr(
            "source", "target as middle"
        )
        suffixes = paths.withColumnRenamed("source", "onward")
        hubs = Hubs.among(_degrees(paths, inward=f"int(hops = {depth})"))
        new_paths, metrics = materialize_with_metrics(
            hubs.join(prefixes, col("middle"), suffixes, col("onward"), "inner")
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(paths, ["source", "target"], "anti"),
            longest=F.max("hops"),
        )
        paths = paths.unionByName(new_paths)
        depth = 2 * depth
        max_hops = metrics["longest"]
    return paths


def compute_distances_from(
    origins: DataFrame, edges: DataFrame, steps_per_pass: int = 8
) -> DataFrame:
    """Return the minimum `hops` from each `origin` to every reachable `node`, including itself.

    Runs a breadth-first search from all origins at once, visiting only reachable nodes. Each
    iteration doubles the stride as long as that stays cheap, so long chains need few iterations.
    """
    stride_edges, edge_metrics = materialize_with_metrics(
        edges.distinct(), edges=count("*")
    )
    start_nodes = origins.distinct().selectExpr("origin", "origin as node", "0 as hops")
    visited, origin_metrics = materialize_with_metrics(start_nodes, origins=count("*"))
    depth, stride, can_double = 0, 1, True
    while True:
        reached = visited.filter(col("hops") > depth - stride).withColumn(
            "is_new", lit(True)
        )
        hubs = Hubs.among(
            stride_edges.groupBy("source").agg(
                lit(origin_metrics["origins"]), count("*")
            )
        )
        for _ in range(steps_per_pass):
            reached = _expand_frontier(reached, stride_edges, hubs, stride)
        new_nodes, metrics = materialize_with_metrics(
            reached.drop("is_new").join(visited, ["origin", "node"], "anti"),
            deepest=F.max("hops"),
        )
        visited = visited.unionByName(new_nodes)
        depth = depth + steps_per_pass * stride
        if metrics["deepest"] != depth:
            return visited
        can_double = (
            can_double
            and _count_two_step_walks(stride_edges)
            <= MAX_JUMPS_PER_EDGE * edge_metrics["edges"]
        )
        if can_double:
            stride_edges = materialize(_build_two_hop_edges(stride_edges))
            stride = 2 * stride


def components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its connected `component`, omitting that minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    links = materialize(
        edges.filter("source != target")
        .selectExpr("greatest(source, target) as high", "least(source, target) as low")
        .distinct()
    )
    step = _large_star
    next_step = _small_star
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            step(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        materialized, metrics = materialize_with_metrics(
            updated_links, moves=count_if("moved")
        )
        links, step, next_step = materialized.drop("moved"), next_step, step
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return links.selectExpr("high as node", "low as component")


def _expand_frontier(
    reached: DataFrame, edges: DataFrame, hubs: Hubs, stride: int
) -> DataFrame:
    """Add the neighbours of the frontier nodes, marking only newly reached nodes as `is_new`."""
    stack_expr = f"stack(2, node, hops, false, target, hops + {stride}, true)"
    return (
        hubs.join(
            reached, col("node"), edges, col("source"), "left", only_if=col("is_new")
        )
        .selectExpr("origin", f"{stack_expr} as (node, hops, is_new)")
        .filter("node is not null")
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"), F.min("is_new").alias("is_new"))
    )


def _degrees(edges: DataFrame, inward: str = "1") -> DataFrame:
    """Return each node's in-degree, weighted by the `inward` SQL expression, and out-degree."""
    return (
        edges.selectExpr(
            f"stack(2, target, {inward}, 0, source, 0, 1) as (node, inward, outward)"
        )
        .groupBy("node")
        .agg(F.sum("inward").alias("inward"), F.sum("outward").alias("outward"))
    )


def _count_two_step_walks(edges: DataFrame) -> int:
    """Use node degrees to count the rows the self-join in `_build_two_hop_edges` would produce."""
    return _degrees(edges).agg(expr("sum(inward * outward)")).first()[0]


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    first_hop = edges.selectExpr("source", "target as middle")
    second_hop = edges.selectExpr("source as middle", "target")
    return first_hop.join(second_hop, "middle").drop("middle").distinct()


def _min_neighbours(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return lookup(links, _min_neighbours(links, "low"), ["low"], ["high"]).selectExpr(
        "high", "coalesce(lowest, low) as low", "lowest is not null as moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup(links, _min_neighbours(links, "high"), ["high"], ["low"]).selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low", "low != lowest as moved"
    )
