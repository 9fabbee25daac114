"""Multi-source shortest paths in a graph whose nodes are connected by shared values."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import ships_with_tasks
from listweave.operators.components import (
    Record,
    solve_small_components,
    with_component,
)
from listweave.operators.frames import union_all
from listweave.operators.skew import join_summary
from listweave.workspace import materialize

_STEPS_BETWEEN_SPLITS = 3
_IS_REACHED = "origin_id IS NOT NULL"


@ships_with_tasks
def _bfs_component(rows: list[Record]) -> Iterator[Record]:
    """Run a breadth-first search from the nodes that already have an origin."""
    values_by_node = defaultdict(list)
    nodes_by_value = defaultdict(list)
    for row in rows:
        values_by_node[row["id"]].append(row["value"])
        nodes_by_value[row["value"]].append(row["id"])
    frontier = {
        row["id"]: row["origin_id"] for row in rows if row["origin_id"] is not None
    }
    visited, hops = set(frontier), 0
    while frontier:
        hops, next_frontier = hops + 1, {}
        for node, origin in sorted(frontier.items(), key=lambda item: item[1]):
            for value in values_by_node[node]:
                for neighbour in nodes_by_value.pop(value, ()):
                    if neighbour not in visited:
                        visited.add(neighbour)
                        next_frontier[neighbour] = origin
                        yield {"id": neighbour, "hops": hops, "origin_id": origin}
        frontier = next_frontier


def _expand_frontier(rows: DataFrame) -> DataFrame:
    """Drop the current frontier and propagate the minimum origin id to each of its neighbours."""
    min_origin = F.min("origin_id").alias("origin_id")
    value_origins = rows.where(_IS_REACHED).groupBy("value").agg(min_origin)
    unvisited = rows.where(f"NOT {_IS_REACHED}").select("id", "value")
    next_frontier = (
        join_summary(unvisited, value_origins, "value").groupBy("id").agg(min_origin)
    )
    return materialize(join_summary(unvisited, next_frontier, "id", "left"), "frontier")


def hops_from_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the ``id``, ``hops`` and nearest ``origin_id`` (lowest on ties) of reachable nodes.

    A connected component that fits in one task is searched in memory, so long paths need no extra
    Spark jobs. Larger components are traversed with joins, one hop at a time, until the unvisited
    nodes split into components that fit.

    Args:
        memberships: A table of distinct ``id`` and ``value``; ids with the same value are linked.
        origins: A table of distinct ``id`` values.
    """
    seeds = origins.selectExpr("id", "0 AS hops", "id AS origin_id")
    shared_values = memberships.groupBy("value").count().where("count > 1")
    edges = join_summary(memberships, shared_values, "value", "semi")
    rows = edges.join(seeds.drop("hops"), "id", "left")
    rows = materialize(rows, "frontier")
    results = [seeds]
    depth = 0
    while not rows.where(_IS_REACHED).isEmpty():
        labelled = materialize(with_component(rows, "id", "value"), "labelled")
        schema = "id bigint, hops int, origin_id bigint"
        solved, rows = solve_small_components(
            labelled, ["component"], _bfs_component, schema
        )
        results.append(solved.withColumn("hops", F.col("hops") + depth))
        if rows is None:
            break
        for _ in range(_STEPS_BETWEEN_SPLITS):
            rows, depth = _expand_frontier(rows), depth + 1
            frontier = rows.where(_IS_REACHED).selectExpr(
                "id", f"{depth} AS hops", "origin_id"
            )
            results.append(frontier.distinct())
    return union_all(results)
