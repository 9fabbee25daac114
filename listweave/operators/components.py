"""Connected component labelling and independent processing of small components."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listweave.execution import ships_with_tasks
from listweave.limits import ROWS_PER_TASK
from listweave.operators.skew import join_summary
from listweave.workspace import materialize, materialize_if_any

Record = dict[str, Any]
Solver = Callable[[list[Record]], Iterable[Record]]


@ships_with_tasks
def solve_groups(
    rows: DataFrame, keys: Sequence[str], solve: Solver, schema: str
) -> DataFrame:
    """Apply ``solve`` to each group; much cheaper than ``applyInPandas`` if most are tiny."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = groupby(records, key=itemgetter(*keys))
        results = (result for _, group in groups for result in solve(list(group)))
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(solve_partition, schema)
    )


@ships_with_tasks
def component_roots(ends: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and their component roots for an edge array ``ends`` of shape (2, edges).

    A component's root is its first node in a pseudo-random order determined by ``seed``.
    """
    hashes = (ends.ravel().astype(np.uint64) + np.uint64(seed)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = ends.ravel()[first_idx]
    parent = np.arange(len(first_idx))
    edges = inverse.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def _rebatch_frames(
    frames: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for frame in frames:
        for start in range(0, len(frame), batch_size):
            buffer.append(frame[start : start + batch_size])
            if (row_count := row_count + len(buffer[-1])) >= batch_size:
                yield pd.concat(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pd.concat(buffer)


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each batch of edges and collect each node's ``roots`` across batches."""
    batch_size = ROWS_PER_TASK.of(edges)

    def find_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch_frames(frames, batch_size):
            for scope, graph in batch.groupby("scope"):
                nodes, roots = component_roots(
                    graph[["node", "other"]].to_numpy().T, seed
                )
                yield pd.DataFrame({"scope": scope, "node": nodes, "root": roots})

    return materialize(
        edges.mapInPandas(find_roots, "scope string, node bigint, root bigint")
        .groupBy("scope", "node")
        .agg(
            F.collect_set("root").alias("roots"),
            F.expr(f"min_by(root, xxhash64({seed}, root)) AS label"),
        ),
        "contraction",
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``scope``, ``node`` and ``label`` for every node; connected nodes share a label.

    Each iteration runs union-find on batches of about ``ROWS_PER_TASK`` edges. A node that appears
    in several batches links their roots, forming a smaller graph for the next iteration, until no
    edges remain. Edges are never grouped by node, so high-degree nodes and giant components do not
    cause task skew.

    Args:
        edges: A string column ``scope`` identifying the graph, and bigints ``node`` and ``other``.
    """
    # Materialize each iteration's input so that a retried task processes the same batches.
    edges = materialize(edges.select("scope", "node", "other"), "edges")
    steps = []
    while True:
        steps.append(_contract_edges(edges, seed=len(steps)))
        root_edges = steps[-1].selectExpr(
            "scope", "label AS node", "explode(roots) AS other"
        )
        root_edges = root_edges.where("node <> other")
        if not (edge_count := root_edges.count()):
            break
        edges = root_edges.coalesce(
            math.ceil(edge_count / ROWS_PER_TASK.of(root_edges))
        )

    labels = steps.pop().drop("roots")
    for step in reversed(steps):
        joined = step.join(
            labels.toDF("scope", "label", "final"), ["scope", "label"], "left"
        )
        labels = joined.selectExpr("scope", "node", "coalesce(final, label) AS label")
    return labels


def with_component(
    memberships: DataFrame, node_col: str, link_col: str, scope: str = "''"
) -> DataFrame:
    """Add a ``component`` label shared by nodes transitively connected through ``link_col``.

    Nodes that share a value form a star around the lowest node, which avoids generating all pairs.

    Args:
        memberships: Rows containing the bigint column ``node_col`` and the column ``link_col``.
        scope: SQL string expression that splits the rows into separate graphs.
    """
    rows = memberships.withColumn("scope", F.expr(scope))
    min_nodes = rows.groupBy("scope", link_col).agg(F.min(node_col).alias("other"))
    edges = join_summary(rows, min_nodes, ["scope", link_col]).selectExpr(
        "scope", f"{node_col} AS node", "other"
    )
    labels = label_connected_components(edges.where("node <> other"))
    labelled = rows.join(
        labels.toDF("scope", node_col, "label"), ["scope", node_col], "left"
    )
    return labelled.selectExpr(
        *memberships.columns, f"coalesce(label, {node_col}) AS component"
    )


def solve_small_components(
    rows: DataFrame, keys: Sequence[str], solve: Solver, schema: str
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``solve`` to each component, identified by ``keys``, that fits in a single task.

    Returns the results and the rows of oversized components (None if there are none).
    """
    keys = list(keys)
    sizes = rows.groupBy(keys).count()
    oversized = materialize_if_any(
        sizes.where(f"count > {ROWS_PER_TASK.of(rows)}"), "large-components"
    )
    if oversized is None:
        return solve_groups(rows, keys, solve, schema), None
    solved = solve_groups(rows.join(oversized, keys, "anti"), keys, solve, schema)
    return solved, materialize(rows.join(oversized, keys, "semi"), "unsolved")
