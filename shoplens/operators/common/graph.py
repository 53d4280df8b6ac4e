"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration merges every node into a connected representative and shrinks the graph by a
constant factor, so even a long chain converges in a logarithmic number of iterations. Each task
also resolves the components within its own partition, which eliminates most of those iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_positive
from shoplens.operators.common.lookups import join_lookup
from shoplens.session import add_library_to_worker_path
from shoplens.sources.checkpoints import write_scratch_table


def connected_components(edges: DataFrame, edges_at_once: int = 500_000) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component``.

    Self-loops are ignored. Node IDs are integers, and each component is identified by one of its
    nodes. A task buffers about ``edges_at_once`` edges at a time.
    """
    require_positive(edges_at_once=edges_at_once)
    add_library_to_worker_path(edges.sparkSession)
    mappings = []
    edges = _deduplicate_edges(
        edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    )
    while edge_count := edges.count():
        coalesced_edges = edges.coalesce(math.ceil(edge_count / edges_at_once))
        representatives = write_scratch_table(
            _choose_representatives(coalesced_edges, len(mappings), edges_at_once)
        )
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges, representatives.toDF(endpoint, f"leader_of_{endpoint}"), endpoint
            )
        edges = _deduplicate_edges(
            edges.selectExpr("leader_of_a AS a", "leader_of_b AS b")
        )

    # Compose the mappings in reverse, smallest graph first, so that only the last join is large.
    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        components = join_lookup(
            representatives, components.toDF("leader", "component"), "leader"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, writing the result to a scratch table."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return write_scratch_table(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(
    edges: DataFrame, seed: int, edges_at_once: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any one batch of edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield _find_local_components(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(pa.concat_batches(buffer))

    hash_cols = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"draw_{endpoint}")
        for endpoint in ("a", "b")
    ]
    return (
        edges.select("a", "b", *hash_cols)
        .mapInArrow(contract_partition, "node long, leader long, draw long")
        .groupBy("node")
        .agg(F.min_by("leader", "draw").alias("leader"))
    )


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find the connected components of one batch using vectorised union-find.

    Nodes are indexed in order of their hashes, which are unique. Each union attaches the higher
    root to the lower, so every component is rooted at its lowest-hash node.
    """
    endpoints = np.concatenate(edges.columns[:2])
    hashes = np.concatenate(edges.columns[2:])
    hashes, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(hashes))
    pairs = node_indices.reshape(2, -1)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        pairs = roots[pairs]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "draw": hashes[roots]}
    )
