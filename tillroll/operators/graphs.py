"""Connected components and pointer chain resolution in a logarithmic number of iterations."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import first_per_key
from tillroll.operators.joins import flag_present, lookup
from tillroll.scratch import Materializer, TemporaryTables, materialize

_JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, edges_per_block: int = 250_000, keep: Materializer = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by two-column ``edges``.

    A component's ID is one of its nodes. Each iteration hash-partitions the edges into blocks of
    about ``edges_per_block``, regardless of node degree, and runs union-find within each block.
    Every node is then contracted into the lowest-ranked of its blocks' roots. Ranks are random and
    redrawn each iteration, which shrinks the graph by a constant factor even if it is one long
    chain. ``keep`` materializes the result.
    """
    with TemporaryTables(edges.sparkSession) as scratch:
        edges, mappings = scratch.keep(_normalize_edges(edges)), []
        while (num_blocks := math.ceil(edges.count() / edges_per_block)) > 1:
            mappings.append(
                mapping := scratch.keep(
                    _compute_contraction(edges, num_blocks, seed=len(mappings))
                )
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping), "b", mapping
            )
            edges = scratch.keep(_normalize_edges(contracted), instead_of=edges)
        components = _compute_contraction(edges, 1, seed=len(mappings))
        for prev_mapping in reversed(mappings):
            components = _relabel_nodes(prev_mapping, "component", components)
        return keep(components)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node in ``links`` (unique node, successor) to the terminal node of its chain.

    Returns ``node``, ``successor``, the terminal node ``end`` and the ``hops`` to it. The last two
    are null if the chain reaches a cycle. Each iteration of pointer jumping quadruples the distance
    covered. If an iteration resolves no chain, all remaining chains reach a cycle: a longer finite
    chain would have a suffix that had just been resolved.
    """
    with TemporaryTables(links.sparkSession) as scratch:
        links = scratch.keep(links.toDF("node", "successor"))
        state = flag_present(links, "successor", links.select("node"), "open")
        state = scratch.keep(state.selectExpr("*", "successor AS end", "1L AS hops"))
        prev_open_count = None
        while (open_count := state.filter("open").count()) not in (0, prev_open_count):
            state, prev_open_count = (
                scratch.keep(_jump_pointers(state), instead_of=state),
                open_count,
            )
        end_exprs = "IF(open, NULL, end) AS end", "IF(open, NULL, hops) AS hops"
        return materialize(state.selectExpr("node", "successor", *end_exprs))


def _jump_pointers(state: DataFrame) -> DataFrame:
    pointers = state.selectExpr("node AS end", "struct(end, open, hops) AS onward")
    unresolved = state.filter("open")
    for _ in range(_JUMPS_PER_PASS):
        unresolved = lookup(unresolved, pointers, "end").selectExpr(
            "node",
            "successor",
            "coalesce(onward.end, end) AS end",
            "coalesce(onward.open, false) AS open",
            "hops + coalesce(onward.hops, 0) AS hops",
        )
    return state.filter("NOT open").unionByName(unresolved)


def _compute_contraction(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    rank_cols = {
        f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
    }
    roots = (
        edges.withColumns(
            {**rank_cols, "block": F.pmod(F.xxhash64("a", "b"), F.lit(num_blocks))}
        )
        .groupBy("block")
        .applyInArrow(
            _find_block_roots, f"node {node_type}, component {node_type}, rank bigint"
        )
    )
    return first_per_key(roots, ["node"], "rank", "component").drop("rank")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "merged"), column)
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


def _find_block_roots(block: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node connected to it in the block, using union-find."""
    parent: dict = {}

    def find_root(node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    endpoints = (
        zip(block[f"rank_{endpoint}"].to_pylist(), block[endpoint].to_pylist())
        for endpoint in "ab"
    )
    for a, b in zip(*endpoints):
        root, child = sorted((find_root(a), find_root(b)))
        parent[child] = root
    ranks, roots = zip(*map(find_root, parent))
    node_type = block.schema.field("a").type
    return pa.table(
        {
            "node": pa.array([node for _, node in parent], node_type),
            "component": pa.array(roots, node_type),
            "rank": pa.array(ranks, pa.int64()),
        }
    )
