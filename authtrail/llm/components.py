"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.sources.scratch import stash

LINKS_AT_ONCE = 200_000


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; root is the component's smallest node.

    Each task first replaces the links it holds by stars, which settles most components before any round;
    every round costs the driver several query plans and their jobs. Then alternates two rewrites that keep connectivity: each node's larger neighbours, then its
    smaller ones, are re-linked to the smallest node it knows. Every component becomes a star
    after a few rounds (logarithmic in its size). Each round is written to the shared scratch
    folder, so a lost executor costs no recomputation, and the plan stays short.
    """
    edges = stash(_ordered(_ordered(links).mapInArrow(_local_stars, "a long, b long")), "links")
    state = _state(edges)
    while True:
        edges = stash(_small_star(_large_star(edges)), "links")
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (node, root) that connect the same nodes as the given ones, a bounded number of links at a time."""
    parent: dict[int, int] = {}
    held = 0
    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = _root(parent, a), _root(parent, b)
            parent[max(a, b)] = min(a, b)
        held += batch.num_rows
        if held >= LINKS_AT_ONCE:
            yield _stars(parent)
            parent, held = {}, 0
    yield _stars(parent)


def _root(parent: dict[int, int], node: int) -> int:
    while (above := parent.setdefault(node, node)) != node:
        parent[node] = parent[above]
        node = above
    return node


def _stars(parent: dict[int, int]) -> pa.RecordBatch:
    nodes = list(parent)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([_root(parent, n) for n in nodes], pa.int64())],
                                      names=["a", "b"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.unionByName(least.select("a", F.col("least").alias("b"))))
