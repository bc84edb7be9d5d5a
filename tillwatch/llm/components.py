"""Distributed connected components for graphs that are too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import materialize

EDGE_SCHEMA = "child long, parent long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Reduce ``edges`` (``child``, ``parent``) to one edge from each node to the smallest node in its component.

    The smallest node itself has no row. Edge direction, duplicates, self-loops and edges with a null are ignored.

    Each task first merges its own partition, ``links_per_task`` edges at a time. Components that span partitions
    are merged by large-star and small-star steps (Kiveris et al., 2014), which need a logarithmic number of
    iterations even for long chains. A high-degree node's edges are never collected into one task: they only
    pass through partial min aggregations and joins whose skewed partitions adaptive query execution can split.
    """
    oriented = edges.filter(F.col("child") != F.col("parent")).select(
        F.greatest("child", "parent").alias("child"),
        F.least("child", "parent").alias("parent"),
    )
    while True:
        merged = _merge_within_partitions(materialize(oriented), links_per_task)
        if _is_star_forest(merged):
            return merged
        oriented = _small_star(materialize(_large_star(merged)))


def _merge_within_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _union_find(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _union_find(pa.Table.from_batches(buffer))

    return materialize(
        edges.coalesce(max(math.ceil(edges.count() / links_per_task), 1)).mapInArrow(
            merge_partition, EDGE_SCHEMA
        )
    )


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find: attach each root to its smallest adjacent root, compress paths, and repeat."""
    nodes, endpoints = np.unique(
        np.stack([edges["child"].to_numpy(), edges["parent"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[roots[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("is_child") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("child").alias("node")).agg(F.min("parent"))
    ).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = edges.join(_get_min_parents(edges, "child"), "child")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()
