"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flockroll.llm.tables import Batches, checkpoint_and_clean_shuffle
from flockroll.operators.skew import skew_join

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_STEP = 1_000_000


def reduce_to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a batch to one edge from each non-root node to its component's minimum node, preserving connectivity."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    roots, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, len(links))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_root_indices], "parent": nodes[roots[non_root_indices]]}
    )


def contract(batches: Batches) -> Batches:
    """Contract a partition's edges into star graphs, buffering a bounded number of edges at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_STEP:
            yield reduce_to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield reduce_to_star_edges(pa.concat_batches(buffer))


def connect(links: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given edges from ``node`` to a smaller ``parent``.

    Each iteration redirects edges to the parent's smallest parent (pointer jumping), which halves long paths,
    and then merges each node's parents. A node's *incoming* edges are only aggregated and joined, never
    collected in one place, so the root of a very large component does not cause task skew.
    """
    while True:
        links = checkpoint_and_clean_shuffle(links)
        endpoints_df = links.selectExpr("node", "parent", "0 AS is_parent").union(
            links.selectExpr("parent", "NULL", "1")
        )
        role_count = (count("parent") + F.max("is_parent")).alias("roles")
        nodes_df = (
            endpoints_df.groupBy("node")
            .agg(F.min("parent").alias("ahead"), role_count)
            .filter("roles > 1")
        )
        unconverged_df = checkpoint_and_clean_shuffle(nodes_df)
        if unconverged_df.isEmpty():
            return links
        grandparents_df = unconverged_df.selectExpr("node AS parent", "ahead")
        redirected_df = skew_join(
            links, grandparents_df, ["parent"], "left"
        ).selectExpr("node", "coalesce(ahead, parent) AS parent")
        links = (
            redirected_df.repartition("node")
            .sortWithinPartitions("node", "parent")
            .mapInArrow(contract, EDGE_SCHEMA)
        )
