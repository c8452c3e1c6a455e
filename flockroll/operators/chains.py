"""Resolve chains of links to their terminal nodes using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from flockroll.sources.scratch import stage_and_measure


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Find each chain's terminal node. ``edges`` has one row per ``id``, with the ``next_id`` it points to.

    Returns ``id`` and ``end_id``: the first reachable node with no outgoing edge, or null for a node
    that is in or leads into a cycle. Each iteration doubles the distance covered, so a chain of n edges
    takes about log2(n) iterations. Once an iteration resolves no new nodes, only cycles remain.
    """
    edges = edges.select("id", "next_id")
    successors = edges.selectExpr("id AS next_id", "next_id AS ahead")
    pointers = edges.join(successors, "next_id", "left").selectExpr(
        "id", "next_id", "ahead IS NULL AS finished"
    )
    prev_unresolved_count = None
    while True:
        pointers, counts = stage_and_measure(pointers, open=count_if(~col("finished")))
        if counts["open"] in (0, prev_unresolved_count):
            return pointers.selectExpr("id", "IF(finished, next_id, NULL) AS end_id")
        prev_unresolved_count = counts["open"]
        next_pointers = pointers.selectExpr(
            "id AS next_id", "next_id AS ahead", "finished"
        )
        advanced = (
            pointers.filter("NOT finished")
            .drop("finished")
            .join(next_pointers, "next_id")
        )
        pointers = pointers.filter("finished").unionByName(
            advanced.selectExpr("id", "ahead AS next_id", "finished")
        )
