"""Distributed connected components using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from modsift.llm.joins import hot_keys
from modsift.operators.skew import skew_join
from modsift.sources.scratch import materialize


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Move each edge towards its component's smallest node, preserving connectivity without adding edges.

    Each node takes its smallest neighbour as its parent (hooking), and that edge is redirected to the
    grandparent (pointer jumping). Every other edge is redirected to the parents of its two endpoints.
    """
    hot_nodes = hot_keys(edges.selectExpr("stack(2, high, low) AS node"), "node")
    parents = edges.groupBy("high").agg(F.min("low").alias("high_hook"))
    joined = skew_join(
        edges.select("high", "low"),
        parents,
        ["high"],
        hot_nodes._replace(column="high"),
    )
    joined = skew_join(
        joined,
        parents.toDF("low", "low_hook"),
        ["low"],
        hot_nodes._replace(column="low"),
        "left",
    )
    return (
        joined.selectExpr(
            "if(low = high_hook, high, high_hook) AS one",
            "coalesce(low_hook, low) AS other",
            "low != high_hook OR low_hook IS NOT NULL AS moved",
        )
        .filter("one != other")
        .groupBy(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest id in its component. That id itself gets no row.

    ``raw_edges`` has two id columns in either order, and is scanned several times. Self-loops, duplicate edges
    and edges with a null endpoint are ignored. Each iteration is written to the shared checkpoint folder.
    """
    edges = raw_edges.toDF("one", "other").filter("one != other")
    edges = edges.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    while True:
        edges = materialize(_contract_edges(edges), "components")
        if not edges.filter("moved").count():
            return edges.selectExpr("high AS doc_id", "low AS component_id")
