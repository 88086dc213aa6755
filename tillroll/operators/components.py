"""Connected components of a graph stored as a DataFrame of edges.

Each iteration applies the connect, shortcut and alter steps from Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). The edge count never grows, and long chains
are halved in every iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import HOT_KEY_MIN_ROWS, is_hot_key_by_count, salted_join
from tillroll.session import stage


def connected_components(
    edges: DataFrame, min_hot_degree: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given undirected ``(node, parent)`` edges.

    A component is labeled with its smallest node. Self-loops and duplicate edges are ignored. Nodes
    with at least ``min_hot_degree`` edges are salted to spread their edges across tasks.
    """
    edges = stage(_orient_edges(edges, F.col("node"), F.col("parent")))
    while True:
        nodes = _node_roles(edges)
        max_roles, max_degree = nodes.agg(F.max("roles"), F.max("degree")).first()
        if not max_roles or max_roles == 1:
            break
        edges = stage(
            _contract(
                edges, nodes if max_degree >= min_hot_degree else None, min_hot_degree
            )
        )
    members = edges.select("node", F.col("parent").alias("component"))
    return members.union(edges.select("parent", "parent").distinct())


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _node_roles(edges: DataFrame) -> DataFrame:
    """Return each node's degree and role count: one per parent, plus one if it is itself a parent.

    In a star, every node has exactly one role.
    """
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    role_count = F.count_if(F.col("is_parent") == 0) + F.max("is_parent")
    return endpoints.groupBy("end").agg(
        role_count.alias("roles"), F.count("*").alias("degree")
    )


def _contract(
    edges: DataFrame, degrees: DataFrame | None, min_hot_degree: int
) -> DataFrame:
    """Link each node to its smallest parent's parent and move its other edges up to the parents."""

    def join_min_parent(df: DataFrame, join_key: str, output_column: str) -> DataFrame:
        is_hot = F.lit(False)
        if degrees is not None:
            key_degrees = degrees.withColumnRenamed("end", join_key)
            is_hot = is_hot_key_by_count(
                key_degrees, [join_key], "degree", min_hot_degree
            )
        min_parents = (
            edges.groupBy("node").agg(F.min("parent")).toDF(join_key, output_column)
        )
        return salted_join(df, min_parents, [join_key], "left", is_hot)

    joined = join_min_parent(
        join_min_parent(edges, "node", "least"), "parent", "grandparent"
    )
    new_src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("least")
    )
    return _orient_edges(joined, new_src, F.coalesce("grandparent", "parent"))
