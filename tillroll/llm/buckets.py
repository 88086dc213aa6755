"""Cluster similar items within buckets, avoiding all-pairs comparisons in large clusters.

Near-duplicate operators run in two passes. The first compares each member with its bucket's
leader, which merges a large cluster of duplicates into one component in linear time. The second
makes the result exact: it compares every pair that is still in different components, and so skips
all pairs within that cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.session import stage


def find_shared_buckets(entries: DataFrame, rank_col: str = "node") -> DataFrame:
    """Return the ``(bucket, node)`` entries of multi-member buckets, with their ``leader``.

    The leader is the node with the minimum value of ``rank_col``.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min_by("node", rank_col).alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = stage(buckets.filter(F.col("members") > 1))
    is_hot_key = is_hot_key_by_count(shared_buckets, ["bucket"], "members")
    return stage(salted_join(entries, shared_buckets, ["bucket"], busy=is_hot_key))


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes its ``component`` and, as ``crowd``, the largest component in its bucket.
    """
    labelled = members.join(components, "node", "left")
    labelled = stage(labelled.withColumn("component", F.coalesce("component", "node")))
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("crowd"),
        F.count("*").alias("components"),
    )
    unresolved_buckets = buckets.filter(F.col("components") > 1).drop("components")
    return stage(salted_join(labelled, unresolved_buckets, ["bucket"]))


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Update the connected components with additional ``(node, parent)`` links."""
    links = stage(links.select("node", "parent"))
    return (
        components if links.isEmpty() else connected_components(links.union(components))
    )
