"""Product clusters: listings that are the same product offered repeatedly.

Two ads are linked when some row of each has the same non-null
``catalog_number`` or the same non-null ``clear_item``. Clusters are the
connected components of these links, labelled by their smallest ``ad_id``.

Every ad is linked to the smallest ad that shares its value, so no pairs of ads are
formed, even for a value that a large share of all ads has. The minimum combines
map-side: a heavily shared value costs one row for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.components import component_roots


def link_edges(enriched: DataFrame) -> DataFrame:
    """Distinct ``(ad_id, value)`` links; values are tagged by the column they come from."""
    by_number = enriched.where(F.col("catalog_number").isNotNull()).select(
        "ad_id", F.concat(F.lit("n:"), F.col("catalog_number")).alias("value")
    )
    by_item = enriched.where(F.col("clear_item").isNotNull()).select(
        "ad_id", F.concat(F.lit("i:"), F.col("clear_item")).alias("value")
    )
    return by_number.unionByName(by_item).distinct()


def product_clusters(enriched: DataFrame) -> DataFrame:
    """One row per distinct ad: its cluster id (smallest ad id of the component) and cluster size."""
    nodes = enriched.select("ad_id").distinct()
    edges = link_edges(enriched)
    smallest = edges.groupBy("value").agg(F.min("ad_id").alias("first_ad"))
    roots = component_roots(edges.join(smallest, "value").select("ad_id", "first_ad")).withColumnRenamed("node", "ad_id")
    labels = nodes.join(roots, "ad_id", "left").select("ad_id", F.coalesce("root", "ad_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("ad_id", F.col("label").alias("cluster_id"), "size")
