"""Product identity across stores: connected components of shared identifiers.

Two product rows are the same item when they share a non-empty barcode or an
exact description, transitively.  The graph is kept bipartite -- products on
one side, identifier keys (``e:<barcode>``, ``d:<description>``) on the
other -- so a key shared by a million products is one node with a million
edges, never a million-squared list of product pairs.

Components are found by star contraction (:mod:`recibo.operators.components`),
in rounds that grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recibo.operators.components import connected_components

# Sorts keys after every product id, so a group's least node is a product.
_KEY_MARK = "\U0010ffff"


def identity_edges(products: DataFrame) -> DataFrame:
    """``(uid, key)`` links of each product to its barcode and description."""
    ean = F.when(F.col("ean").isNotNull() & (F.col("ean") != ""), F.concat(F.lit("e:"), F.col("ean")))
    desc = F.when(F.col("descricao").isNotNull(), F.concat(F.lit("d:"), F.col("descricao")))
    return (
        products.select("uid", F.explode(F.array(ean, desc)).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def product_identity_groups(products: DataFrame) -> DataFrame:
    """``uid, group_id, group_size``: group_id is the least uid (code-point
    order) of the component; a product linked to nothing is its own group."""
    edges = identity_edges(products).withColumn("key", F.concat(F.lit(_KEY_MARK), "key"))
    linked = connected_components(edges, "uid", "key")
    groups = (
        products.select("uid").distinct()
        .join(linked.withColumnRenamed("node", "uid"), "uid", "left")
        .select("uid", F.coalesce("component", "uid").alias("group_id"))
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("uid", "group_id", "group_size")
