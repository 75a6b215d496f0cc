"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from wearwise.operators.skew import join_salted, salt_bitmask
from wearwise.session import materialize


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    # Materialize so that both sides of the join are shuffled and skewed partitions can be split.
    joined_df = edges_df.join(materialize(min_neighbour_df), "low", "left")
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    agg_exprs = F.min("low").alias("lowest"), expr(salt_bitmask("low")).alias("salts")
    joined_df = join_salted(
        edges_df, edges_df.groupBy("high").agg(*agg_exprs), ["high"], row_key="low"
    )
    rewired_df = joined_df.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Takes an edge list with two integer columns. Roots have no output row. Each step is materialized
    to shared storage, never adds edges, and avoids collecting a node's neighbours in a single task.
    """
    oriented_df = edges_df.select(
        greatest(*edges_df.columns), least(*edges_df.columns)
    ).toDF("high", "low")
    edges_df = materialize(oriented_df.filter("high != low").distinct())
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df.select("high", "low"))))
        if not edges_df.filter("moved").count():
            return edges_df.selectExpr("high AS node", "low AS root")
