"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from dewline.functions.columns import aggregate_for_skew_join
from dewline.sources.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. The number of iterations is logarithmic in the size of the largest
    component, and every step is a min aggregation or a join, so no task holds a whole neighbourhood in memory.
    """
    src, dst = edges.columns
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        links = materialize(links.filter(col("node") != col("root")).distinct())
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points at a root appears in no other link."""
    endpoints = links.select("node", lit(True).alias("points")).union(
        links.select("root", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.max("points") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(links, ["node"], F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return links.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(links)
    return min_neighbours.union(
        links.join(min_neighbours, "node").select("root", "least")
    ).toDF("node", "root")
