"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.sources.workspace import store


def connected_components(links: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for the graph given by the two-column edge list ``links``.

    ``component_id`` is the smallest id in the component; that document itself is omitted from the result.

    Each step is a per-node minimum and a join, so adjacency lists are never collected. A chain of n documents
    converges in about log n iterations.
    """
    endpoints = F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias(
        "low"
    )
    edges = store(
        links.select(*endpoints).filter(F.col("high") != F.col("low")).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.toDF("doc_id", "component_id")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one.

    The result is materialized because Spark does not split skewed partitions (the edges of a high-degree node) when
    joining directly against an aggregation.
    """
    return store(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"), "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_find_min_neighbours(edges, "high"), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("crowded"))
        .filter("crowded")
        .count()
        == 0
    )
