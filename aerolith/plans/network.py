"""The flown route network: airport importance, connected groups and reach from the hub.

The graph is built once from the latest version of each flown flight -
airports as vertices, flight-weighted directed routes as edges - and
checkpointed, so the iterative rounds read a small materialised graph
instead of re-deriving it from the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.operators.graph import bfs_hops, connected_components, pagerank
from aerolith.plans.flights import flown
from aerolith.session import checkpoint_root


def flown_graph(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (``id``) and weighted directed edges (``src``, ``dst``, ``weight``)."""
    checkpoint_root(flights.sparkSession)
    # One pass over the flights: routes with their flight counts, null ends
    # kept so that airports whose other end is missing remain vertices.
    routes = (flown(flights, ["origin_icao", "dest_icao"]).groupBy(F.col("origin_icao").alias("src"), F.col("dest_icao").alias("dst"))
                            .agg(F.count(F.lit(1)).alias("weight"))
                            .checkpoint(eager=True))
    vertices = (routes.select(F.explode(F.array("src", "dst")).alias("id"))
                      .where(F.col("id").isNotNull()).distinct()
                      .checkpoint(eager=True))
    edges = routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return vertices, edges


DAMPING = 0.85


def airport_pagerank(flights: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of each airport over flight-weighted routes (self-loops ignored)."""
    vertices, edges = flown_graph(flights)
    ranks = pagerank(vertices, edges.where(F.col("src") != F.col("dst")), damping=damping)
    return ranks.select(F.col("id").alias("airport_icao"), "pagerank")


def airport_components(flights: DataFrame) -> DataFrame:
    """Undirected connected groups of airports, labelled by their smallest code."""
    vertices, edges = flown_graph(flights)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
                  .select(F.col("id").alias("airport_icao"), F.col("label").alias("component"), "size"))


def busiest_origin(edges: DataFrame) -> str | None:
    """Origin with the most flights, ties to the smallest code."""
    top = (edges.groupBy("src").agg(F.sum("weight").alias("n"))
                .orderBy(F.col("n").desc(), F.col("src")).limit(1).collect())
    return top[0]["src"] if top else None


def min_hops_from_hub(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest flight legs from ``source`` (default: busiest origin) to each reachable airport."""
    vertices, edges = flown_graph(flights)
    hub = source if source is not None else busiest_origin(edges)
    spark = flights.sparkSession
    if hub is None:
        return spark.createDataFrame([], "source string, airport_icao string, hops int")
    hops = bfs_hops(vertices, edges, hub)
    return hops.select(F.lit(hub).alias("source"), F.col("id").alias("airport_icao"), "hops")


def airport_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_pagerank(T.flights(spark, tables_dir))


def airport_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_components(T.flights(spark, tables_dir))


def min_hops_from_hub_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_hops_from_hub(T.flights(spark, tables_dir))
