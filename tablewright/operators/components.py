"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import shared_root


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """The component of each vertex, named by its smallest vertex, as (vertex, component).

    Edges count both ways; a vertex without another one has an edge to itself.
    Each round hangs vertices below the smallest neighbour, first the larger
    neighbours of every vertex, then the smaller ones, until every component is
    a star around its smallest vertex.  The rounds grow with the logarithm of
    the longest chain, not with its length.  A vertex with very many edges meets
    only its smallest neighbour, a plain minimum that is combined before the
    shuffle.  Edges with a NULL end are left out.
    """
    shared_root(edges.sparkSession)             # makes sure a checkpoint folder is set
    a, b = F.col(source), F.col(target)
    given = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull()).distinct().checkpoint()
    links, before = given.where("high > low"), None
    while (state := _fingerprint(links)) != before:
        before, links = state, _smaller_below(_larger_below(links)).checkpoint()
    alone = given.select(F.explode(F.array("high", "low")).alias("vertex"))
    return (alone.unionByName(links.select(F.col("high").alias("vertex"))).distinct()
            .join(links.select(F.col("high").alias("vertex"), "low"), "vertex", "left")
            .select("vertex", F.coalesce("low", "vertex").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal ones mean that a round changed nothing."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())


def _larger_below(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest of the vertex and its neighbours."""
    both = links.select(F.col("high").alias("at"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("at"), F.col("high").alias("near")))
    least = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("least"))
    return (both.where("near > at").join(least, "at")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _smaller_below(links: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
