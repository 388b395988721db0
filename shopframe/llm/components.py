"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage


def _relink(pairs: DataFrame, upwards: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    kept = pairs.where("b > a") if upwards else pairs
    moved = kept.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upwards:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one orderable type; null ends and self links
    are ignored. Returns ``node``, ``component``, one row per node that has a
    link. Each round replaces links by links to nearby minima, so chains shrink
    geometrically, and a hub's links are only joined and min-aggregated, never
    gathered in one place.
    """
    left, right = links.columns[:2]
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                         (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("whole"))
    edges = cut_lineage(edges.where("whole and a <> b").select("a", "b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _relink(both, upwards=True)
        edges = cut_lineage(_relink(stars, upwards=False))
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
