"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import drop_stored, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its
    smallest node.

    Alternating large and small star steps: every node points its larger neighbours, then
    its smaller ones, at the smallest neighbour it knows, until nothing changes. No component is
    ever gathered in one place: the smallest neighbours are stored first, so that both sides of
    each join are plain shuffles, of which Spark splits one that a node with many links fills.
    Self loops and nulls are dropped: a node without other edges is absent.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(links.filter("u <> v").distinct(), "component-links")
    seen = _state(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "component-minima")
        large = stored(both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "component-links")
        drop_stored(links, low)
        low = stored(large.groupBy("u").agg(F.min("v").alias("m")), "component-minima")
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        links = stored(small.select("e.u", F.col("e.m").alias("v")).filter("u <> v").distinct(), "component-links")
        drop_stored(large, low)
        now = _state(links)
        if now == seen:
            break
        seen = now
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found.stored_at = links.stored_at
    return found


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free sum over them; equal when nothing changed."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
