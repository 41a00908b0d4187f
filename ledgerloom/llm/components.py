"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id``, ``component``.

    ``links`` has id columns ``a`` and ``b``; nulls and self-links are ignored.
    Rounds alternate two steps until nothing changes: every id hands the
    smallest of its neighbours to the larger ones, then to the smaller ones.
    Each step is one aggregation by id and one join back, and ends in stars
    whose centre is the component's smallest id.
    """

    def toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges point from the larger id (a) to the smaller one (b).
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b"))
            )
        return moved.where("a != b").distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = scratch.write(edges, f"{name}-0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before, turn = now, turn + 1
        edges = scratch.write(toward_smallest(toward_smallest(edges, True), False), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
