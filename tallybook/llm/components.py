"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.frames import discard, saved


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; the component is its smallest id.

    Each pass points every vertex at the smallest vertex it knows of, first
    from its larger neighbours, then from its smaller ones, and stops when no
    edge changes. A pass is two aggregations and joins over at most as many
    edges as before, so no task or driver ever holds a component. Self-loops,
    repeated edges and null ends are ignored.
    """
    now = saved(_distinct(edges.select("a", "b")), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before, last = mark, now
        now = saved(_small_star(_large_star(now)), "edges")
        discard(last)


def _distinct(edges: DataFrame) -> DataFrame:
    """Every edge once, from its larger to its smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.col("v")).alias("least"))
    return _distinct(both.where("b > a").join(least, F.col("a") == F.col("v")).select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("v")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _distinct(moved.union(least.select("v", "least")))
