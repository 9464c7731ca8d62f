"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F

from deliverlens.sources.sinks import scratch_dir


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that edges ``a``-``b`` connect it to.

    One row for each id that has an edge to another.  Each round points
    every id at its smallest neighbour and contracts the graph along these
    pointers, so the edges left shrink fast, also around an id with very
    many neighbours, which are summed up before they are shuffled.  Every
    round is written to the checkpoint folder, so that a lost executor
    costs no more than the round it was in.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    edges = saved(edges.select("a", "b").where("a != b").distinct(), "edges-0")
    labels, number = None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        points = saved(smallest.select("id", F.least("id", "low").alias("to")), f"points-{number}")
        if labels is None:
            labels = points.select("id", F.col("to").alias("component"))
        else:
            moved = labels.join(points.withColumnRenamed("id", "component"), "component", "left")
            labels = saved(moved.select("id", F.coalesce("to", "component").alias("component")), f"labels-{number}")
        number += 1
        left, right = points.toDF("a", "to_a"), points.toDF("b", "to_b")
        moved = edges.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = saved(moved.where("a != b").distinct(), f"edges-{number}")
    return edges.toDF("id", "component") if labels is None else labels
