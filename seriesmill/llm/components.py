"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.lake import checkpointed, new_run_folder


def least_reachable(edges: DataFrame, job: str) -> DataFrame:
    """The least node that each node of an undirected graph reaches: ``node`` and ``root``.

    Alternates two steps until nothing changes: tie every larger neighbour to the
    least one, then every smaller neighbour. Each step is an aggregation and a
    join, written to the shared work folder.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = checkpointed(links, new_run_folder(spark, job)), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a")
        links = larger.select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a")
        links = (
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        links = checkpointed(links, new_run_folder(spark, job))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
