"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import stored


def _large_stars(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of every node to the smallest node around it, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
    moved = links.join(least, F.col("b") == F.col("node"), "left")
    return moved.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return links.join(least, "a").select(ends, F.col("least").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Alternates two star contractions until the links no longer change: about log(n) rounds, each
    linear in the links. They are stored after each contraction, so that a plan never holds more
    than one, whose size is what the driver has to keep. Nodes never meet
    in one task; a node with very many links is a skewed join key, which Spark splits.
    Null and self links are ignored; a table without links gives no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_small_stars(stored(_large_stars(links))))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
