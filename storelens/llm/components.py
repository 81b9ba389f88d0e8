"""Bring rows of a cell together in tasks of bounded size, and connect what is linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.session import materialize


def meetings(rows: DataFrame, key: str, block: int) -> DataFrame:
    """``rows`` with a new ``cell`` such that all pairs of an old one still meet, in groups of a bounded size.

    A cell with more than ``block`` rows is cut into blocks by the hash of
    ``key``, and every two of its blocks get a cell of their own. ``side`` is
    the row's block there, and -1 where a block meets itself alone: so each
    pair has one cell in which its sides differ or are -1.
    """
    large = stored(rows.groupBy("cell").count().where(F.col("count") > block)
                   .select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
                         lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    return (rows.join(large, "cell", "left")
            .withColumn("meeting", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(others)))
            .withColumn("side", F.when(F.coalesce(own * (F.col("blocks") + 1) == F.col("meeting"), F.lit(True)), F.lit(-1)).otherwise(own))
            .withColumn("cell", F.xxhash64("cell", "meeting")).drop("blocks", "meeting"))


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``pairs`` (``a``, ``b``).

    Each round points a node's larger neighbours at its smallest one, then the
    smaller ones too. Paths shorten fast, so a handful of rounds is enough even
    for long chains. Rounds are cut by checkpoints in the shared folder.
    """
    edges = (pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        large = (both.join(least, "node").where("next > node")
                 .select(F.col("next").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = materialize(small.union(least).distinct())
