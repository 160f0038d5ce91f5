"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """For every node of `links` (columns a and b) the smallest node that it reaches: node, component.

    Each round points every node's larger neighbours, then the node and its
    smaller ones, at the smallest node among them, until nothing changes. The
    links never outgrow the first ones, and the rounds grow with the logarithm of
    the longest chain. Every round is written to the shared folder. Nulls link
    nothing; repeated links and links from a node to itself change nothing.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(found: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        found.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        state = table.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) >> 24)"))
        return table, tuple(state.first())

    def smallest(edges: DataFrame) -> DataFrame:
        """Columns: node, its neighbour, the smallest of the node and all its neighbours."""
        least = edges.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        return edges.join(least, "node")

    def one_way(a: str, b: str) -> DataFrame:
        return F.col(a).alias("node"), F.col(b).alias("near")

    larger_first = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table, state = written(larger_first.where("a > b").distinct(), "0")
    done, turn = state[0] == 0, 0
    while not done:
        both = table.select(*one_way("a", "b")).union(table.select(*one_way("b", "a")))
        large = smallest(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        near = smallest(large.distinct().select(*one_way("a", "b")))
        small = near.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            near.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
        turn += 1
        before = state
        table, state = written(small.where("a > b").distinct(), str(turn))
        done = state == before
    roots = table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
