"""Connected components of a graph given as a table of links.

Alternates two steps that keep the components and flatten them: every node
passes the smallest node it sees to its larger neighbours, then to its smaller
ones. Long chains settle in a number of rounds that grows with the logarithm
of their length, and there is no bound on the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import written


def _downward(a, b):
    """Links as (node, to) with `to` the smaller end."""
    return F.greatest(a, b).alias("node"), F.least(a, b).alias("to")


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("lowest"))
    return (both.where("to > node").join(lowest, "node")
            .select(F.col("to").alias("node"), F.col("lowest").alias("to")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("to").alias("lowest"))
    passed = (links.join(lowest, "node").where("to != lowest")
              .select(F.col("to").alias("node"), F.col("lowest").alias("to")))
    return passed.unionByName(lowest.withColumnRenamed("lowest", "to")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the first two columns of `links`.

    Returns (node, component): every linked node with the smallest node of its
    component. Links with a null end and links of a node with itself are
    ignored, so a node without another link is not returned.
    """
    a, b = links.columns[:2]
    now = written(links.select(*_downward(F.col(a), F.col(b))).where("node != to").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = written(_to_smaller(_to_larger(now)), "links")
    stars = now.select("node", F.col("to").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
