"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.frames import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links(a, b)`` with the least node they reach.

    Returns ``node, component`` for every node but the least of each
    component.  Each pass ties the neighbours of a node to the least one among
    them, first those above the node, then those below, until nothing changes;
    long chains shrink by halves, and no pass gathers a component in one task.
    """
    links = written(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                    .where("low < high").distinct(), "links")
    before = _state(links)
    while before[0]:
        ends = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        above = (ends.where("other > node").join(least, "node")
                 .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        links = written(above.join(least, "high")
                        .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
                        .where("low < high").distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
