"""Connected components of a graph given as links, by repeated contraction.

Each pass lets every node follow its smallest neighbour, renames the ends of
all links accordingly and drops links that now join a node to itself. Links
shrink to nothing in about as many passes as the logarithm of the longest
chain. Nothing is collected: only the question "is any link left" reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) for every node of ``links``.

    ``links`` has two columns of one type, in any order and with repeats; rows
    with a null are ignored. A component is named by one of its nodes, the same
    for all of them. A node linked only to itself does not appear. An empty
    table gives an empty result.
    """
    left, right = links.columns
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    follows = []
    while not follows or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        follow = stored(nearest.select("node", F.least("node", "next").alias("next")), "follow")
        follows.append(follow)
        ends = links
        for end in ("a", "b"):
            step = follow.select(F.col("node").alias(end), F.col("next").alias(f"{end}_next"))
            ends = ends.join(step, end)
        ends = ends.where("a_next <> b_next").select(
            F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b")
        )
        links = stored(ends.distinct(), "links")
    members = follows[0].withColumnRenamed("next", "component")
    for follow in follows[1:]:
        step = follow.select(F.col("node").alias("component"), "next")
        members = members.join(step, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component")
        )
    return members
