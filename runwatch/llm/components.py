"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.storage import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): for every node of ``links`` (a, b) one root that its whole component shares.

    Each round every node joins the neighbour of the smallest hash, links are redrawn between the
    nodes that others joined, and links inside one of them disappear. Hashes differ from round to
    round, so chains and stars shrink by a constant share and the rounds grow with the logarithm
    of the nodes. Self-links and repeated links are allowed; null ends are ignored.
    """
    links = links.select("a", "b").filter("a != b")
    rounds = []
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            break
        order = F.xxhash64("b", F.lit(len(rounds)))
        own = F.struct(F.xxhash64("a", F.lit(len(rounds))).alias("h"), F.col("a").alias("id"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (
            both.groupBy("a")
            .agg(F.min(F.struct(order.alias("h"), F.col("b").alias("id"))).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", own)["id"].alias("root"))
        )
        joined = stored(joined, "joined")
        rounds.append(joined)
        links = (
            links.join(joined.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            .filter("a != b")
            .distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots
