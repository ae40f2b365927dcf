"""Connected components of a link table, by randomised contraction.

Every round gives each node a representative, the node with the smallest
hash among itself and its neighbours, and replaces links between nodes by
links between representatives.  A round leaves three quarters of the linked
nodes at most, on average, so the number of rounds grows with the logarithm of
the number of nodes, for chains and for stars alike.  Aggregates combine before
the shuffle and both sides of each join are read from storage, so Spark can
split a node that holds a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node that has a link.

    ``links`` has two columns of one type, in any direction and with any
    repeats; nodes are connected exactly if their roots are equal.  Rows with a
    null or with twice the same node carry no link.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    pairs = stored(pairs.union(pairs.select("b", "a")).distinct())
    roots = None
    round_no = 0
    while not pairs.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(round_no), c).alias("h"), F.col(c).alias("n"))
        best = pairs.groupBy("a").agg(F.min(rank("b")).alias("best"))
        chosen = stored(best.select("a", F.least("best", rank("a"))["n"].alias("to")))
        left = chosen.select("a", F.col("to").alias("to_a"))
        right = chosen.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        pairs = stored(pairs.join(left, "a").join(right, "b").where("to_a != to_b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        if roots is None:
            roots = chosen.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = chosen.select(F.col("a").alias("root"), "to")
            roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        round_no += 1
    return roots if roots is not None else pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
