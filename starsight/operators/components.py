"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex it is connected to, for every
    vertex of an undirected graph given as (``src``, ``dst``) pairs.

    Two steps alternate until no edge changes: each vertex links its larger neighbours to
    the smallest vertex it sees (large star), then its smaller ones (small star).  Edges
    never get more, long chains shrink by a factor in every round, and no vertex's
    neighbours are ever gathered in one place.  Each round is checkpointed, so a lost
    executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        stars = (
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = stars.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
