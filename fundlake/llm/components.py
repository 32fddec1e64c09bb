"""Connected components of a large set of links, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import shared_dir


def least_neighbours(links: DataFrame) -> DataFrame:
    """For every ``a``, the least of its partners ``b`` and itself."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the least vertex that links reach, for every vertex of a link.

    ``links`` has two columns of long integers, in any order and with repeats. Each round hangs every vertex
    and its larger partners on the least partner, first over all links and then over those to smaller
    vertices, until nothing changes; the rounds grow with the logarithm of the longest chain. Only sums go to
    the driver. Each round is checkpointed to the shared folder. Links from a vertex to itself are ignored,
    as are those with a null end. Without links the result is empty.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder where the session has none
    ends = links.toDF("a", "b").where("a is not null and b is not null and a != b")
    now = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = least_neighbours(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = small.unionByName(least.toDF("a", "b")).where("a > b").distinct().checkpoint()
