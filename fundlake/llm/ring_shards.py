"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many points of a ring of hash values. A document belongs to the first point at or after
its own hash. A shard takes no more rows than its share; rows that find it full continue clockwise to the next
point of a shard with room. Balance is thus guaranteed, and only overflowing rows leave their own shard.

How many rows move follows from the counts of rows on each arc of the ring. The plan is made from these alone;
its size depends on the number of shards, not on the data.
"""

from __future__ import annotations

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.session import written

#: Points of each shard on the ring.
POINTS = 64
#: The rows of each arc are numbered in blocks, by separate tasks: of a million rows of a task's output at most.
BLOCK_BITS = 20


def cell_of(number: Column, cells: int) -> Column:
    """The cell of a hash value on a ring of ``cells`` (a power of two). More cells only make the places finer."""
    return F.shiftrightunsigned(number, 65 - cells.bit_length())


def ring_owners(spark: SparkSession, shards: int, points: int) -> tuple[list[int], list[int]]:
    """The ring as equal cells: the arc of each cell, and the shard that each arc leads to.

    A shard's points don't depend on the number of shards, so one more shard only takes arcs from others.
    """
    cells = 16 << (shards * points - 1).bit_length()
    nodes = spark.range(shards * points).select(
        cell_of(F.xxhash64(F.lit("shard"), F.col("id")), cells).alias("cell"), F.floor(F.col("id") / points).alias("shard")).collect()
    owner = {r["cell"]: r["shard"] for r in sorted(nodes, key=lambda r: (r["cell"], -r["shard"]))}
    ends = sorted(owner)
    arcs = [arc for arc, (a, b) in enumerate(pairwise([-1, *ends])) for _ in range(b - a)]
    return arcs + [0] * (cells - len(arcs)), [owner[e] for e in ends]


def routed(counts: list[int], owners: list[int], shares: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each arc go to which shard: (arc, first row, end, shard, slot of the first row).

    Every shard first takes the rows of its own arcs. What finds its shard full then moves clockwise. The
    ``shares`` must have room for all rows.
    """
    room, slots, plan = list(shares), [0] * len(shares), []

    def take(arc: int, first: int, end: int, shard: int) -> int:
        if n := min(end - first, room[shard]):
            plan.append((arc, first, first + n, shard, slots[shard]))
            room[shard] -= n
            slots[shard] += n
        return first + n

    left = [(arc, take(arc, 0, n, shard), n) for arc, (n, shard) in enumerate(zip(counts, owners, strict=True))]
    for arc, first, end in left:
        step = arc
        while first < end:
            step = (step + 1) % len(owners)
            first = take(arc, first, end, owners[step])
    return plan


def ring_shards(rows: DataFrame, shards: int, key: str = "doc_id", points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... within the shard).

    Shard sizes differ by one row at most. All other columns stay; columns named ``shard`` or ``slot`` are
    replaced. The rows are written once to the shared folder, so pass only the columns that you need.

    One more shard moves few rows besides those that it takes. Null, repeated and fully equal keys are placed like any other: rows
    are numbered in blocks by their place in the written table, so that copies of one row do not meet in one task. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    arcs, owners = ring_owners(spark, shards, points)
    cell = cell_of(F.xxhash64(F.lit("row"), key), len(arcs)).cast("int")
    arc_of = F.from_json(F.lit(json.dumps(arcs)), "array<int>")
    numbered = F.monotonically_increasing_id()
    placed = written(rows.select(F.struct(*rows.columns).alias("row"), F.element_at(arc_of, cell + 1).alias("arc"),
                                 numbered.alias("number"), F.shiftright(numbered, BLOCK_BITS).alias("part")), "ring")

    sizes = placed.groupBy("arc", "part").count()
    counted = {r["arc"]: r["n"] for r in sizes.groupBy("arc").agg(F.sum("count").alias("n")).collect()}
    total = sum(counted.values())
    shares = [total // shards + (s < total % shards) for s in range(shards)]
    plan = routed([counted.get(a, 0) for a in range(len(owners))], owners, shares)
    names = ("arc", "first", "end", "shard", "slot")
    moves = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, p, strict=True)) for p in plan])),
                                                       "array<struct<arc:int,first:long,end:long,shard:int,slot:long>>")))

    # A row for each arc and block.
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("arc", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("arc", "part").orderBy("number")) - 1
    return (placed.withColumn("within", within).join(starts, ["arc", "part"])
            .withColumn("at", F.col("start") + F.col("within")).join(F.broadcast(moves), "arc")  # a few rows for each point of the ring
            .where("at >= first and at < end")
            .select("row.*", "shard", (F.col("slot") + F.col("at") - F.col("first")).alias("slot")))
