"""Totals of every subtree of a large forest, by parallel tree contraction.

A tree may be deep or bushy, so neither one join per level nor one task per tree would do.  Phases
alternate two steps instead, each a few joins over the nodes that are left:

- *compress*: every unary chain is cut out and its bottom node hung under the chain's parent.  The
  chain's nodes first double how far down they point, so a chain of n nodes takes log2(n) joins;
- *rake*: all leaves are taken off and their totals given to their parents.

Every phase at least halves the number of leaves.  Then the phases are undone in reverse order: a node of
a chain has the total of the chain's bottom plus what lies between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.sources.staging import stage

#: Nodes of one chain that are joined with the chain's bottom in one task.
CHAIN_PART = 4096


def _chains(counted: DataFrame, values: list[str]) -> DataFrame:
    """Every node with just one child: the first node below with another number of them (``bottom``), how many
    ``steps`` it is away, and by how much this node's totals exceed the bottom's."""
    own = [(F.col(v) + F.col(f"child.up_{v}")).alias(v) for v in values]
    unary = counted.where("kids = 1").select("id", F.col("child.id").alias("bottom"), F.lit(1).alias("steps"), *own, "parent", *(f"up_{v}" for v in values))
    inside = unary.select(F.col("id").alias("bottom"), F.lit(False).alias("done"))
    hops = stage(unary.join(inside, "bottom", "left").withColumn("done", F.coalesce("done", F.lit(True))), "chains")
    while not hops.where("not done").isEmpty():
        for _ in range(2):
            ahead = hops.select(F.col("id").alias("bottom"), *(F.col(c).alias(f"next_{c}") for c in ("bottom", "steps", "done", *values)))
            moved = hops.where("not done").join(ahead, "bottom")
            for name in ("steps", *values):
                moved = moved.withColumn(name, F.col(name) + F.col(f"next_{name}"))
            moved = moved.withColumn("bottom", F.col("next_bottom")).withColumn("done", F.col("next_done"))
            hops = hops.where("done").unionByName(moved.select(hops.columns))
        hops = stage(hops, "chains")
    return hops


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node's subtree, the node included.

    ``nodes(id, parent, ...)`` holds every node once; roots have a null parent.  Values are whole numbers; null
    counts as 0.  A parent that is not a node itself counts as null.  Links must not form circles.
    """
    ups = [f"up_{v}" for v in values]
    zeros = [F.lit(0).cast("long").alias(up) for up in ups]
    active = nodes.select("id", "parent", *(F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values), *zeros)
    phases = []
    while True:
        # What a node passes to its parent is its total and, in ``up_``, that of nodes cut out between them.
        kids = active.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"), F.max(F.struct("id", *ups)).alias("child"))
        counted = stage(active.join(kids, "id", "left"), "tree")
        if counted.isEmpty():
            break
        chains = _chains(counted, values)
        top = F.struct("parent", *((F.col(v) + F.col(up)).alias(up) for v, up in zip(values, ups, strict=True)))
        tops = chains.groupBy(F.col("bottom").alias("id")).agg(F.max("steps").alias("length"), F.max_by(top, "steps").alias("top"))
        rest = counted.where("kids is null or kids > 1").join(tops, "id", "left")
        moved = [F.when(F.col("length").isNull(), F.col(c)).otherwise(F.col(f"top.{c}")).alias(c) for c in ("parent", *ups)]
        rest = stage(rest.select("id", "kids", "length", *values, *moved), "tree")
        leaves = rest.where("kids is null")
        gifts = leaves.groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(v) + F.col(up)).alias(f"gift_{v}") for v, up in zip(values, ups, strict=True)))
        active = rest.where("kids > 1").join(gifts, "id", "left")
        active = active.select("id", "parent", *((F.col(v) + F.coalesce(f"gift_{v}", F.lit(0))).alias(v) for v in values), *ups)
        phases.append((leaves.select("id", *values), chains, rest.where("length > 0").select(F.col("id").alias("bottom"), "length")))

    totals = counted.select("id", *values)
    for leaves, chains, bottoms in reversed(phases):
        totals = totals.union(leaves)
        # A long chain shares one bottom; its nodes meet it in parts.
        part = F.floor(F.col("steps") / CHAIN_PART)
        parts = bottoms.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("length") / CHAIN_PART))))
        ends = parts.join(totals.select(F.col("id").alias("bottom"), *(F.col(v).alias(f"end_{v}") for v in values)), "bottom")
        within = chains.withColumn("part", part).join(ends, ["bottom", "part"])
        within = within.select("id", *((F.col(v) + F.col(f"end_{v}")).alias(v) for v in values))
        totals = stage(totals.union(within), "totals")
    return totals
