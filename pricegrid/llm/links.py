"""Groups of linked rows, and texts of chosen documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricegrid.sources.staging import stage

#: Up to this many ids are broadcast to pick documents (some 50 MB); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: The rows of one group are dealt to up to this many tasks; a mask of 64 bits says to which.
SPREAD = 64


def with_totals(rows: DataFrame, by: list[str], *totals: Column, where: str = "true") -> DataFrame:
    """Every row with ``totals`` over the rows that share its ``by``, if these satisfy ``where``.

    Totals are combined before the shuffle and copied to just the tasks that hold rows of their group, so
    one group may hold any share of all rows.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    groups = rows.groupBy(*by).agg(*totals, F.expr("bit_or(shiftleft(1L, part))").alias("parts")).where(where)
    held = F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda part: F.getbit("parts", part) == 1)
    return rows.join(groups.withColumn("part", F.explode(held)).drop("parts"), [*by, "part"]).drop("part")


def components(links: DataFrame) -> DataFrame:
    """Connected groups of ``links(a, b)``: ``id`` and ``component``, the smallest id of its group.

    Every round points each node's larger neighbours, then its smaller ones, to the smallest id next to
    it.  Groups turn into stars around their smallest id in a few rounds, however large they are.  Links
    are kept as files between rounds.  Ids without links are not listed.
    """

    def towards_least(pairs: DataFrame) -> DataFrame:
        """For each ``(a, b)``, ``b`` and the least of ``a`` and everything that ``a`` is paired with."""
        return with_totals(pairs, ["a"], F.least("a", F.min("b")).alias("least"))

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        """The distinct pairs, staged, and a number that changes when they do."""
        seen = Observation()
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        pairs = stage(pairs.distinct().observe(seen, F.count("*").alias("n"), total.alias("total")), "links")
        return pairs, (seen.get["n"], seen.get["total"])

    least, most = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links, before = written(links.where("a != b").select(most, least))
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = towards_least(large)
        small = near.select("b", "least").union(near.select("a", "least")).toDF("a", "b").where("a != b")
        links, after = written(small)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def chosen_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids(doc_id)``."""
    ids = stage(ids.distinct(), "ids")
    small = ids.count() <= BROADCAST_IDS
    return docs.select("doc_id", "text").join(F.broadcast(ids) if small else ids, "doc_id", "left_semi")
