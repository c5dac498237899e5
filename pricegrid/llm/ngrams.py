"""Join of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Shingles are hashed into ``GROUPS`` groups; how many fall into each makes a document a point.  The sum
of the smaller coordinates of two points is never below the number of shingles they share, so most
pairs are refused without looking at their texts.  Bounding boxes over neighbouring points refuse many
pairs at once, as in an R-tree.  What is left is compared shingle by shingle.

A single tree over all points would not scale: in so many dimensions the boxes of unrelated texts
overlap.  Points are therefore first dealt into small trees.  Linked documents share a shingle
among the first quarter of either's shingles, in any order that is the same for all documents.
Documents that meet so join the tree of the most typical one of them, the hub.

1. Documents with equal sets are one class, represented by the smallest id.
2. Every document is compared with the hubs of its trees.  This joins most large groups of copies.
3. In each tree, the pairs that are not yet in one group are compared too.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.llm.links import chosen_texts, components
from pricegrid.llm.words import map_rows, shingle_set
from pricegrid.session import ship_package
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

SHINGLE, GROUPS = 5, 1024
#: Shingles common in many documents come last in the order, since they tell little.  At most this many are listed.
COMMON = 500_000
COMMON_DOCUMENTS = 50
# Points in a box, and in a part of a tree that one task compares with another part.
BOX, PART = 32, 4096


def linked(shared, size_a, size_b):
    """Whether sets with ``shared`` common members reach a Jaccard similarity of 0.75."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of shingles found in many documents, counted over all of them.

    Tasks report shingles that repeat among the documents they see together; the order only needs to be
    the same for all documents, so a frequent shingle that is missed costs time but no links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            values, times = np.unique(np.concatenate(sets), return_counts=True)
            return pa.record_batch([pa.array(values[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["shingle", "n"])

        sets, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(shingle_set(text.as_py(), SHINGLE))
                size += len(sets[-1])
                if size > 4_000_000:
                    yield flush()
                    sets, size = sets[:1], 0
        yield flush()

    ship_package(docs.sparkSession)
    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_DOCUMENTS)
    rows = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def points(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``digest`` of the set, its ``first`` shingles and group ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def row(doc_id, text):
        own = shingle_set(text, SHINGLE)
        n, known = len(own), shared.value
        late = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else np.zeros(n, bool)
        first = np.concatenate([own[~late], own[late]])[: n - (3 * n + 3) // 4 + 1]
        counts = np.bincount(own.astype(np.int64) & (GROUPS - 1), minlength=GROUPS)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return doc_id, n, blake2b(own.tobytes(), digest_size=16).digest(), first.view(np.int64).tolist(), counts.tobytes()

    return map_rows(
        docs.select("doc_id", F.col("text").cast("binary")), row,
        "doc_id long, n long, digest binary, first array<long>, counts binary",
    )


def trees(classes: DataFrame) -> DataFrame:
    """``(hub, doc_id)``: for each first shingle that documents share, these with the most typical one.

    The most typical document has the fewest first shingles of its own.
    """
    rows = classes.select("doc_id", F.size("first").alias("size"), F.explode("first").alias("shingle"))
    by_shingle, by_doc = Window.partitionBy("shingle"), Window.partitionBy("doc_id")
    rows = rows.withColumn("n", F.count("*").over(by_shingle)).where("n > 1").drop("n")
    rows = rows.withColumn("own", F.col("size") - F.count("*").over(by_doc))
    hub = F.min(F.struct("own", "doc_id")).over(by_shingle)["doc_id"]
    return rows.select(hub.alias("hub"), "doc_id").distinct()


def _counts(column: pa.Array) -> np.ndarray:
    """Group counts, one row per point; each is stored in the smallest whole numbers that hold it."""
    return np.stack([np.frombuffer(counts, f"u{len(counts) // GROUPS}") for counts in column.to_pylist()])


def near_hubs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a hub and a member of its tree that may be linked."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                b = batch.slice(at, 1000)
                least = np.minimum(_counts(b["counts"]), _counts(b["hub_counts"])).sum(1, dtype=np.int64)
                keep = linked(least, b["n"].to_numpy(), b["hub_n"].to_numpy())
                yield b.select(["a", "b"]).filter(pa.array(keep))

    hubs = classes.select(F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"), F.col("counts").alias("hub_counts"))
    pairs = members.where("hub != doc_id").join(hubs, "hub").where("4 * least(n, hub_n) >= 3 * greatest(n, hub_n)")
    return pairs.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), "n", "counts", "hub_n", "hub_counts").mapInArrow(
        bound, "a long, b long"
    )


def near_pairs(sizes: np.ndarray, counts: np.ndarray, groups: np.ndarray, sides: np.ndarray) -> Iterator[tuple[int, int]]:
    """Positions of points that may be linked, lie in different groups and not both on one side of two.

    Side 0 is compared with side 1; points of side 2 are compared with each other.
    """
    order = np.lexsort((counts[:, 0], sizes))
    boxes = [order[at : at + BOX] for at in range(0, len(order), BOX)]
    most = np.array([counts[box].max(0) for box in boxes])
    low, high = (np.array([f(sizes[box]) for box in boxes]) for f in (np.min, np.max))
    for i, box in enumerate(boxes):
        shared = np.minimum(most[i], most[i:]).sum(1, dtype=np.int64)
        may = (7 * shared >= 3 * (low[i] + low[i:])) & (4 * high[i] >= 3 * low[i:])
        for j in np.flatnonzero(may) + i:
            other = boxes[j]
            least = np.minimum(counts[box][:, None], counts[other][None]).sum(2, dtype=np.int64)
            hit = linked(least, sizes[box][:, None], sizes[other][None]) & (groups[box][:, None] != groups[other][None])
            hit &= (sides[box][:, None] != sides[other][None]) | (sides[box] == 2)[:, None]
            for x, y in np.argwhere(np.triu(hit, 1) if i == j else hit):
                yield box[x], other[y]


def open_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each tree of ``members(hub, doc_id, n, counts, component)`` not yet in one group.

    A large tree is cut into parts, and each two parts are compared in a task of their own.
    """
    trees = members.groupBy("hub").agg(F.count("*").alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
    trees = trees.where("x != y and size > 2").select("hub", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    rows = members.join(trees, "hub").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
    rows = rows.select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), side.alias("side"), "doc_id", "n", "component", "counts")
    keys = ["hub", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(t: pa.Table) -> pa.RecordBatch:
            ids = t["doc_id"].to_numpy()
            found = np.array(list(near_pairs(t["n"].to_numpy(), _counts(t["counts"]), t["component"].to_numpy(), t["side"].to_numpy())), int).reshape(-1, 2)
            return pa.record_batch([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.stack([batch[k].to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if held and any(held[0][k][0] != batch[k][start] for k in keys):
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are linked, compared on whole texts."""
    pairs = stage(pairs.distinct(), "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    texts = stage(chosen_texts(docs, ids), "texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(a, b, text_a, text_b):
        x, y = shingle_set(text_a, SHINGLE), shingle_set(text_b, SHINGLE)
        return a, b, bool(linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))

    both = both.select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary"))
    return map_rows(both, compare, "a long, b long, linked boolean").where("linked").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document itself included.  Texts without words, null ones
    included, are linked with nothing.  Rows that share an id count as one document.
    """
    all_points = stage(points(docs, common_shingles(docs)), "points")
    full = all_points.where("n > 0")
    best = F.min_by(F.struct("n", "first", "counts"), "doc_id")
    classes = stage(full.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), best.alias("p")).select("doc_id", "digest", "p.*"), "classes")
    members = stage(trees(classes).join(classes.select("doc_id", "n", "counts"), "doc_id"), "trees")
    links = stage(confirmed(near_hubs(members, classes), docs), "links")
    groups = components(links).withColumnRenamed("id", "doc_id")
    grouped = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    more = stage(confirmed(open_pairs(grouped), docs), "links")
    if more.count():
        groups = components(links.union(more)).withColumnRenamed("id", "doc_id")
    of_class = classes.join(groups, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    return all_points.select("doc_id", "n", "digest").join(of_class, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its shingle set and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
