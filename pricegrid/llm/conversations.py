"""A prefix tree over conversations: how many begin alike, and what sharing their beginnings would save.

Each distinct sequence of first turns is a node.  Turns are reduced to a hash and a word count, sorted
by conversation and turn over all tasks, and hashed onwards from turn to turn, so a node's id stands for
the whole prefix.  The hash of a prefix is a polynomial modulo a prime of 127 bits: where a
conversation goes on in the next task, what came before is added afterwards, so a conversation may be
of any length.  Totals of subtrees come from tree contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.contraction import subtree_totals
from pricegrid.llm.links import with_totals
from pricegrid.llm.words import map_rows
from pricegrid.sources.staging import stage

PRIME = (1 << 127) - 1
_BASE = 0x5DEECE66D2B7E151628AED2A6ABF7158 % PRIME
ROOT = bytes(16)
#: Conversations of so many consecutive ids are listed together.
ID_BLOCK = 4096
_PREFIXES = "conv_id long, part int, depth long, node binary, parent binary, words long"


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``digest`` of role and text, and ``words`` of the text."""

    def row(conv_id, turn, role, text):
        role, text = role or b"", text or b""
        return conv_id, turn, blake2b(len(role).to_bytes(8, "big") + role + text, digest_size=15).digest(), len(text.split())

    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("binary"), F.col("text").cast("binary"))
    return map_rows(turns, row, "conv_id long, turn long, digest binary, words long")


def _scanned(turns: DataFrame) -> DataFrame:
    """Prefixes as far as each task sees them, and one row without a parent where a conversation ends there."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows):
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in _PREFIXES.split(", ")])

        part, conv, depth, node, power = TaskContext.get().partitionId(), None, 0, 0, 1
        for batch in batches:
            rows = []
            for conv_id, digest, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "words")), strict=True):
                if conv_id != conv:
                    if conv is not None:
                        rows.append((conv, part, depth, node.to_bytes(16, "big"), None, None))
                    conv, depth, node, power = conv_id, 0, 0, 1
                parent, node = node, (node + int.from_bytes(digest, "big") * power) % PRIME
                depth, power = depth + 1, power * _BASE % PRIME
                rows.append((conv, part, depth, node.to_bytes(16, "big"), parent.to_bytes(16, "big"), words))
            yield table(rows)
        if conv is not None:
            yield table([(conv, part, depth, node.to_bytes(16, "big"), None, None)])

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    return stage(turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, _PREFIXES), "prefixes")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and length of prefix: ``conv_id``, ``depth``, ``node``, ``parent`` and ``words`` of the last turn.

    Each conversation has one more row, with null ``parent`` and ``words``, that repeats its whole sequence.
    """
    rows = _scanned(stage(turn_hashes(turns), "turns"))
    # At most two conversations of each task go on in another one.
    ends = rows.where("parent is null").groupBy("conv_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("part", "depth", "node"))).alias("parts"))
    before, last = {}, {}
    for conv_id, _, parts in ends.where("n > 1").toLocalIterator():
        depth = node = 0
        for part in parts:
            before[conv_id, part.part] = depth, node
            node = (node + int.from_bytes(part.node, "big") * pow(_BASE, depth, PRIME)) % PRIME
            depth += part.depth
        last[conv_id] = parts[-1].part
    if not before:
        return rows.drop("part")

    def moved(conv_id, part, depth, node, parent, words):
        start, sum_before = before[conv_id, part]
        power = pow(_BASE, start, PRIME)
        joined = lambda x: None if x is None else ((sum_before + int.from_bytes(x, "big") * power) % PRIME).to_bytes(16, "big")
        real = parent is not None or last[conv_id] == part
        return conv_id if real else None, part, start + depth, joined(node), joined(parent), words

    cut = F.col("conv_id").isin(list(last))
    return rows.where(~cut).union(map_rows(rows.where(cut), moved, _PREFIXES).where("conv_id is not null")).drop("part")


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of its conversations' ids in numeric order, joined by commas.

    Ids are joined in blocks first, so that a node with very many of them makes few rows for the one task that hashes them.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, sha256()
                state.update(ids.encode())
            yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digests, "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``, the empty one included.

    Turns are ordered by ``turn``, null first; turns of one number keep an order of their own.  Null roles and texts are
    empty; rows without ``conv_id`` are left out.  ``conversations(conv_id)`` lists all ids if some have no turns.

    Returns ``conv_id`` (the smallest id that begins so), ``depth`` (its number of turns), ``parent_conv_id``, ``n_convs``
    that begin so, ``n_children``, ``n_leaves`` below it or 1, ``saved_tokens`` (words not repeated if shared turns
    were kept once in this subtree) and ``ends_sha256`` over the ids of the conversations that end here.
    """
    rows = prefixes(turns)
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    whole = rows.where("parent is null").select("conv_id", "node")
    ids = stage(ids.join(whole, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "conversations")
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    steps = rows.where("parent is not null").select(starts.columns).union(starts)
    n = F.count("*").alias("n_convs")
    nodes = steps.groupBy("node", "depth", "parent", "words").agg(F.min("conv_id").alias("conv_id"), n)
    nodes = stage(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")
    # A parent may have any number of children: they learn its conversation spread over many tasks.
    family = nodes.select("node", F.col("parent").alias("of"), F.lit(None).cast("long").alias("up")).union(nodes.select(F.lit(None), "node", "conv_id"))
    children = with_totals(family, ["of"], F.max("up").alias("parent_conv_id"), F.count("node").alias("n_children"))
    parents = children.where("up is null").select("node", "parent_conv_id")
    counts = children.where("up is not null").select(F.col("of").alias("node"), "n_children")
    related = stage(counts.join(parents, "node", "left"), "related")
    full = nodes.join(related, "node")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf")
    totals = subtree_totals(full.select(F.col("node").alias("id"), "parent", leaf, "saved"), ["leaf", "saved"]).toDF("node", "n_leaves", "saved_tokens")
    none = F.lit(sha256().hexdigest())
    return full.join(totals, "node").join(id_digests(ids), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
