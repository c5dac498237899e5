"""Document fingerprints (SimHash) and a search for all fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each votes on every bit with its hash, with more
weight the more often it occurs; the majority gives the bit.  Two fingerprints agree in a share of bits that falls with
the angle between the texts' term weights: all bits for equal texts, about half for unrelated ones.

The search cuts fingerprints into blocks and keeps a table by each block.  Of two fingerprints that
differ in up to ``RADIUS`` bits, some block differs in one bit at most, so a query looks up each of its
blocks as it is and with every single bit flipped.  No fingerprint within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.words import LOWER, mix, run_hashes
from pricegrid.session import ship_package
from pricegrid.sources.staging import stage

BLOCKS, BLOCK_BITS = 8, 32
RADIUS = 2 * BLOCKS - 1
#: Documents whose id this divides are looked up among all fingerprints.
ASKED = 100
# Spreads the bits of a byte over the eight one-byte counters of a 64-bit number; these overflow after 255 votes.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
_VOTES = 255


def fingerprint(text: bytes | None) -> bytes:
    """256 bits; texts with the same words, A-Z in either case, have the same ones, and texts without words zeros."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return bytes(BLOCKS * BLOCK_BITS // 8)
    terms, times = np.unique(run_hashes(words, min(2, len(words))), return_counts=True)
    weights = np.frexp(times)[1]
    # An odd number of votes leaves no bit undecided.
    weights[0] += 1 - weights.sum() % 2
    octets = np.stack([mix(terms + np.uint64(i)) for i in range(4)], axis=1).view(np.uint8)
    votes = _SPREAD[octets]
    votes = votes if weights.max() == 1 else np.repeat(votes, weights, axis=0)
    counts = np.add.reduceat(votes, np.arange(0, len(votes), _VOTES), axis=0).view(np.uint8).sum(0, dtype=np.int64)
    return np.packbits(2 * counts > len(votes)).tobytes()


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with text columns replaced by fingerprints; ``texts`` maps each text column to the fingerprint's name."""
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.col(c).cast("binary").alias(texts[c]) if c in texts else F.col(c) for c in docs.columns))
    names = set(texts.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([fingerprint(t.as_py()) for t in c], pa.binary()) if n in names else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.record_batch(made, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def _bits(own: Column, other: Column) -> Column:
    return F.bit_count(own.bitwiseXOR(other))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    differing = sum((_bits(x, y) for x, y in zip(blocks(a), blocks(b), strict=True)), F.lit(0))
    return 1 - differing / (BLOCKS * BLOCK_BITS)


def blocks(fingerprint: Column) -> list[Column]:
    """A fingerprint's blocks as whole numbers."""
    size = BLOCK_BITS // 4
    return [F.conv(F.substring(F.hex(fingerprint), 1 + size * i, size), 16, 10).cast("long") for i in range(BLOCKS)]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query``, ``fingerprint``, ``n`` and ``distance`` of all fingerprints at most ``radius`` bits from a query.

    ``queries`` and ``prints`` have a column ``fingerprint``; each is reduced to its distinct values, and ``n`` counts the rows of
    ``prints`` that had one.  Null is in no pair.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be between 0 and {RADIUS}")
    most = radius // BLOCKS
    flips = [0] + [1 << i for i in range(BLOCK_BITS)] * most

    def table(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.posexplode(F.array(*blocks(F.col("fingerprint")))).alias("at", "bits"))

    asked = table(queries.select("fingerprint").where("fingerprint is not null").distinct()).withColumnRenamed("fingerprint", "query")
    asked = asked.select("query", "at", F.explode(F.array(*(F.col("bits").bitwiseXOR(F.lit(flip)) for flip in flips))).alias("bits"))
    known = table(prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("n")))
    apart = [_bits(a, b) for a, b in zip(blocks(F.col("query")), blocks(F.col("fingerprint")), strict=True)]
    # A pair may meet at several blocks; the first one counts.
    first = reduce(lambda later, i: F.when(apart[i] <= most, i).otherwise(later), reversed(range(BLOCKS)), F.lit(BLOCKS))
    # The flipped blocks are many times larger than the queries whose size the planner knows, so they must not be broadcast.
    pairs = asked.join(known.hint("merge"), ["at", "bits"]).where(F.col("at") == first).withColumn("distance", sum(apart, F.lit(0)).cast("int"))
    return pairs.where(F.col("distance") <= radius).select("query", "fingerprint", "n", "distance")


def compare_versions(docs: DataFrame) -> DataFrame:
    """How alike the fingerprints of each document, its edited text and the next document are, from
    ``docs(doc_id, text, edited, next_id)``.

    Null texts count as empty.  ``n_near`` is the number of documents within the search radius, the document itself
    included, where ``ASKED`` divides the id, else null.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited")]
    docs = docs.select("doc_id", "next_id", F.char_length(texts[0]).cast("long").alias("n_chars"), F.sha2(texts[1], 256).alias("edited_sha256"), *texts)
    prints = stage(with_fingerprints(docs, {"text": "fingerprint", "edited": "edited_fingerprint"}), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    asked = prints.where(F.col("doc_id") % ASKED == 0)
    near = within_radius(asked, prints).groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near"))
    near = asked.select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", "n_near")
    own = F.col("fingerprint")
    return prints.join(following, "next_id").join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex(own)).alias("fingerprint"), F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"), "n_near",
    )
