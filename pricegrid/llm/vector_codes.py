"""Vectors compressed to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assignment and averaging over all vectors, in whole numbers, so the result
does not depend on how rows are dealt to tasks.  Entries are searched through a small geometric tree (GNAT):
split points know the range of their distances to every other subtree's entries, and a query that is too near or too
far leaves a subtree out as a whole.  Roots are rounded so that only entries that are strictly farther are left out;
what remains is compared by whole squared distances, and of equal ones the lower number wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.links import with_totals
from pricegrid.session import ship_package
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

#: Components become whole numbers of this fraction.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Larger components are taken for damage; below, squared distances fit 64 bits.
LARGEST = 2.0**15
_SPLITS, _LEAF = 4, 3
# Relative error allowed for roots of 64-bit whole numbers.
_SLACK = 1e-12


@dataclass
class Gnat:
    """A tree over some rows of ``points``: split points, their subtrees, and distances from each split to each subtree."""

    points: np.ndarray
    splits: np.ndarray
    children: list[Gnat | None]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, rows: np.ndarray) -> Gnat | None:
        if not len(rows):
            return None
        if len(rows) <= _LEAF:
            return cls(points, rows, [], np.zeros((0, 0)), np.zeros((0, 0)))
        away = squares(points[rows], points[rows])
        chosen = [0]
        while len(chosen) < _SPLITS:
            chosen.append(int(np.where(np.isin(range(len(rows)), chosen), -1, away[chosen].min(0)).argmax()))
        rest = np.setdiff1d(np.arange(len(rows)), chosen)
        near = away[np.ix_(chosen, rest)].argmin(0)
        members = [rest[near == i] for i in range(_SPLITS)]
        reach = lambda f: np.array([[f(away[s, m]) if len(m) else 0 for m in members] for s in chosen]) ** 0.5
        return cls(points, rows[chosen], [cls.over(points, rows[m]) for m in members], reach(np.min) * (1 - _SLACK), reach(np.max) * (1 + _SLACK))

    def search(self, queries: np.ndarray, rows: np.ndarray, entry: np.ndarray, best: np.ndarray) -> None:
        """Improve ``entry`` and squared distance ``best`` of the queries at ``rows``."""
        away = squares(queries[rows], self.points[self.splits])
        for i, split in enumerate(self.splits):
            better = (away[:, i] < best[rows]) | ((away[:, i] == best[rows]) & (split < entry[rows]))
            entry[rows[better]], best[rows[better]] = split, away[better, i]
        away = away**0.5
        for i, child in enumerate(self.children):
            if child is not None:
                radius = best[rows] ** 0.5 * (1 + _SLACK)
                near = away * (1 - _SLACK) - radius[:, None] <= self.high[:, i]
                far = away * (1 + _SLACK) + radius[:, None] >= self.low[:, i]
                child.search(queries, rows[(near & far).all(1)], entry, best)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


def nearest(codebook: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each query and its squared distance; the lower number of equally near ones."""
    entry, best = np.full(len(queries), len(codebook)), np.full(len(queries), np.iinfo(np.int64).max)
    Gnat.over(codebook, np.arange(len(codebook))).search(queries, np.arange(len(queries)), entry, best)
    return entry, best


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """``table`` with ``vector`` as packed whole numbers, its length a multiple of ``PARTS``, without unusable rows."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    table = table.where(F.col(vector).isNotNull() & usable & (F.size(vector) > 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(vector)
            lists = batch.column(at)
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int32)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            packed = [np.pad(v, (0, -len(v) % PARTS)).tobytes() for v in np.split(values, ends[:-1])] if len(ends) else []
            yield pa.record_batch([pa.array(packed, pa.binary()) if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)

    kinds = ", ".join(f"`{n}` {'binary' if n == vector else t}" for n, t in table.dtypes)
    return table.mapInArrow(pack, kinds)


def _assigned(books: np.ndarray, packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors' parts, with the nearest entry and squared distance of each."""
    parts = np.frombuffer(b"".join(packed.to_pylist()), np.int32).astype(np.int64).reshape(-1, *books.shape[::2])
    entries, errors = zip(*(nearest(book, parts[:, i]) for i, book in enumerate(books)), strict=True)
    return parts, np.stack(entries, 1), np.stack(errors, 1)


def fit_codebooks(vectors: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books[part, entry]`` after rounds of assigning all vectors and averaging each entry's, rounded down.

    Tasks add up their vectors first, so a round moves one row per task, part, entry and position.
    """
    n_parts, n_entries, width = books.shape

    def sums_of(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
            for batch in batches:
                if batch.num_rows:
                    parts, entries, _ = _assigned(books, batch.column(0))
                    for i in range(n_parts):
                        np.add.at(sums, entries[:, i] + i * n_entries, parts[:, i])
                        counts += np.bincount(entries[:, i] + i * n_entries, minlength=len(counts))
            used = np.flatnonzero(counts)
            cells = (used[:, None] * width + np.arange(width)).ravel()
            yield pa.record_batch([pa.array(cells), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], names=["cell", "total", "n"])

        return run

    for _ in range(rounds):
        cells = vectors.select("vector").mapInArrow(sums_of(books), "cell long, total long, n long")
        books = books.copy()
        sums = cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"), F.sum("n").alias("n"))
        for cell, total, n in sums.collect():
            books.flat[cell] = int(total) // n
    return books


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors: ``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Left out are null and empty vectors, those with null or non-finite components or ones of ``LARGEST`` or more, and
    those of another length than most.  A length that the parts do not divide is filled up with zeros.  Codebooks start from the vectors of
    the smallest keys.  ``code`` has two hexadecimal digits per part.  ``error`` is the squared distance to what the code stands
    for, ``label_error`` its sum over the rows of the same label, null counting as one.
    """
    ship_package(table.sparkSession)
    named = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.coalesce(F.concat(F.lit("="), F.col(label).cast("string")), F.lit("")).alias("label"))
    vectors = stage(whole_vectors(named, "vector"), "vectors")
    size = F.octet_length("vector").alias("size")
    common = vectors.groupBy(size).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(size == (common["size"] if common else 0))
    first = [np.frombuffer(r.vector, np.int32).reshape(PARTS, -1) for r in vectors.orderBy("key", "vector").limit(entries).collect()]
    books = np.stack(first, 1).astype(np.int64) if first else np.zeros((PARTS, 0, 0), np.int64)
    if first:
        books = fit_codebooks(vectors, books, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, found, errors = _assigned(books, batch["vector"])
                codes = [row.tobytes().hex() for row in found.astype(np.uint8)]
                yield pa.record_batch([batch["key"], batch["label"], pa.array(codes), pa.array(errors.sum(1))], names=["key", "label", "code", "error"])

    kind = dict(named.dtypes)["key"]
    coded = stage(vectors.mapInArrow(encode, f"key {kind}, label string, code string, error long"), "codes")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_totals(coded, ["label"], F.sum("error").alias("label_error")).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress(read_table(spark, data_dir, "embeddings"))
