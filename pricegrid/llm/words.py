"""Words of whole UTF-8 texts and fingerprints of word runs.

Texts are handled as bytes: a byte of 0x80 or more always belongs to a non-ASCII character, so
ASCII rules for letters and white space hold byte by byte.  ``bytes.split`` splits at exactly the
six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricegrid.session import ship_package

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Words hashed at once; longer texts are hashed in overlapping pieces of this many.
PIECE_WORDS = 1 << 17
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses, for 2**bits positions."""
    size, inverse = 1 << bits, np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(
        np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)])) for base in (_BASE, inverse)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _runs(words: list[bytes], k: int) -> np.ndarray:
    text = np.frombuffer(b" ".join(words), np.uint8)
    power, inverse = _powers(max(14, len(text).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[text] * power[: len(text)], dtype=np.uint64)])
    gaps = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(text)]])
    starts, ends = starts[: len(starts) - k + 1], ends[k - 1 :]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word of a text given as bytes, of which ``gaps`` marks those between words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gaps, [True]])))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(14, len(text).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[text] * power[: len(text)], dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(words: list[bytes], k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` consecutive words, in order; empty with fewer words.

    Equal runs have equal hashes wherever they stand.
    """
    count = len(words) - k + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    return np.concatenate([_runs(words[at : at + PIECE_WORDS + k - 1], k) for at in range(0, count, PIECE_WORDS)])


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted hashes of the distinct ``k``-word shingles of a text, A-Z lower-cased.

    A text of fewer words has one shingle, its whole word sequence; without words the set is empty.
    """
    words = (text or b"").translate(LOWER).split()
    return np.unique(run_hashes(words, min(k, len(words)))) if words else np.zeros(0, np.uint64)


def map_rows(df: DataFrame, row: Callable[..., tuple], schema: str, rows: int = 256) -> DataFrame:
    """Apply ``row`` to every row's values and return its tuples as a table of ``schema``.

    Values pass through Arrow; results are sent back every ``rows`` rows, so memory holds few texts.
    """
    kind = to_arrow_schema(StructType.fromDDL(schema))
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = [c.to_pylist() for c in batch.slice(at, rows).columns]
                done = list(zip(*map(row, *columns), strict=True))
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(done, kind, strict=True)], schema=kind)

    return df.mapInArrow(run, schema)

