"""Benchmark decontamination with a suffix automaton of the test items.

All items are normalised to words (A-Z lower-cased; digits, letters and every non-ASCII character
form words) and enter one generalised suffix automaton.  A document's words are then streamed
through it once.  The automaton's state and the length of the longest match ending at each word
tell which windows of ``window`` consecutive item words end there, and in which items they occur.
An item of fewer words counts when it occurs as a whole.

The automaton is broadcast in blocks of at most ``BLOCK_BYTES`` of item text: a larger benchmark
takes more passes over the documents instead of more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.words import map_rows
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

WINDOW = 13
#: A document is contaminated when at least this percentage of its words lies in test windows.
COVERAGE_PERCENT = 5
BLOCK_BYTES = 2_000_000
# Items are cut into overlapping pieces of this many words, so that one item never outgrows a block.
PIECE_WORDS = 20_000

_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def item_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over the word sequences of test items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._own(items)

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state``'s longest string plus ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.steps[state][word])
        return new

    def _own(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """Note at each state the items that hold its strings, and the whole short items it ends."""
        self.owners: list[set] = [set() for _ in self.link]
        self.whole: list[list[tuple[int, str | None]]] = [[] for _ in self.link]
        for name, words in items:
            state = 0
            for word in words:
                state = at = self.steps[state][word]
                while at > 0 and self.length[at] >= self.window and name not in self.owners[at]:
                    self.owners[at].add(name)
                    at = self.link[at]
            if len(words) < self.window:
                self.whole[state].append((len(words), name))
        #: The least match length at which a state ends a window or a short item.
        self.least = [1 << 60] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = [n for n, _ in self.whole[state]] + [self.window] * (self.length[state] >= self.window)
            self.least[state] = min([self.least[self.link[state]], *own])

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Ranges of words in test windows, the items that these come from, and the longest match."""
        steps, link, length, least = self.steps, self.link, self.length, self.least
        hits: list[tuple[int, int]] = []
        items: set = set()
        state = size = longest = 0
        for at, word in enumerate(words):
            step = steps[state].get(word)
            while step is None and state:
                state = link[state]
                size = length[state]
                step = steps[state].get(word)
            if step is None:
                continue
            state, size = step, size + 1
            if size >= least[state]:
                longest = max(longest, size)
                start = at + 1 - self._found(state, size, items)
                while hits and hits[-1][1] >= start:
                    start = min(start, hits.pop()[0])
                hits.append((start, at + 1))
        return hits, items, longest

    def _found(self, state: int, size: int, items: set) -> int:
        """Add the items with a window or a whole that ends here; return the longest such run."""
        run = 0
        while state > 0:
            for n, name in self.whole[state]:
                if n <= size:
                    items.add(name)
                    run = max(run, n)
            if size >= self.window and self.length[self.link[state]] < self.window <= self.length[state]:
                items |= self.owners[state]
                run = self.window
            state = self.link[state]
        return run


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """Items as ``(item, size, words)``, the words joined by spaces, long items in pieces."""

    def cut(item: str | None, text: bytes | None) -> tuple:
        words = item_words(text)
        starts = range(0, max(1, len(words) - window + 1), PIECE_WORDS)
        return item, [b" ".join(words[at : at + PIECE_WORDS + window - 1]) for at in starts if words]

    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    cut_items = map_rows(items, cut, "item string, words array<binary>")
    return cut_items.select("item", F.explode("words").alias("words"))


def find_test_words(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to ``docs(doc_id, text)`` what its words share with ``items(item_id, text)``.

    Returns one row per document row: ``doc_id``, ``text``, ``n_words``, ``hits`` (ranges of word
    positions inside test windows, ``end`` exclusive), ``items`` (ids, sorted as strings) and
    ``longest`` (words in the longest match that holds a window).  A null text has no words.  Repeated
    items count once; an item without an id marks words but is not listed.  Without items nothing is hit.
    """
    spark = docs.sparkSession
    pieces = stage(_pieces(items, window), "test-items")
    blocks = 1 + (pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // BLOCK_BYTES
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"), F.lit(0).alias("longest"),
    )
    schema = found.schema.simpleString()[len("struct<") : -1]
    for block in range(blocks):
        own = pieces.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        automaton = spark.sparkContext.broadcast(ItemAutomaton([(r.item, bytes(r.words).split()) for r in own], window))

        def scan(doc_id, text, n_words, hits, names, longest, automaton=automaton):
            words = item_words(text and text.encode())
            new, items, size = automaton.value.scan(words)
            merged: list[tuple[int, int]] = []
            for start, end in sorted([*((h["start"], h["end"]) for h in hits), *new]):
                if merged and start <= merged[-1][1]:
                    start, end = merged[-1][0], max(end, merged.pop()[1])
                merged.append((start, end))
            ranges = [{"start": start, "end": end} for start, end in merged]
            return doc_id, text, len(words), ranges, sorted({*names, *items} - {None}), max(longest, size)

        found = map_rows(found if not block else stage(found, "test-words"), scan, schema)
    return found


def contaminated(n_hit, n_words):
    """Whether the words in test windows reach the coverage limit."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * COVERAGE_PERCENT)


def _hit_words():
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in test windows, the items they come from and the verdict."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = find_test_words(docs, items).withColumn("n_hit", _hit_words())
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "longest",
    )


def cut_words(text: str | None, hits: list) -> str | None:
    """The text without the given ranges of words and what stands between these words."""
    if not hits:
        return text
    raw = text.encode()
    at = [m.span() for m in _WORD.finditer(raw.translate(_NORMAL))]
    kept, start = [], 0
    for h in hits:
        kept.append(raw[start : at[h["start"]][0]])
        start = at[h["end"] - 1][1]
    return b"".join([*kept, raw[start:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents ``(doc_id, text)`` without test material.

    Contaminated documents go; from the others the test windows are cut.  Texts without test words,
    null ones included, stay as they are.
    """
    found = find_test_words(docs, items, window)
    kept = found.where(~contaminated(_hit_words(), F.col("n_words"))).select("doc_id", "text", "hits")
    return map_rows(kept, lambda doc_id, text, hits: (doc_id, cut_words(text, hits)), "doc_id long, text string")
