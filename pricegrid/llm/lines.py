"""Fuzzy line deduplication: of lines that are nearly the same, one occurrence stays.

Lines are normalised: A-Z lower-cased, ASCII punctuation dropped; in scripts without spaces every character is
a word.  Lines with fewer than five words besides numbers (headings, list marks, rows of a table) say too little to be
compared; of these only exact copies go.  Other lines are copies of each other if the edit similarity of their words is
``SIMILAR`` or more.  Of each connected group the first occurrence by document and line is kept.

Candidates are lines that share a block:

- the four 32-bit blocks of a SimHash over the line's rarer words, with all numbers alike;
- its rarest word pairs.  An edit changes at most two pairs of neighbouring words, so similar lines have most pairs in
  common, and in any order that is the same for all lines they share one among the first two fifths of either's.  No
  similar pair is missed.

Most blocks belong to one line only, or to lines that have a word pair in common by chance.  They are found out by a compact exchange
before any row is made of them: where the numbers of words before and after the pair differ by more than the edits allowed, lines are not
similar by way of this pair.  Lengths and the parity of word counts then refuse most candidates without looking at their texts.

In a block shared by many lines that may all be similar, all are first compared with one of them, and then only those that are not yet
in one group with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.links import components, with_totals
from pricegrid.llm.words import LOWER, map_rows, mix, word_hashes
from pricegrid.session import ship_package, small_batches
from pricegrid.sources.staging import free_exchanges, stage
from pricegrid.sources.tables import read_table

#: Lines with fewer words, not counting numbers, are only compared for equality.
LEAST_WORDS = 5
#: So many characters of a script without spaces say as much as a word.
WORD_CHARACTERS = 3
SIMILAR = 0.8
#: Columns with the parities of a line's words.
PARITIES = ("odd_0", "odd_1", "odd_2", "odd_3")
#: Words that occur so often in the corpus are common; at most so many are listed, which only orders word pairs by how rare they are.
OFTEN, COMMON = 100, 200_000
#: Blocks are exchanged in so many parts per million documents, at least ``LEAST_PARTS``.
PARTS_PER_MILLION, LEAST_PARTS = 1024, 16
#: Texts and packed blocks handed to a Python worker at once.
BATCH_ROWS = 512
#: Lines that meet in a block are listed as pairs, if these are no more than so many for each line and the lines no more than
#: ``SEARCHED``.  Otherwise all are first compared with one of them.
PAIRED, SEARCHED = 8, 4096
#: Bits that mark the lines whose texts are wanted, 8 MB in all.
MARKS = 1 << 26
# Spreads the lines of a text over these bits.
_STEP = 0x9E3779B1
# Bytes of text worked on at once, and counts and blocks collected before they are sent.
_PIECE, _SENT, _PACKED = 1 << 18, 1 << 19, 1 << 18
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 or c == 10 else 32 for c in range(256))
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters in UTF-8.
_UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbf].|\xe1(?:[\x80\x81\x9e\x9f].|\x82[\x80-\x9f])|\xe3[\x81-\xbf].|[\xe4-\xe9]..|\xf0[\xa0-\xb3]..", re.DOTALL
)
# Bytes of texts that have no characters from U+0800 on, which need no closer look.
_EUROPEAN = bytes(range(0xE0))
_GAP = re.compile(rb"[ \n]")
# Spreads the bits of a byte over the eight one-byte counters of a 64-bit number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
_SUMMED = 255


class Lines(NamedTuple):
    """The lines with words of some texts: where each stands, and its words one after another."""

    text: np.ndarray
    line: np.ndarray
    sizes: np.ndarray
    long: np.ndarray
    #: Hashes of the words, and the same with all numbers alike.
    words: np.ndarray
    shapes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def normalised(text: bytes | None) -> bytes:
    text = text or b""
    return (_UNSPACED.sub(rb" \g<0> ", text) if text.translate(None, _EUROPEAN) else text).translate(_NORMAL)


def line_words(text: bytes | None) -> list[list[bytes]]:
    return [line.split() for line in normalised(text).split(b"\n")]


def split_lines(texts: list[bytes | None]) -> Lines:
    """All lines with words of the texts, in order."""
    plain = [normalised(t) for t in texts]
    first_lines = np.cumsum([0, *(t.count(b"\n") + 1 for t in plain)])
    whole, at, line, parts = b"\n".join(plain) + b"\n", 0, 0, []
    while at < len(whole):
        # Cut after a word, wherever the piece would end within one.
        end = _GAP.search(whole, min(at + _PIECE, len(whole) - 1)).end()
        piece = np.frombuffer(whole, np.uint8, end - at, at)
        starts, ends, hashes = word_hashes(piece, (piece == 32) | (piece == 10))
        breaks = np.cumsum(piece == 10)
        digits = np.concatenate([[0], np.cumsum((piece >= 48) & (piece <= 57))])
        number = digits[ends] - digits[starts] == ends - starts
        character = (piece[starts] >= 0xE0) & (ends - starts <= 4)
        worth = np.where(number, 0, np.where(character, 1, WORD_CHARACTERS))
        parts.append((line + breaks[starts], hashes, np.where(number, (ends - starts).astype(np.uint64), hashes), worth))
        at, line = end, line + int(breaks[-1])
    of, words, shapes, worth = (np.concatenate(p) for p in zip(*parts, strict=True))
    cuts = np.flatnonzero(np.diff(of, prepend=-1))
    lines = of[cuts]
    text = np.searchsorted(first_lines, lines, "right") - 1
    worth = np.add.reduceat(worth, cuts) if len(cuts) else cuts
    return Lines(text, lines - first_lines[text], np.diff(cuts, append=len(of)), worth >= LEAST_WORDS * WORD_CHARACTERS, words, shapes)


def line_keys(lines: Lines) -> np.ndarray:
    """128 bits for each line, equal for lines of the same words."""
    place = np.arange(len(lines.words)) - np.repeat(lines.starts, lines.sizes)
    weight = mix(place.astype(np.uint64)) | np.uint64(1)
    return np.stack([np.add.reduceat(mix(lines.words + np.uint64(i)) * weight, lines.starts) for i in (1, 2)], axis=1)


def parities(lines: Lines) -> np.ndarray:
    """256 bits for each line, in four columns, that tell which words stand there an odd number of times."""
    bit, column = np.uint64(1) << (lines.words & np.uint64(63)), lines.words >> np.uint64(6) & np.uint64(3)
    return np.stack([np.bitwise_xor.reduceat(np.where(column == i, bit, np.uint64(0)), lines.starts) for i in range(4)], axis=1)


def sketches(shapes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """128-bit SimHash of the words of each of ``n`` lines, as four blocks; ``owners`` has the line of each word, ascending."""
    octets = np.stack([shapes, mix(shapes + np.uint64(1))], axis=1).view(np.uint8)
    counts, votes = np.zeros((n, 128), np.int64), np.bincount(owners, minlength=n)
    # A line's votes are summed in parts that the counters can hold, then these.
    place = np.arange(len(owners)) - np.repeat(np.cumsum(votes) - votes, votes)
    parts = np.flatnonzero(place % _SUMMED == 0)
    if len(parts):
        sums = np.add.reduceat(_SPREAD[octets], parts, axis=0).view(np.uint8)
        lines = np.flatnonzero(place[parts] == 0)
        counts[owners[parts[lines]]] = sums if len(lines) == len(parts) else np.add.reduceat(sums, lines, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > votes[:, None], axis=1).view(np.uint32)


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words of all texts, and how common each is on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total():
            words, n = map(np.concatenate, zip(*held, strict=True))
            words, of = np.unique(words, return_inverse=True)
            return words, np.bincount(of, n, len(words)).astype(np.int64)

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                held.append(np.unique(split_lines(batch["text"].slice(at, 64).to_pylist()).shapes, return_counts=True))
                size += len(held[-1][0])
                if size > _SENT:
                    held = [total()]
                    size = len(held[0][0])
                    if size > _SENT // 2:
                        yield listed(*held.pop())
                        size = 0
        if held:
            yield listed(*total())

    def listed(words, n):
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= OFTEN).orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words, n = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(words)
    # Two of these levels are added up in six bits.
    return words[order], np.minimum(np.log2(n[order] / OFTEN).astype(np.uint64) + np.uint64(1), np.uint64(31))


def blocks(lines: Lines, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Block hashes of the long lines and, for each, the position of its line."""
    return placed_blocks(lines, common)[:2]


def placed_blocks(lines: Lines, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block hashes of the long lines and, for each, the position of its line and how many words stand before the pair.

    Blocks of a SimHash have no place in the line; all its words count as standing before them.
    """
    known, weights = common
    owners = np.repeat(np.arange(len(lines.sizes)), lines.sizes)
    inside = lines.long[owners]
    owners, shapes = owners[inside], lines.shapes[inside]
    weight = np.zeros(len(shapes), np.uint64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shapes), len(known) - 1)
        weight = np.where(known[at] == shapes, weights[at], weight)
    rare = weight == 0
    bits = sketches(shapes[rare], owners[rare], len(lines.sizes))
    voted = np.unique(owners[rare])
    simhash = [mix(bits[voted, i] + np.uint64(i + 1 << 32)) for i in range(4)]
    # True words, since lines are compared by them.
    words = lines.words[inside]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    together = owners[:-1] == owners[1:]
    before = (np.arange(len(lines.words)) - np.repeat(lines.starts, lines.sizes))[inside][:-1][together]
    pairs, owned, common_to = pairs[together], owners[:-1][together], (weight[:-1] + weight[1:])[together]
    found, of, heads = [], [], []
    for at in range(0, len(lines.sizes), 1 << 12):
        # One sort by line, commonness and hash; the last bits tell the pair's position.
        start, end = np.searchsorted(owned, (at, at + (1 << 12)))
        place = np.arange(end - start)
        bits = np.uint64(int(end - start).bit_length())
        order = (owned[start:end] - at).astype(np.uint64) << np.uint64(52) | common_to[start:end] << np.uint64(46) | pairs[start:end] >> np.uint64(18) >> bits << bits
        order = (np.sort(order | place.astype(np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) + start
        first = (2 * (1 - SIMILAR) * lines.sizes + 1e-9).astype(np.int64)
        own = owned[start:end]
        chosen = order[place - np.searchsorted(own, own) <= first[own]]
        found.append(pairs[chosen])
        of.append(owned[chosen])
        heads.append(before[chosen])
    return np.concatenate([*found, *simhash]), np.concatenate([*of, *([voted] * 4)]), np.concatenate([*heads, *([lines.sizes[voted]] * 4)])


def line_refs(keys: np.ndarray) -> np.ndarray:
    """The 40 bits of each line's key that travel with its blocks.  Where different lines share them, more pairs are compared."""
    return (keys[:, 0] & np.uint64((1 << 40) - 1)).view(np.int64)


def keyed_lines(docs: DataFrame) -> DataFrame:
    """Every line with words: ``doc_id``, ``text_id``, ``line``, ``key`` (equal for copies) and the form of long lines.

    ``ref`` is a part of the key.  Short lines have size 0; their key keeps punctuation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = part["text"].to_pylist()
                lines = split_lines(texts)
                if not len(lines.sizes):
                    continue
                keys = line_keys(lines)
                for i in np.unique(lines.text[~lines.long]):
                    raw = texts[i].translate(LOWER).split(b"\n")
                    for k in np.flatnonzero(~lines.long & (lines.text == i)):
                        keys[k] = np.frombuffer(blake2b(raw[lines.line[k]].strip(), digest_size=16).digest(), np.uint64)
                odd = parities(lines).view(np.int64)
                columns = [
                    part["doc_id"].take(pa.array(lines.text)), part["text_id"].take(pa.array(lines.text)), pa.array(lines.line, pa.int32()),
                    pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(line_refs(keys)),
                    pa.array(np.where(lines.long, lines.sizes, 0), pa.int32()), *map(pa.array, odd.T.copy()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "text_id", "line", "key", "ref", "size", *PARITIES])

    return docs.mapInArrow(run, "doc_id long, text_id long, line int, key binary, ref long, size int, " + ", ".join(f"{c} long" for c in PARITIES))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """The number of the run that each row belongs to; a run ends where any of the columns changes."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _met(blocks: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """The order of the rows by block and, where several rows share one, by the other columns."""
    order = np.argsort(blocks)
    same = np.diff(blocks[order]) == 0
    again = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
    rows = order[again]
    order[again] = rows[np.lexsort([*(c[rows] for c in reversed(columns)), blocks[rows]])]
    return order


def merged(blocks: np.ndarray, refs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in order, with the first line that has a block in the same place, and how many have it there."""
    order = _met(blocks, places, refs)
    blocks, refs, places = blocks[order], refs[order], places[order]
    new = np.flatnonzero(np.diff(_runs(blocks, places, refs), prepend=-1))
    blocks, refs, places = blocks[new], refs[new], places[new]
    firsts = np.flatnonzero(np.diff(_runs(blocks, places), prepend=-1))
    sizes = np.diff(firsts, append=len(blocks))
    return blocks, refs, places, np.repeat(refs[firsts], sizes), np.repeat(sizes, sizes)


def neighbours(blocks: np.ndarray, refs: np.ndarray, heads: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may have a similar line in their block, and the number of the group that each is in.

    If two lines are similar, one of the word pairs by which they meet has no edit, and there are at least as many edits as the numbers
    of words before it and after it differ.  Rows of a block between which these numbers leave a gap are in different groups.
    """
    order = np.argsort(blocks)
    same = np.diff(blocks[order]) == 0
    rows = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    groups = blocks[rows]
    for measure in (heads + tails, heads, tails, heads - tails) * 2:
        order = np.lexsort((measure[rows], groups))
        rows, groups = rows[order], groups[order]
        firsts = np.flatnonzero(np.diff(_runs(groups), prepend=-1))
        longest = np.maximum.reduceat((heads + tails)[rows], firsts) if len(rows) else firsts
        most = np.repeat((longest * (1 - SIMILAR) + 1e-9).astype(np.int64), np.diff(firsts, append=len(rows)))
        new = np.diff(measure[rows], prepend=0) > most
        new[firsts] = True
        groups = np.cumsum(new)
        # A group needs two different lines.
        firsts = np.flatnonzero(new)
        ends = (np.minimum.reduceat(refs[rows], firsts), np.maximum.reduceat(refs[rows], firsts)) if len(rows) else (firsts, firsts)
        kept = np.repeat(ends[0] != ends[1], np.diff(firsts, append=len(rows)))
        rows, groups = rows[kept], groups[kept]
    return rows, groups


def close_pairs(groups: np.ndarray, refs: np.ndarray, heads: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of each two rows of a group that may be similar, the smaller ref first, and which rows are in groups with too many such pairs.

    ``groups`` counts them from 0, in order.  Those with more than ``PAIRED`` pairs for each row, or very many rows, have none listed.
    """
    sizes, firsts = heads + tails, np.flatnonzero(np.diff(groups, prepend=-1))
    members = np.diff(firsts, append=len(groups))
    dense, met = members > SEARCHED, np.zeros(len(members), np.int64)
    rows, found, step = np.arange(len(groups)), [np.zeros((2, 0), np.int64)], 0
    while len(rows):
        # From time to time, groups that are done leave.
        if step & (step - 1) == 0:
            rows = rows[(members > step)[groups[rows]] & ~dense[groups[rows]]]
        step += 1
        one, other = rows[:-step], rows[step:]
        together = groups[one] == groups[other]
        one, other = one[together], other[together]
        if not len(one):
            break
        most = (np.maximum(sizes[one], sizes[other]) * (1 - SIMILAR) + 1e-9).astype(np.int64)
        near = (refs[one] != refs[other]) & (np.abs(heads[one] - heads[other]) + np.abs(tails[one] - tails[other]) <= most)
        found.append(np.stack([one[near], other[near]]))
        met += np.bincount(groups[one[near]], minlength=len(met))
        full = (met > PAIRED * members) & ~dense
        if full.any():
            dense |= full
            rows = rows[~dense[groups[rows]]]
    one, other = np.concatenate(found, axis=1)
    listed = ~dense[groups[one]]
    one, other = one[listed], other[listed]
    swap = refs[one] > refs[other]
    return np.where(swap, other, one), np.where(swap, one, other), dense[groups]


def central(groups: np.ndarray, refs: np.ndarray, places: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """For each row the hub of its group: the smallest ref in the place where the most ``lines`` of the group have their block.

    Lines cut short or much edited have it elsewhere.  They are similar to few others, and with one of them as hub nearly all pairs would be left to compare.
    ``groups`` counts from 0, in order.
    """
    if not len(groups):
        return refs
    order = np.lexsort((refs, places, groups))
    spots = np.flatnonzero(np.diff(_runs(groups[order], places[order]), prepend=-1))
    held, of = np.add.reduceat(lines[order], spots), groups[order[spots]]
    fullest = np.lexsort((-held, of))
    return refs[order[spots[fullest[np.flatnonzero(np.diff(of, prepend=-1))]]]][groups]


def squeezed(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as the steps between them, all first bytes before all second ones, which compresses well."""
    return by_bytes(np.diff(ascending.astype(np.uint32), prepend=np.uint32(0)))


def restored(packed: bytes) -> np.ndarray:
    return np.cumsum(from_bytes(packed), dtype=np.uint64)


def by_bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]


def short_refs(refs: np.ndarray) -> bytes:
    """The five bytes of each ref that are in use."""
    return refs.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def long_refs(packed: bytes) -> np.ndarray:
    octets = np.zeros((len(packed) // 5, 8), np.uint8)
    octets[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return octets.view(np.int64)[:, 0]


def shared_blocks(docs: DataFrame) -> DataFrame:
    """Lines that may be similar, as pairs ``ref`` and ``hub``, with the ``block`` in which they meet.

    Where many lines meet in a block, each has one row there with the same ``hub``, one of them, and ``more`` is true: any two may be similar.

    Tasks send the blocks packed, one row per task and range of blocks.  Lines that have a block in the same place within a task are
    listed there if they are many, and only one of them is sent, so a block may belong to any number of lines.  Of a block's hash the range and 32 more
    bits count; where these agree by chance, lines are compared in vain.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs))
    bits = max(LEAST_PARTS, docs.count() * PARTS_PER_MILLION // 10**6).bit_length()
    names = ["part", "blocks", "refs", "hubs", "heads", "tails"]
    kinds = [pa.int64(), *[pa.binary()] * 5]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed():
            found, refs, places, hubs, sizes = merged(*map(np.concatenate, zip(*held, strict=True)))
            met = sizes > PAIRED
            rows = [(int(found[met][0] >> np.uint64(32)), found[met].tobytes(), short_refs(refs[met]), short_refs(hubs[met]), None, None)] if met.any() else []
            sent = ~met | (refs == hubs)
            found, refs, places, met = found[sent], refs[sent], places[sent], met[sent]
            # The last bit tells whether the line stands for others.
            heads, tails = (places >> 32) << 1 | met, places & 0xFFFFFFFF
            parts = found >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(parts, prepend=parts[:1] + np.uint64(1)))
            for a, b in zip(cuts, [*cuts[1:], len(found)], strict=True):
                rows.append((int(parts[a]), squeezed(found[a:b]), short_refs(refs[a:b]), None, by_bytes(heads[a:b]), by_bytes(tails[a:b])))
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                lines = split_lines(batch["text"].slice(at, 64).to_pylist())
                if lines.long.any():
                    found, owners, heads = placed_blocks(lines, common.value)
                    held.append((found >> np.uint64(32 - bits), line_refs(line_keys(lines))[owners], heads << 32 | lines.sizes[owners] - heads))
                    size += len(found)
                if size > _PACKED:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(found, refs, hubs, more):
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(refs), pa.array(hubs), pa.array(more)], names=["block", "ref", "hub", "more"])

        def met():
            found, refs, heads, tails = map(np.concatenate, zip(*held, strict=True))
            several, heads = heads & 1 > 0, heads >> 1
            rows, groups = neighbours(found, refs, heads, tails)
            # Lines that stand for others meet all lines of their group by way of a hub.
            crowd = np.zeros(len(found) + 1, bool)
            crowd[groups[several[rows]]] = True
            large = crowd[groups]
            few = np.flatnonzero(~large)
            small = rows[few]
            one, other, dense = close_pairs(_runs(groups[few]), refs[small], heads[small], tails[small])
            large[few[dense]] = True
            yield listed(found[small[one]], refs[small[other]], refs[small[one]], np.zeros(len(one), bool))
            rows, groups = rows[large], groups[large]
            order = np.lexsort((refs[rows], groups))
            rows, groups = rows[order], groups[order]
            hubs = central(_runs(groups), refs[rows], heads[rows] << 32 | tails[rows], np.where(several[rows], PAIRED + 1, 1))
            new = np.diff(_runs(groups, refs[rows]), prepend=-1) > 0
            yield listed(found[rows[new]], refs[rows[new]], hubs[new], np.ones(new.sum(), bool))

        part, held = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                own, found, refs, hubs, *places = (c[at].as_py() for c in batch.columns)
                refs = long_refs(refs)
                if hubs is not None:
                    yield listed(np.frombuffer(found, np.uint64), refs, long_refs(hubs), np.ones(len(refs), bool))
                    continue
                if own != part and held:
                    yield from met()
                    held = []
                part = own
                held.append((restored(found) | np.uint64(own << 32), refs, *(from_bytes(p).astype(np.int64) for p in places)))
        if held:
            yield from met()

    sent = docs.select("text").mapInArrow(send, "part long, blocks binary, refs binary, hubs binary, heads binary, tails binary")
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(meet, "block long, ref long, hub long, more boolean")


def edit_distance(a: list, b: list) -> int:
    """Insertions, deletions and replacements between two sequences, one bit of an integer per element of ``a``."""
    full, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    up, down, distance = full, 0, len(a)
    for x in b:
        same = places.get(x, 0)
        flat = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(flat | up)), up & flat
        distance += bool(more & last) - bool(less & last) if a else 1
        more, less = (more << 1 | 1) & full, less << 1 & full
        up, down = less | (full & ~((same | down) | more)), more & (same | down)
    return distance


def similar(a: list, b: list) -> bool:
    size = max(len(a), len(b))
    most = int(size * (1 - SIMILAR) + 1e-9)
    # Every word that the other line lacks takes an edit.
    own, other = set(a), set(b)
    return abs(len(a) - len(b)) <= most and len(own - other) <= most and len(other - own) <= most and edit_distance(a, b) <= most


def may_be_similar(a: Column, b: Column) -> Column:
    """Whether the ``form`` of two lines allows them to be similar.

    A replaced word changes the parity of two words at most, an added or missing one that of one; the sizes tell how many of these there are at least.
    """
    most = F.floor(F.greatest(a["size"], b["size"]) * (1 - SIMILAR) + 1e-9)
    changed = sum((F.bit_count(a[c].bitwiseXOR(b[c])) for c in PARITIES), F.lit(0))
    apart = F.abs(a["size"] - b["size"])
    return (apart <= most) & (changed + apart <= 2 * most)


def texts_at(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, ``line`` and ``words`` of the lines at ``places``, and of some others.

    Documents stay where they are.  Every task gets ``MARKS`` bits that tell which lines may be wanted; where many are, more others come along.
    """
    bit = F.col("text_id").bitwiseXOR(F.col("line").cast("long") * _STEP).bitwiseAND(MARKS - 1).alias("bit")
    found = places.select(bit).groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    marks = np.zeros(MARKS >> 6, np.int64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    marks = docs.sparkSession.sparkContext.broadcast(marks)
    names = ["doc_id", "text_id", "line", "words"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, words = [], [], []
            for i, (text_id, text) in enumerate(zip(batch["text_id"].to_pylist(), batch["text"], strict=True)):
                text = text.as_py()
                bits = (np.arange(text.count(b"\n") + 1) * _STEP ^ text_id) & (MARKS - 1)
                wanted = np.flatnonzero(marks.value[bits >> 6] >> (bits & 63) & 1)
                if len(wanted):
                    lines = text.split(b"\n")
                    rows += [i] * len(wanted)
                    at += wanted.tolist()
                    words += [b" ".join(line_words(lines[k])[0]) for k in wanted]
            ids = (batch[c].take(pa.array(rows, pa.int64())) for c in names[:2])
            yield pa.record_batch([*ids, pa.array(at, pa.int32()), pa.array(words, pa.binary())], names=names)

    return docs.mapInArrow(pick, "doc_id long, text_id long, line int, words binary")


def confirmed(pairs: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of line keys whose lines are similar, compared word by word."""
    pairs = stage(pairs.distinct(), "line-pairs")
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    places = stage(distinct.join(keys, "key").select("key", "first.*"), "places")
    texts = texts_at(places, docs).join(places, ["doc_id", "text_id", "line"]).select("key", "words")
    texts = stage(texts.dropDuplicates(["key"]), "line-texts")
    both = pairs.join(texts.toDF("a", "words_a"), "a").join(texts.toDF("b", "words_b"), "b").select("a", "b", "words_a", "words_b")
    compared = map_rows(both, lambda a, b, x, y: (a, b, similar(x.split(), y.split())), "a binary, b binary, similar boolean")
    return compared.where("similar").select("a", "b")


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(key, component)`` after further ``links(a, b)`` between keys, listed there or not.

    Each group takes part as one node, so only what the links join is grouped again.
    """
    known = groups.union(links.select("a", "a")).union(links.select("b", "b")).groupBy("key").agg(F.min("component").alias("component"))
    ends = links.join(known.toDF("a", "component_a"), "a").join(known.toDF("b", "component_b"), "b")
    joined = components(ends.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).toDF("component", "least")
    return known.join(joined, "component", "left").select("key", F.coalesce("least", "component").alias("component"))


def pairs_apart(rows: DataFrame) -> DataFrame:
    """Pairs ``(x, y)`` of lines of one block in different groups that may be similar, other than those with the block's hub."""
    # Both sides are renamed alike, so that Spark sends the rows once for both.
    one, other = (rows.select(*(F.col(c).alias(f"{side}_{c}") for c in rows.columns)) for side in ("one", "other"))
    apart = (F.col("one_group") < F.col("other_group")) & (F.col("one_ref") != F.col("other_hub")) & (F.col("one_hub") != F.col("other_ref"))
    pairs = one.join(other, (F.col("one_block") == F.col("other_block")) & apart & may_be_similar(F.col("one_form"), F.col("other_form")))
    return pairs.select(F.col("one_ref").alias("x"), F.col("other_ref").alias("y"))


def line_groups(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """``(key, component)`` of the long lines in ``distinct`` that are similar to another one."""
    shared = stage(shared_blocks(docs), "blocks")
    free_exchanges(docs.sparkSession)
    forms = distinct.where("size > 0").select("ref", "key", F.struct("size", *PARITIES).alias("form"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``(x, y)`` of lines that are similar, as keys ``(a, b)``."""
        both = pairs.distinct().join(forms.toDF("x", "a", "form_a"), "x").join(forms.toDF("y", "b", "form_b"), "y")
        near = both.where(may_be_similar(F.col("form_a"), F.col("form_b")) & (F.col("a") != F.col("b")))
        links = stage(confirmed(near.select("a", "b"), distinct, docs), "line-links")
        free_exchanges(docs.sparkSession)
        return links

    groups = stage(components(linked(shared.where("ref != hub").select(F.col("hub").alias("x"), F.col("ref").alias("y")))).toDF("key", "component"), "line-groups")
    # Where all lines of a block are in one group by now, or there are only two, nothing is left to compare.
    group = forms.join(groups, "key", "left").select("ref", F.xxhash64(F.coalesce("component", "key")).alias("group"))
    totals = [F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("lines")]
    rows = with_totals(shared.where("more").drop("more").join(group, "ref"), ["block"], *totals, where="lines > 2 and least != most")
    rows = stage(rows.select("block", "ref", "hub", "group").join(forms.drop("key"), "ref"), "open-blocks")
    free_exchanges(docs.sparkSession)
    more = linked(pairs_apart(rows))
    return groups if more.isEmpty() else stage(merged_groups(groups, more), "line-groups")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text) and ``repeats``, the positions of the lines that copy an earlier one.

    Documents without such lines are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    lines = stage(keyed_lines(docs), "lines")
    first = F.min(F.struct("doc_id", "text_id", "line")).alias("first")
    same = [F.max(c).alias(c) for c in ("ref", "size", *PARITIES)]
    distinct = stage(lines.groupBy("key").agg(F.count("*").alias("n"), first, *same), "distinct-lines")
    groups = line_groups(distinct, docs)
    kept = distinct.select("key", "n", "first").join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
    kept = with_totals(kept.select("key", "n", "first", "group"), ["group"], F.min("first").alias("kept"), F.sum("n").alias("all"), where="all > 1")
    repeats = lines.select("doc_id", "text_id", "line", "key").join(kept.select("key", "kept"), "key")
    repeats = repeats.where(~F.struct("doc_id", "text_id", "line").eqNullSafe(F.col("kept")))
    repeats = stage(repeats.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("line")).alias("repeats")), "repeats")
    free_exchanges(docs.sparkSession)
    return repeats


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed`` added.

    Null and empty texts and rows without ``doc_id`` stay as they are.  Equal rows count as one document.
    """
    names = [c for c in docs.columns if c not in ("repeats", "n_lines", "n_removed", "text_id")]
    with small_batches(docs.sparkSession, BATCH_ROWS):
        repeats = repeated_lines(docs)
    joined = docs.select(*names, F.xxhash64("text").alias("text_id")).join(repeats, ["doc_id", "text_id"], "left").withColumn("n_lines", F.split("text", "\n", -1))
    # The lines between one repeat and the next, so that long texts take one pass.
    starts = F.concat(F.array(F.lit(0)), F.transform("repeats", lambda at: at + 1))
    ends = F.concat("repeats", F.array(F.size("n_lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("n_lines", start + 1, end - start)))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return joined.select(
        *(text if c == "text" else F.col(c) for c in names),
        F.coalesce(F.size("n_lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"),
    )


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))
