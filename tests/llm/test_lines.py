import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pricegrid.llm import lines
from pricegrid.llm.words import run_hashes
from pricegrid.session import small_batches
from pricegrid.sources.staging import stage

words = st.lists(st.sampled_from("abc"), max_size=12)


@given(words, words)
def test_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + row[:0] + _next(row, i, x, b)
    assert lines.edit_distance(a, b) == row[-1]


def _next(above, i, x, b):
    done, left = [], i
    for j, y in enumerate(b, 1):
        left = min(above[j] + 1, left + 1, above[j - 1] + (x != y))
        done.append(left)
    return done


def split(*texts):
    return lines.split_lines([t.encode() for t in texts])


def test_sketches_of_similar_lines_are_close():
    random.seed(2)
    words = [f"w{i}x{random.random()}".replace(".", "").translate({48 + d: "abcdefghij"[d] for d in range(10)}) for i in range(70_000)]
    found = split(" ".join(words), " ".join(["x", *words[1:]]), " ".join(words[:9]))
    owners = np.repeat(np.arange(3), found.sizes)
    own, near, short = lines.sketches(found.shapes, owners, 3)
    assert sum(bin(a ^ b).count("1") for a, b in zip(own.tolist(), near.tolist())) <= 4
    assert (lines.sketches(found.shapes[-9:], np.zeros(9, int), 1)[0] == short).all()


@given(st.lists(st.text("aB1 \n.é中", max_size=30), min_size=1, max_size=5), st.integers(1, 40))
def test_lines_are_split_like_words(texts, piece):
    old, lines._PIECE = lines._PIECE, piece
    found = split(*texts)
    lines._PIECE = old
    want = [(i, n, w) for i, t in enumerate(texts) for n, w in enumerate(lines.line_words(t.encode())) if w]
    assert list(zip(found.text.tolist(), found.line.tolist(), found.sizes.tolist())) == [(i, n, len(w)) for i, n, w in want]
    assert (found.words == run_hashes([w for _, _, words in want for w in words], 1)).all()
    if want:
        keys = [k.tobytes() for k in lines.line_keys(found)]
        assert all((a == b) == (x[2] == y[2]) for (a, x), (b, y) in combinations(zip(keys, want), 2))


def own_words(line):
    """Words by a plain reading of the rules: lower case, no punctuation, Chinese and Thai by character."""
    text = "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in line)
    return "".join(f" {c} " if "\u0e00" <= c <= "\u0e7f" or "\u4e00" <= c <= "\u9fff" else c for c in text).split()


def far(a, b):
    """Edit distance, one cell after another."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + row[:0] + _next(row, i, x, b)
    return row[-1]


def plain(rows):
    """All pairs of lines compared, short ones for equality; the first line of each group stays."""
    each = []
    for i, t in rows:
        for n, x in enumerate((t or "").split("\n")):
            words = own_words(x)
            if words:
                long = sum(not (w.isascii() and w.isdigit()) for w in words) >= 5
                each.append((i, n, words if long else [x.strip().lower()]))
    group = list(range(len(each)))
    for a, b in combinations(range(len(each)), 2):
        x, y = each[a][2], each[b][2]
        if group[a] != group[b] and 5 * abs(len(x) - len(y)) <= max(len(x), len(y)) and 5 * far(x, y) <= max(len(x), len(y)):
            old = group[b]
            group = [group[a] if g == old else g for g in group]
    first = {}
    for g, (i, n, _) in zip(group, each, strict=True):
        first[g] = min(first.get(g, (i, n)), (i, n))
    drop = {(i, n) for g, (i, n, _) in zip(group, each, strict=True) if first[g] != (i, n)}
    return {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in drop) for i, t in rows}


def test_rows_of_numbers_and_other_years_stay(spark):
    table = [(i, f"{2000 + i} {i * 37 % 101} {i * i} 15 20 {i % 3}.5") for i in range(20)]
    years = [(50 + i, f"In {2019 + i} the town had {4600 + 30 * i} inhabitants and {28 + i} schools") for i in range(2)]
    rows = table + years + [(99, table[3][1])]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {99: ""}


def test_rows_without_id_or_with_the_same(spark):
    line = "one line of six words here"
    rows = [(None, line), (None, line), (1, f"{line}\nother"), (1, "another text\n" + line), (1, f"{line}\nother"), (2, line)]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = sorted((str(r.doc_id), r.text) for r in found.collect())
    assert left[-2:] == [("None", line)] * 2 and left[-3] == ("2", "") and sum(line in t for i, t in left if i == "1") in (1, 2)


def test_equals_all_pairs(spark):
    random.seed(6)
    fresh = lambda n: [f"word{random.choice('abcdefghijklmnopqrstuvwxyz')}{random.choice('qwertzuiop')}x" for _ in range(n)]
    long, short = fresh(60), fresh(12)
    rows = []
    for i in range(60):
        variant = list(random.choice([long, long, short]))
        for _ in range(random.randrange(4)):
            variant[random.randrange(len(variant))] = random.choice(fresh(1))
        rows.append((i, "\n".join([" ".join(fresh(20)), " ".join(variant) + f", {i}!", f"Page {i % 9}", ""])))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, " ".join(short).upper())]
    docs = spark.createDataFrame([(*r, "kept", "en") for r in rows], "doc_id long, text string, repeats string, lang string")
    found = lines.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == plain(rows)
    assert found.columns == ["doc_id", "text", "lang", "n_lines", "n_removed"]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_every_similar_pair_is_a_candidate():
    random.seed(4)
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    met = 0
    for size in [*range(6, 60)] * 4:
        line = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randrange(1, 9) for _ in range(size)]
        near = list(line)
        while True:
            at, last = random.randrange(len(near)), list(near)
            near[at : at + random.randrange(2)] = random.choice([[], ["new"], ["the"]])
            if len(near) < lines.LEAST_WORDS or not lines.similar(line, near):
                break
        found = split(" ".join(line), " ".join(last))
        hashes, owners = lines.blocks(found, none)
        simhash = len(hashes) - 8
        assert set(hashes[:simhash][owners[:simhash] == 0].tolist()) & set(hashes[:simhash][owners[:simhash] == 1].tolist())
        changed = sum(bin(x ^ y).count("1") for x, y in zip(*lines.parities(found).tolist(), strict=True))
        assert changed <= 2 * int(max(len(line), len(last)) * (1 - lines.SIMILAR) + 1e-9)


def test_lines_with_few_changed_words_are_copies(spark):
    random.seed(8)
    rows = []
    for i in range(200):
        line = [f"word{random.randrange(10**6)}x{random.choice('abcdef')}" for _ in range(20)]
        rows.append((2 * i, " ".join(line)))
        for at in random.sample(range(20), 1 + i % 4):
            line[at] = "changed"
        rows.append((2 * i + 1, " ".join(line)))
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("n_removed = 1").collect()} == set(range(1, 400, 2))


def test_short_lines_and_scripts_without_spaces(spark):
    chinese = "我们今天在北京的公园里看到了很多漂亮的花"
    rows = [
        (1, "All rights reserved.\n\n---\n3.5\nPage 7"), (2, "all rights reserved. \n\n---\n35\nPage 8\n3.5"),
        (3, chinese), (4, chinese.replace("花", "树")), (5, "北京欢迎你"), (6, "南京欢迎你"), (7, "北京欢迎你"),
        (8, "วันนี้เราไปเที่ยวที่สวนสาธารณะ"), (9, "วันนี้เราไปเที่ยวที่สวนสาธารณะ!"),
    ]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(rows) | {2: "\n---\n35\nPage 8", 4: "", 7: "", 9: ""}


def test_further_links_merge_groups(spark):
    groups = spark.createDataFrame([(1, 1), (4, 1), (2, 2), (6, 2), (3, 3), (7, 3)], "key long, component long")
    links = spark.createDataFrame([(6, 4), (9, 8), (1, 4), (9, 7)], "a long, b long")
    merged = lines.merged_groups(groups, links)
    assert sorted(map(tuple, merged.collect())) == [(1, 1), (2, 1), (3, 3), (4, 1), (6, 1), (7, 3), (8, 3), (9, 3)]


def test_repeats_leave_a_long_text_in_one_pass(spark):
    one, other = "one line of six words here", "quite another text with other words"
    rows = [(1, "\n".join([one, "", one, "short", other, one])), (1, None), (2, other), (3, "\n")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text, r.n_lines) for r in found.collect()} == {
        (1, "\n".join([one, "", "short", other]), 6), (1, None, 0), (2, "", 1), (3, "\n", 2)
    }


def test_common_words_are_counted_in_all_texts(spark):
    rows = [(f"everywhere {'often' if i % 2 else 'seldom' * (i % 3)} {'x' * i}",) for i in range(2 * lines.OFTEN)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("cast(text as binary) as text")
    known, levels = lines.common_words(docs)
    assert dict(zip(known.tolist(), levels.tolist())) == dict(zip(run_hashes([b"everywhere", b"often"], 1).tolist(), [2, 1]))


def test_blocks_travel_in_three_bytes():
    found = np.sort(np.random.default_rng(5).integers(0, 1 << 32, 20_000, dtype=np.uint64))
    packed = lines.squeezed(found | np.uint64(7 << 32))
    assert (lines.restored(packed) == found).all() and len(zlib.compress(packed, 1)) < 3.1 * len(found)


def test_refs_travel_in_five_bytes():
    refs = lines.line_refs(lines.line_keys(split("one line of six words here\nanother line of seven words is here")))
    packed = lines.short_refs(refs)
    assert len(packed) == 10 and (lines.long_refs(packed) == refs).all() and len(set(refs.tolist())) == 2


def test_lines_of_a_block_travel_once_to_be_paired(spark):
    form = "named_struct('size', 9, 'odd_0', 0L, 'odd_1', 0L, 'odd_2', 0L, 'odd_3', 0L)"
    rows = stage(spark.range(4).selectExpr("1L as block", "id as ref", "0L as hub", "id div 2 as group", f"{form} as form"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs = lines.pairs_apart(rows)
    found = sorted(map(tuple, pairs.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert found == [(1, 2), (1, 3)]
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_lines_with_a_common_pair_in_different_places_do_not_meet(spark):
    random.seed(3)
    fresh = lambda n: [f"w{random.choice('abcdefghij')}{''.join(random.choices('klmnopqrst', k=9))}" for _ in range(n)]
    near = fresh(20)
    rows = [["rare", "pair", *fresh(28)], [*fresh(28), "rare", "pair"], ["rare", "pair", *fresh(8)], near, [*near[:9], "changed", *near[10:]]]
    docs = spark.createDataFrame([(" ".join(r),) for r in rows for _ in range(2)], "text string").selectExpr("cast(text as binary) as text")
    met = {(r.ref, r.hub) for r in lines.shared_blocks(docs).collect()}
    refs = lines.line_refs(lines.line_keys(split(*(" ".join(r) for r in rows[3:])))).tolist()
    assert met == {(max(refs), min(refs))}


def test_similar_lines_stay_together_whatever_else_is_in_their_block():
    random.seed(5)
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for size in [*range(6, 60)] * 4:
        line = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randrange(1, 9) for _ in range(size)]
        near = list(line)
        while True:
            at, last = random.randrange(len(near)), list(near)
            near[at : at + random.randrange(2)] = random.choice([[], ["new"], ["the"]])
            if len(near) < lines.LEAST_WORDS or not lines.similar(line, near):
                break
        others = [" ".join(random.sample(line, len(line))) for _ in range(5)]
        found = split(" ".join(line), " ".join(last), *others)
        hashes, owners, heads = lines.placed_blocks(found, none)
        pairs = slice(len(hashes) - 4 * len(found.sizes))
        hashes, owners, heads = hashes[pairs], owners[pairs], heads[pairs]
        tails = found.sizes[owners] - heads
        rows, groups = lines.neighbours(hashes, owners, heads, tails)
        one, other, dense = lines.close_pairs(lines._runs(groups), owners[rows], heads[rows], tails[rows])
        met = set(zip(owners[rows[one]].tolist(), owners[rows[other]].tolist()))
        assert line == last or (0, 1) in met


def test_groups_of_many_close_lines_are_not_listed_as_pairs():
    groups, refs, places = np.repeat([0, 1], [40, 3]), np.arange(43), np.full(43, 10)
    one, other, dense = lines.close_pairs(groups, refs, places, places)
    assert sorted(zip(one.tolist(), other.tolist())) == [(40, 41), (40, 42), (41, 42)] and dense.tolist() == [True] * 40 + [False] * 3


def test_documents_stay_in_place_when_lines_are_looked_up(spark):
    rows = [(i, i * 7919 - 50, f"First line {i}\n\nthe third, of {i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text_id long, text string").selectExpr("doc_id", "text_id", "cast(text as binary) as text")
    places = docs.where("doc_id % 10 = 3").selectExpr("doc_id", "text_id", "2 as line")
    found = lines.texts_at(places, docs)
    assert {(i, 7919 * i - 50, 2, f"the third of {i}".encode()) for i in range(3, 50, 10)} <= {(r.doc_id, r.text_id, r.line, bytes(r.words)) for r in found.collect()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_python_workers_get_few_texts_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda batches: (pa.record_batch([pa.array([b.num_rows])], names=["n"]) for b in batches)
    with small_batches(spark, 7):
        assert {r.n for r in spark.range(0, 21, 1, 1).mapInArrow(sizes, "n long").collect()} == {7}
    assert spark.conf.get(name) == before


def test_hubs_stand_where_most_lines_have_their_block():
    groups, refs = np.array([0, 0, 0, 0, 1, 1, 1]), np.array([1, 2, 3, 4, 1, 5, 6])
    places, several = np.array([7, 9, 9, 9, 3, 3, 4]), np.array([1, 1, 1, 1, 1, 1, 9])
    assert lines.central(groups, refs, places, several).tolist() == [2, 2, 2, 2, 6, 6, 6]


def test_lines_cut_short_leave_few_pairs_to_compare(spark):
    random.seed(9)
    fresh = lambda n: ["".join(random.choices("abcdefghij", k=9)) for _ in range(n)]
    form = lambda words: lines.parities(split(" ".join(words))).view(np.int64)[0].tolist()
    whole = fresh(80)
    short = [*fresh(4), *whole[4:66]]
    # Fourteen words are missing and four replaced, two more than allowed.
    assert not lines.similar([w.encode() for w in whole], [w.encode() for w in short])
    rows = [(1, i, 9, i, (len(w), *form(w))) for i, w in enumerate([whole, short, ["new", *whole[1:]]])]
    kinds = "block long, ref long, hub long, group long, form struct<size int, odd_0 long, odd_1 long, odd_2 long, odd_3 long>"
    assert list(map(tuple, lines.pairs_apart(spark.createDataFrame(rows, kinds)).collect())) == [(0, 2)]
