import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.llm import ngrams
from pricegrid.llm.links import components


def plain_groups(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def plain(rows):
    """Every pair of documents compared."""
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = plain_groups(sets, links)
    return sorted((i, len(sets[i]), group[i]) for i, _ in rows)


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return words


def corpus():
    """A chain of ever more edited copies, a star of copies, and texts that share a passage."""
    random.seed(11)
    fresh = lambda n: [f"w{random.randrange(10**5)}" for _ in range(n)]
    texts, chain, star, passage = [], fresh(120), fresh(150), fresh(40)
    for _ in range(25):
        chain = edited(chain, 2)
        texts.append(chain)
    texts += [edited(star, random.randrange(9)) for _ in range(80)]
    texts += [fresh(20) + passage + fresh(random.randrange(80)) for _ in range(80)]
    texts += [["a"], ["A"], ["b", "c"], [], star, star]
    random.shuffle(texts)
    return [(3 * i + 1, " ".join(t)) for i, t in enumerate(texts)] + [(0, None), (2, " \n")]


def test_groups_equal_all_pairs(spark, tmp_path, monkeypatch):
    rows = corpus()
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as digest", "1 as n").write.parquet(f"{tmp_path}/documents.parquet")
    for part, common in ((4096, 50), (16, 10**9), (30, 3)):
        monkeypatch.setattr(ngrams, "PART", part)
        monkeypatch.setattr(ngrams, "COMMON_DOCUMENTS", common)
        assert sorted(map(tuple, ngrams.near_duplicate_report(spark, str(tmp_path)).collect())) == plain(rows)


def test_real_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert sorted(map(tuple, ngrams.near_duplicates(docs).collect())) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, ngrams.near_duplicates(docs).collect()), key=str) == [(1, 2, 1), (1, 2, 1), (None, 0, None)]
    assert ngrams.near_duplicates(docs.limit(0)).count() == 0


def test_boxes_keep_every_pair():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, (150, ngrams.GROUPS)).astype(np.uint8)
    counts[75:] = counts[:75] + (rng.random((75, ngrams.GROUPS)) < 0.1)
    sizes, groups, sides = counts.sum(1, dtype=int), np.arange(150) // 2, np.full(150, 2)
    want = {(i, j) for i, j in combinations(range(150), 2) if groups[i] != groups[j] and ngrams.linked(int(np.minimum(counts[i], counts[j]).sum()), sizes[i], sizes[j])}
    assert len(want) > 50 and {tuple(sorted(p)) for p in ngrams.near_pairs(sizes, counts, groups, sides)} == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=30))
def test_components(spark, links):
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: g for i, g in plain_groups(range(31), links).items() if any(i in x and x[0] != x[1] for x in links)}
