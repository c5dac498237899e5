import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricegrid.llm import vector_codes

near = st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=40)


@given(near, near)
def test_tree_finds_the_nearest_entry(book, queries):
    entry, best = vector_codes.nearest(np.array(book), np.array(queries))
    for q, e, b in zip(queries, entry, best, strict=True):
        assert (b, e) == min(((q[0] - x) ** 2 + (q[1] - y) ** 2, i) for i, (x, y) in enumerate(book))


def test_tree_leaves_subtrees_out(monkeypatch):
    rng = np.random.default_rng(5)
    book = (rng.integers(0, 5, (256, 1)) * 10**6 + rng.integers(0, 1000, (256, 4))).astype(np.int64)
    compared, plain = [], vector_codes.squares
    monkeypatch.setattr(vector_codes, "squares", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    tree = vector_codes.Gnat.over(book, np.arange(256))
    compared.clear()
    entry, best = np.full(256, 256), np.full(256, 1 << 62)
    tree.search(book, np.arange(256), entry, best)
    assert (entry == np.arange(256)).all() and not best.any()
    assert sum(compared) < 256 * 256 / 2


def plain(rows):
    """The same rounds with Python's whole numbers, every entry compared."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], l) for i, v, l in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    parts = [[v[p * width : (p + 1) * width] for p in range(8)] for _, v, _ in kept]
    books = [[row[p] for row in parts[:16]] for p in range(8)]
    choose = lambda p, q: min((sum((a - b) ** 2 for a, b in zip(q, e)), i) for i, e in enumerate(books[p]))
    for _ in range(6):
        groups = defaultdict(list)
        for row in parts:
            for p, q in enumerate(row):
                groups[p, choose(p, q)[1]].append(q)
        for (p, i), members in groups.items():
            books[p][i] = [sum(c) // len(members) for c in zip(*members)]
    found = [[choose(p, q) for p, q in enumerate(row)] for row in parts]
    errors, by_label = [sum(d for d, _ in f) for f in found], defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for _, e in f), error, by_label[l], digest) for (i, _, l), f, error in zip(kept, found, errors)]


def test_codes_equal_plain_rounds(spark):
    random.seed(4)
    centres = [[random.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i, [c + random.gauss(0, 0.1) for c in random.choice(centres)], random.choice([None, 0, 1, 7])) for i in range(300)]
    rows += [(i, rows[3][1], 2) for i in range(300, 340)]
    rows += [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [float("nan")] * 16, 1), (903, [float("-inf")] * 16, None), (904, [], 1)]
    random.shuffle(rows)
    table = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    assert sorted(map(tuple, vector_codes.compress(table).collect())) == plain(rows)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(4, [0.5] * 8, None), (2, [0.25] * 8, 3), (4, [0.5] * 8, None), (9, [1.0] * 9, 3)], "vec_id long, embedding array<float>, label int")
    found = vector_codes.compress(table)
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found.collect()) == [(2, "00" * 8, 0, 0)] + [(4, "01" * 8, 0, 0)] * 2
    assert vector_codes.compress(table.limit(0)).count() == 0


def test_real_vectors(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_codes.vector_code_report(spark, f"{data_root}/sf0.001").collect())) == plain(rows)
