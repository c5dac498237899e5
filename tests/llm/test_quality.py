import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.llm import quality as q


def plain(text):
    """The base signals by their definitions, character by character."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("a b é# \n   \x1c".split(" ") + ["\n"]), max_size=30))
def test_repeated_words(parts):
    text = " ".join(parts)
    assert q._repeated_words(text.encode().split()) == plain(text)[4]


def test_cutoff_keeps_its_guarantee():
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[:50], good[90], bad[80:] = 40, 3, 10
    cutoff = q.choose_cutoff(good, bad, 0.05)
    assert 50 <= cutoff <= 80 and q.tail(int(good[cutoff:].sum()), int(good.sum()), q.FALSE_REJECTS) <= 0.05
    assert q.choose_cutoff(good // 40, bad, 0.05) == 101  # too few labels for any guarantee


def test_judging_small_tables(spark):
    random.seed(4)
    clean = lambda: " ".join(random.choice("abcdefgh") + str(random.randrange(10**6)) for _ in range(30))
    rows = [(i, "en", clean() if i % 4 else clean().replace(" ", " ### ")) for i in range(2400)]
    odd = [(9001, None, None), (9002, "en", ""), (9003, "xx", "one two\n" * 50), (9004, "en", "É" * 9 + " b" * 12), (9004, "en", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string").withColumn("kept", docs_text())
    labels = [(i, int(i % 4 > 0), 0) for i in range(2400) if i % 2 == 0 or i % 3 == 0] + [(9001, None, None), (8, 0, None)]
    judged = q.judge(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    texts = sorted((i, plain(t)) for i, _, t in rows + odd)
    assert sorted((r.doc_id, tuple(r[2:7])) for r in judged) == texts
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged if r.doc_id < 2400)
    assert not any(r.kept for r in judged if r.doc_id in (9001, 9002, 9003))


def docs_text():
    from pyspark.sql import functions as F

    return F.lit("a column whose name clashes")


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "en", "a b c d e f g h i j k")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.kept for r in q.judge(docs, labels).collect()] == [True]
    assert q.judge(docs.limit(0), labels).count() == 0
