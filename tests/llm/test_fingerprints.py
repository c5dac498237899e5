import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricegrid.llm import fingerprints
from pricegrid.llm.words import mix, run_hashes


def apart(a, b):
    return (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()


def test_bits_follow_the_votes():
    random.seed(1)
    for size in (1, 2, 3, 40, 3000):
        words = [random.choice("abcdefghij").encode() * random.randrange(1, 9) for _ in range(size)]
        terms = Counter(run_hashes(words, min(2, size)).tolist())
        votes = {t: n.bit_length() for t, n in terms.items()}
        votes[min(votes)] += 1 - sum(votes.values()) % 2
        bits = []
        for i in range(4):
            hashes = {t: int.from_bytes(mix(np.array([(t + i) % 2**64], np.uint64)).tobytes(), "big") for t in votes}
            bits += [2 * sum(v for t, v in votes.items() if hashes[t] >> (63 - b) & 1) > sum(votes.values()) for b in range(64)]
        assert fingerprints.fingerprint(b" ".join(words)) == int("".join(str(int(b)) for b in bits), 2).to_bytes(32, "big")


def test_likeness_falls_with_edits(spark):
    random.seed(2)
    words = [f"w{random.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(words), " ".join(words).upper() + "\n", " ".join(words[:380]), " ".join(words[:200] + words[:200][::-1]), " ".join(reversed(words))]
    docs = spark.createDataFrame([(i, t, texts[0], 1) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, other string, n int")
    found = fingerprints.with_fingerprints(docs, {"text": "own", "other": "first"})
    assert found.columns == ["doc_id", "own", "first", "n"]
    like = [r.like for r in found.select(fingerprints.likeness(F.col("own"), F.col("first")).alias("like")).collect()]
    assert like[0] == like[1] == 1 and like[1] > like[2] > 0.85 > like[3] > 0.6 > like[4] > 0.35 and like[5] == like[6]
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "own"}).count() == 0


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 15])
def test_search_equals_all_pairs(spark, radius):
    random.seed(3)
    centres = [random.getrandbits(256) for _ in range(6)] + [0, 2**256 - 1]
    prints = [sum({1 << random.randrange(256) for _ in range(random.randrange(12))}) ^ random.choice(centres) for _ in range(300)]
    rows = [(p.to_bytes(32, "big"),) for p in prints + prints[:40]] + [(None,)]
    table = spark.createDataFrame(rows, "fingerprint binary")
    queries = table.limit(60)
    found = fingerprints.within_radius(queries, table, radius)
    times = Counter(p for p, in rows if p)
    asked = {bytes(r.fingerprint) for r in queries.collect()}
    want = sorted((q, p, n, apart(q, p)) for q in asked for p, n in times.items() if apart(q, p) <= radius)
    assert len(want) >= 50 and sorted((bytes(r.query), bytes(r.fingerprint), r.n, r.distance) for r in found.collect()) == want


def test_search_sends_no_flipped_blocks_to_every_task(spark, capsys):
    table = spark.createDataFrame([(bytes([i] * 32),) for i in range(50)], "fingerprint binary")
    found = fingerprints.within_radius(table, table)
    assert len(found.collect()) >= 50
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_versions_are_compared(spark):
    rows = [(100, "a b c", "a b c", 101), (101, None, "x", 102), (102, "A b\nc", None, 100), (200, "A b\nc", "a b", 101)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, edited string, next_id long, next string")
    found = {r.doc_id: r for r in fingerprints.compare_versions(docs).collect()}
    assert [found[i].n_near for i in (100, 101, 102, 200)] == [3, None, None, 3]
    assert found[100].near_edited == 1 and found[102].near_next == 1 and found[101].n_chars == 0
    assert found[102].edited_fingerprint == "0" * 64 == found[101].fingerprint
