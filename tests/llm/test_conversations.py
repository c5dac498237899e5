import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.llm import contraction, conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows, ids=()):
    """Every prefix of every conversation listed."""
    convs = {i: [] for i in ids} | {r[0]: [] for r in rows}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def under(p):
        return [p] + [x for c in children[p] for x in under(c)]

    found = []
    for p, own in members.items():
        below = under(p)
        ends = ",".join(map(str, sorted(i for i in own if len(convs[i]) == len(p))))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        up = min(members[p[:-1]]) if p else None
        found.append((min(own), len(p), up, len(own), len(children[p]), sum(not children[x] for x in below), saved, sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def talks(n, longest):
    """Made-up chat turns from few words, so that many conversations begin alike."""
    random.seed(3)
    rows = []
    for i in range(n):
        for turn in range(random.randrange(longest)):
            rows.append((7 * i - 50, turn, random.choice(["user", None]), random.choice(["a b", "a", "", None, "x\ny z"]) if turn < 5 else f"w {i % 9}"))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_tree_equals_listed_prefixes(spark, partitions, monkeypatch):
    monkeypatch.setattr(conversations, "ID_BLOCK", 64)
    monkeypatch.setattr(contraction, "CHAIN_PART", 3)
    rows = talks(120, 12) + [(10**6, t, "user", "more") for t in range(90)]
    ids = [(5,), (10**6,), (-50,), (None,), *((r[0],) for r in rows)]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = conversations.conversation_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ids, "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, {i for i, in ids} - {None})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, None, None, None), (1, 0, "user", "word " * 9), (2, 0, "", ""), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA + ", node string, depth int")
    found = conversations.conversation_tree(turns)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows[:-1])
    assert conversations.conversation_tree(turns.limit(0)).count() == 0


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50), st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=50))
def test_subtree_totals(spark, links):
    # Node i hangs up to ten places before itself; some are roots.
    nodes = [(i, i - back if 0 <= i - back < i else None, a, a * a) for i, (back, _, a) in enumerate(links)]
    sums = {i: [a, b] for i, _, a, b in nodes}
    for i, parent, _, _ in reversed(nodes):
        if parent is not None:
            sums[parent] = [x + y for x, y in zip(sums[parent], sums[i])]
    found = contraction.subtree_totals(spark.createDataFrame(nodes, "id long, parent long, a long, b long"), ["a", "b"])
    assert {r.id: [r.a, r.b] for r in found.collect()} == sums
