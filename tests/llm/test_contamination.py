import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items, window):
    """Every window looked up at every position."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                found.add(name)
                hit.update(range(i, i + size))
    return len(words), len(hit), sorted(found)


texts = st.lists(st.sampled_from("a b c É".split()), max_size=25).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(texts, st.lists(texts, max_size=5), st.integers(2, 5))
def test_automaton_finds_every_window(text, items, window):
    named = [(str(i), t) for i, t in enumerate(items)]
    automaton = c.ItemAutomaton([(n, c.item_words(t.encode())) for n, t in named], window)
    hits, found, _ = automaton.scan(c.item_words(text.encode()))
    assert (len(c.item_words(text.encode())), sum(b - a for a, b in hits), sorted(found)) == plain(text, named, window)


LONG = " ".join(f"w{i}" for i in range(40))
ITEMS = [(1, LONG), (1, LONG), (2, "Short item, HERE"), (3, None), (4, ""), (10, LONG[:60])]
DOCS = [
    (1, f"start {LONG.upper()} end"), (2, None), (3, ""), (4, "a short ITEM here. " + "filler " * 100),
    (5, "nothing at all"), (6, "x " * 300 + "; ".join(LONG.split()[:13])), (6, "nothing at all"),
]


def tables(spark, tmp_path, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as items", "1 as hits").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_report_equals_plain_search_in_any_number_of_blocks(spark, tmp_path, monkeypatch):
    folder = tables(spark, tmp_path, DOCS, ITEMS)
    for block in (10**6, 200):
        monkeypatch.setattr(c, "BLOCK_BYTES", block)
        got = sorted(tuple(r)[:6] for r in c.contamination_report(spark, folder).collect())
        want = []
        for doc_id, text in DOCS:
            n, hit, found = plain(text, [(str(i), t) for i, t in ITEMS], 13)
            want.append((doc_id, n, hit, len(found), sha256(",".join(found).encode()).hexdigest(), hit > 0 and 20 * hit >= n))
        assert got == sorted(want)


def test_cleaning_drops_contaminated_documents_and_cuts_windows(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = sorted(map(tuple, c.decontaminate(docs, items).collect()), key=str)
    assert kept == sorted([(2, None), (3, ""), (4, "a . " + "filler " * 100), (5, "nothing at all"), (6, "x " * 300), (6, "nothing at all")], key=str)


def test_empty_tables(spark, tmp_path):
    assert c.contamination_report(spark, tables(spark, tmp_path / "a", [], ITEMS)).count() == 0
    assert [r.n_hit for r in c.contamination_report(spark, tables(spark, tmp_path / "b", DOCS, [])).collect()] == [0] * 7
