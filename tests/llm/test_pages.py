"""License scans, URL filters and page languages on small made-up rows."""

import random

import pytest

from pricegrid.llm import languages, licenses, reputation


def test_licenses(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    apache = licenses.TEMPLATES["Apache-2.0"][1]
    part = " ".join(apache.split()[2:])
    rows = [
        (1, f"{filler} RELEASED under the MIT license! {filler}", ["MIT"]), (2, None, []), (3, "", []), (4, filler, []),
        (5, f"{filler}\n{part} {filler} Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (6, "not licensed under anything", []), (6, "under the MIT", []),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses array<string>")
    found = sorted((r.doc_id, [x["license"] for x in r.licenses]) for r in licenses.find_licenses(docs).collect())
    assert found == sorted((i, names) for i, _, names in rows)
    hit = licenses.TemplateIndex({"x": ("a b c d e f g h",)}).find(b"z " * 9 + b"a b c d e f g h " + b"y " * 9)
    assert hit == [{"license": "x", "contained": 1.0, "start": 9, "end": 17}]
    assert licenses.find_licenses(docs, {}).where("size(licenses) > 0").count() == 0
    assert licenses.find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [3, 7, 16])
def test_windows_find_moved_and_cut_templates(part):
    random.seed(part)
    words = [f"t{i}" for i in range(40)]
    index = licenses.TemplateIndex({"x": (" ".join(words),)})
    for _ in range(100):
        before, cut = random.randrange(200), random.randrange(5)
        text = " ".join([f"a{i}" for i in range(before)] + words[cut:] + [f"b{i}" for i in range(part)])
        assert index.find(text.encode())


def test_edited_notices_are_found_wherever_they_stand():
    notice = licenses.TEMPLATES["GPL-3.0"][1].split()
    index = licenses.TemplateIndex({"GPL-3.0": (" ".join(notice),)})
    for before in range(30):
        for edit in (["changed"], ["three", "more", "words", notice[17]]):
            text = " ".join([*(f"a{i}" for i in range(before)), *notice[:17], *edit, *notice[18:], *(f"b{i}" for i in range(40))])
            found = index.find(text.encode())
            assert [(x["license"], x["start"]) for x in found] == [("GPL-3.0", before)]


def test_the_best_template_of_several_counts():
    words = [f"t{i}" for i in range(60)]
    other = [*words[:50], *(f"u{i}" for i in range(10))]
    index = licenses.TemplateIndex({"x": (" ".join(words),), "y": (" ".join(other),), "part": (" ".join(words[:40]),)})
    names = lambda text: [x["license"] for x in index.find(" ".join(text).encode())]
    assert (names(words), names(other), names(words[:40])) == (["x"], ["y"], ["part"])
    assert names([*words, *"abcdefgh", *other, *"abcdefgh", *words[:40]]) == ["part", "x", "y"]


def test_each_license_is_told_from_its_relatives():
    templates = licenses.all_templates()
    index = licenses.TemplateIndex(templates)
    for name, texts in templates.items():
        for text in texts:
            assert name in [x["license"] for x in index.find(f"some words before {text} and some after".encode())], text[:80]
    only = lambda text: [x["license"] for x in index.find(text.encode())]
    notice = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    assert only(notice.format("", 2)) == ["GPL-2.0"]
    assert only(notice.format("Affero ", 3)) == ["AGPL-3.0"]
    assert only(notice.format("Lesser ", 3)) == ["LGPL-3.0"]
    assert only(templates["BSD-3-Clause"][1]) == ["BSD-3-Clause"] and only(templates["BSD-2-Clause"][1]) == ["BSD-2-Clause"]
    assert only(templates["AGPL-3.0"][-1]) == ["AGPL-3.0"]


URLS = {
    "https://Sub.Example.ORG/es/1?x#y": ("sub.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
    "http://a.com/de/x://y": ("a.com", "/de/x://y", "com/de/", "block"),
    "http://org": ("org", "", None, "allow"),
    "nothing": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x://?q": ("", "", None, "allow"),
}


def test_address_rules_and_reputation(spark):
    bad = [(100 + i, f"http://bad.com/de/{i}") for i in range(60)] + [(200 + i, f"http://site{i}.org/") for i in range(90)] + [(1, "http://bad.com/en/1"), (2, "http://good.net/en/1")]
    rows = [(i, url) for i, url in enumerate(URLS, 1000)] + bad + [(2, "http://good.net/en/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' as host", "'y' as share")
    found = reputation.judge_addresses(pages).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: tuple(r)[1:5] for r in found}
    assert [by_id[i] for i, _ in enumerate(URLS, 1000)] == list(URLS.values())
    assert (by_id[1][3], by_id[2][3]) == ("block", "allow")
    assert reputation.judge_addresses(pages.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    known, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 and n_chars > 50")
    page = "concat('<html><script>le la les des</script><p>', text, '</p>') as html"
    pages = rest.selectExpr("doc_id as page_id", "'http://a.example.com/x' as url", page, "'x' as lang")
    found = languages.page_languages(pages, known).join(rest.selectExpr("doc_id as page_id", "lang as truth"), "page_id")
    assert found.where("lang = truth").count() >= 0.97 * rest.count()


def test_languages_without_text_or_labels(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de")], "text string, lang string")
    rows = [(i, f"http://x.fr/{i}", "<html lang='fr'>le chien et le chat") for i in range(30)]
    rows += [(50, "http://x.fr/", None), (51, None, ""), (0, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.page_id, r.lang) for r in languages.page_languages(pages, docs).collect()}
    assert len(found) >= 32 and (50, "fr") in found
    assert {r.lang for r in languages.page_languages(pages, docs.limit(0)).collect()} == {None}
    assert languages.page_languages(pages.limit(0), docs).count() == 0
