"""Language of web pages from several kinds of evidence.

The visible text gives a likelihood for each language from its three-byte sequences.  Three more kinds of
evidence come from grouped counts over all pages: how pages whose text speaks for a language declare it
in their markup, and how common each language is on the page's host.  A host's counts are smoothed towards those of its
address suffix, and these towards all pages.  Bayes' rule joins them.  Each page's own share is
taken out of the counts that judge it.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.reputation import address_parts
from pricegrid.llm.words import LOWER, map_rows
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

#: The text model is fitted on at most this many labelled documents.
FIT_DOCUMENTS = 5_000
#: Neighbouring sequences repeat each other's evidence, so each counts this much.
TEXT_WEIGHT = 0.25
#: Pages' worth of evidence that a host's or suffix's parent gives.
PARENT_WEIGHT = 10.0
_CELLS = 1 << 16

# What starts markup, and what ends each kind of it: scripts, styles, comments and plain tags.
_OPENING = re.compile(rb"(?i)<(?:(script|style)\b|(!--))?|&[a-z#0-9]{1,9};")
_CLOSING = {
    b"script": re.compile(rb"(?i)</script\s*>"), b"style": re.compile(rb"(?i)</style\s*>"), b"!--": re.compile(rb"-->"), b"": re.compile(rb">"),
}
_HTML_TAG = re.compile(rb"(?i)<html\b[^>]*")
_LANG = re.compile(rb"""(?i)\slang\s*=\s*["']?([a-z]{2,3})\b""")


def visible_text(html: bytes) -> bytes:
    """A page without scripts, styles, comments, tags and entities, in one pass however broken it is.

    A script, style or comment that never ends counts as a plain tag, and a tag that never ends as text.
    """
    kept, start, at, endless = [], 0, 0, set()
    while found := _OPENING.search(html, at):
        end = found.end() if found[0].startswith(b"&") else None
        for kind in ((found[1] or found[2] or b"").lower(), b""):
            if end is None and kind not in endless:
                closing = _CLOSING[kind].search(html, found.end())
                end = closing and closing.end()
                if end is None:
                    endless.add(kind)
        if end is None:
            at = found.start() + 1
        else:
            kept.append(html[start : found.start()])
            start = at = end
    return b" ".join([*kept, html[start:]])


def declared_language(html: bytes) -> str | None:
    """The language that the page's own markup names."""
    for tag in _HTML_TAG.finditer(html):
        if lang := _LANG.search(tag[0]):
            return lang[1].lower().decode()
    return None


def _cells(text: bytes) -> np.ndarray:
    """The hashed cell of each three-byte sequence of letters and single spaces."""
    t = np.frombuffer(b" " + b" ".join(text.translate(LOWER, b"0123456789.,;:!?|#$%&*()\"'-/").split()) + b" ", np.uint8).astype(np.uint32)
    return ((t[:-2] * 65599 + t[1:-1]) * 65599 + t[2:]) * np.uint32(2654435761) >> np.uint32(16)


def fit_text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log frequencies of sequences, from a bounded sample of ``docs(text, lang)``."""
    labelled = docs.select("lang", F.col("text").cast("binary"), F.xxhash64("text").alias("key")).dropna()
    # Only keys are sorted; the texts at or below the last chosen key are then picked where they are read.
    last = labelled.select("key").distinct().orderBy("key").limit(FIT_DOCUMENTS).agg(F.max("key")).first()[0]
    sample = labelled.where(F.col("key") <= F.lit(last)).dropDuplicates(["key"]).select("lang", "text")

    def count(lang, text):
        cells, times = np.unique(_cells(text), return_counts=True)
        return lang, cells.tolist(), times.tolist()

    rows = map_rows(sample, count, "lang string, cells array<int>, times array<long>")
    rows = rows.select("lang", F.explode(F.arrays_zip("cells", "times")).alias("c")).groupBy("lang", "c.cells").agg(F.sum("c.times").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for r in rows.collect():
        counts.setdefault(r.lang, np.full(_CELLS, 0.1))[r.cells] += r.n
    langs = sorted(counts)
    return langs, np.array([np.log(counts[x] / counts[x].sum()) for x in langs]).reshape(len(langs), _CELLS)


def text_evidence(pages: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``page_id``, ``host``, ``declared`` and ``text``, the log likelihood of each language (the best is 0)."""
    shared = pages.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def weigh(page_id, host, html):
        html = html or b""
        cells = _cells(visible_text(html))
        logs = np.array([line[cells].sum(dtype=float) for line in shared.value]) * TEXT_WEIGHT
        return page_id, host, declared_language(html), np.maximum(logs - logs.max(), -50).tolist()

    parts = pages.select("page_id", address_parts(F.col("url"))[0].alias("host"), F.col("html").cast("binary"))
    return map_rows(parts, weigh, "page_id long, host string, declared string, text array<double>")


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: ``page_id``, ``lang``, ``probability``, ``declared``.

    ``docs(text, lang)`` are labelled texts that name the languages; without any, ``lang`` is null.  A page
    without text is judged by its markup and host alone.  Of equally likely languages the first by name wins.
    """
    langs, model = fit_text_model(docs)
    if not langs:
        return pages.selectExpr("page_id", "string(null) as lang", "double(null) as probability", "string(null) as declared")
    found = stage(text_evidence(pages, langs, model), "languages")
    each = range(len(langs))
    total = F.aggregate("text", F.lit(0.0), lambda s, x: s + F.exp(x))
    found = found.withColumn("suffix", F.substring_index("host", ".", -1)).withColumns(
        {f"p{i}": F.exp(F.col("text")[i]) / total for i in each}
    )
    sums = lambda name: [F.sum(f"p{i}").alias(f"{name}{i}") for i in each]
    counts = found.groupBy("suffix", "host", "declared").agg(*sums("p"))
    for name, keys in (("d", ["declared"]), ("s", ["suffix"]), ("h", ["suffix", "host"])):
        own = counts.groupBy(*keys).agg(*sums(name)).withColumnsRenamed({k: f"{name}_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"{name}_{k}")) for k in keys]
        found = found.join(own, same, "left")
    everywhere = counts.agg(*sums("a")).first()
    pages_in_all = sum(x or 0 for x in everywhere) + 1
    less = lambda name, i: F.greatest(F.lit(0.0), F.col(f"{name}{i}") - F.col(f"p{i}"))
    of = lambda name: sum((less(name, i) for i in each), F.lit(0.0))
    scores = []
    for i in each:
        share = F.lit(((everywhere[i] or 0) + 1 / len(langs)) / pages_in_all)
        declares = (less("d", i) + 0.5) / (F.lit((everywhere[i] or 0) + 1.0))
        for name in ("s", "h"):
            share = (less(name, i) + PARENT_WEIGHT * share) / (of(name) + PARENT_WEIGHT)
        scores.append(F.struct((F.col("text")[i] + F.log(declares) + F.log(share)).alias("score"), F.lit(-i).alias("order"), F.lit(langs[i]).alias("lang")))
    found = found.select("page_id", "declared", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x["score"] - F.col("best.score")))
    return found.select("page_id", F.col("best.lang").alias("lang"), (1 / odds).alias("probability"), "declared")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page; the text model learns from the documents' known languages."""
    return page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
