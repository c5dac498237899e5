"""Quality rules whose cutoffs are chosen with a statistical guarantee.

Every document gets base signals (symbols, repeated lines, repeated word runs) and two more (capital
letters, words typical of rejected labels).  A linear score combines them.  Labelled documents that
took no part in fitting then decide, per language, how high a score may be before a document is
rejected: a cutoff is allowed only if an exact binomial test shows, at confidence ``1 - RISK`` over
all languages together, that it rejects at most ``FALSE_REJECTS`` of the good documents.  Cutoffs are
tested from the mildest on until one fails, so testing many needs no further correction; languages
are corrected for by their number.  A language with too few labels rejects nothing beyond the base rules.
"""

from __future__ import annotations

from functools import reduce
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.words import map_rows, run_hashes
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

#: Share of good documents of a language that the cutoff may reject, and the risk that it rejects more.
FALSE_REJECTS, RISK = 0.02, 0.05
#: The score is fitted on at most this many labelled documents; all others choose and test cutoffs.
FIT_DOCUMENTS = 10_000
#: Share of the labelled documents set aside for fitting.
FIT_PERCENT = 20
TELLING_WORDS = 500
SCORES = 1000

MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_capitals long, n_telling long"
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))


def _repeated_words(words: list[bytes], k: int = 5) -> int:
    """Words inside runs of ``k`` words that the text has twice or more."""
    runs = run_hashes(words, k)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    return int(np.minimum(np.diff(at, append=at[-1] + k), k).sum()) if len(at) else 0


def measure(docs: DataFrame, telling: frozenset[bytes] = frozenset()) -> DataFrame:
    """The signals of each document's whole text; a null text counts as empty.

    ``n_telling`` counts words from ``telling``, a small set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(telling)

    def row(doc_id, lang, text):
        text = text or b""
        words = text.split()
        letters = np.frombuffer(b"".join(words), np.uint8)
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            doc_id, lang, len(words), int(np.count_nonzero((letters & 0xC0) != 0x80)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words),
            len(text) - len(text.translate(None, _CAPITALS)), sum(map(shared.value.__contains__, words)),
        )

    return map_rows(docs.select("doc_id", "lang", F.col("text").cast("binary")), row, MEASURES)


def base_failed():
    """Too few words, or more than a fifth of the words inside repeated runs."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def _shares() -> list:
    """The signals as numbers from 0 to 1 that do not depend on the length of the text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.least(F.lit(1.0), F.col("n_symbols") * 5 / chars), F.least(F.lit(1.0), F.col("n_dup_lines") * 20 / words),
        F.col("n_repeat_words") / words, F.least(F.lit(1.0), F.col("n_capitals") * 2 / chars),
        F.least(F.lit(1.0), F.col("n_telling") / 2),
    ]


def verdicts_of_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, bad, fitting)`` of labelled documents: bad are those of low quality or toxic.

    Repeated labels of one document count once, as bad if any says so; null labels are left out.
    """
    bad = F.when(F.col("quality").isNull() & F.col("toxic").isNull(), None).otherwise(
        F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    )
    fitting = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(100)) < FIT_PERCENT
    known = labels.select("doc_id", bad.alias("bad")).dropna()
    return known.groupBy("doc_id").agg(F.max("bad").alias("bad")).withColumn("fitting", fitting)


def telling_words(docs: DataFrame, sample: DataFrame) -> frozenset[bytes]:
    """Words found in a good part of the sample's bad documents and hardly ever in good ones."""
    words = F.explode(F.array_distinct(F.split("text", "[ \\t\\n\\x0B\\f\\r]+"))).alias("word")
    counts = docs.join(F.broadcast(sample), "doc_id").select("bad", words).groupBy("word").agg(
        F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")
    )
    telling = counts.where((F.col("n_bad") >= 5) & (F.col("n_bad") >= 20 * F.col("n_good")) & (F.col("word") != ""))
    return frozenset(r.word.encode() for r in telling.orderBy(F.desc("n_bad"), "word").limit(TELLING_WORDS).collect())


def fit_weights(signals: np.ndarray, bad: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; the intercept comes first."""
    x = np.hstack([np.ones((len(signals), 1)), signals])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bad - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p) for i in range(k + 1)]
    return min(1.0, sum(map(exp, logs)))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float) -> int:
    """The score from which on to reject; ``good`` and ``bad`` count holdout documents by score.

    Among the cutoffs that keep the guarantee, the one that rejects the most bad documents, each good
    one weighing as much as ten.  ``len(good)`` rejects nothing.
    """
    above_good, above_bad = (np.cumsum(x[::-1])[::-1] for x in (good, bad))
    best, gain = len(good), 0
    for cutoff in range(len(good) - 1, 0, -1):
        if good[cutoff] + bad[cutoff] == 0:
            continue
        if tail(int(above_good[cutoff]), int(good.sum()), FALSE_REJECTS) > risk:
            break
        if (worth := above_bad[cutoff] - 10 * above_good[cutoff]) > gain:
            best, gain = cutoff, worth
    return best


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Signals of every row of ``docs(doc_id, lang, text)`` with ``base_failed``, ``score`` and ``kept``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` of some documents.  Without labels of both
    kinds in the fitting part every score is 0 and only the base rules reject.  A null language is a
    language of its own.
    """
    known = stage(verdicts_of_labels(labels), "labels")
    sample = known.where("fitting").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    measured = stage(measure(docs, telling_words(docs, sample)), "signals").withColumn("base_failed", base_failed())
    rows = measured.join(F.broadcast(sample), "doc_id").where(~F.col("base_failed")).select("bad", *_shares()).collect()
    data = np.array(rows, float).reshape(len(rows), 1 + len(_shares()))
    score = F.lit(0)
    if len(rows) and 0 < data[:, 0].sum() < len(rows):
        weights = fit_weights(data[:, 1:], data[:, 0])
        line = reduce(lambda a, b: a + b, [F.lit(float(w)) * s for w, s in zip(weights[1:], _shares(), strict=True)])
        score = F.floor(F.lit(SCORES) / (1 + F.exp(-(line + float(weights[0]))))).cast("int")
    measured = measured.withColumn("score", score)
    held = known.where(~F.col("fitting")).join(measured.where(~F.col("base_failed")), "doc_id")
    counts: dict[str | None, np.ndarray] = {}
    for r in held.groupBy("lang", "bad", "score").count().collect():
        counts.setdefault(r.lang, np.zeros((2, SCORES + 1), int))[int(r.bad), r.score] += r["count"]
    cutoff = F.lit(SCORES + 1)
    for lang, (good, bad) in counts.items():
        cutoff = F.when(F.col("lang").eqNullSafe(lang), choose_cutoff(good, bad, RISK / len(counts))).otherwise(cutoff)
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("score") < cutoff))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: base signals, whether the base rules fail it, and whether it is kept."""
    judged = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
