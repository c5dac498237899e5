"""Secret scans: credentials by their form, and other strings by how random they look.

Known forms are assignments to names such as ``token``, access key ids and long hex strings.  Any
other long run of key characters is a candidate.  A window slides over it; the Shannon entropy of its
characters is kept up to date from the counts of the one that leaves and the one that enters.  The
threshold depends on the characters a candidate is made of, and an allow-list clears harmless forms.
Letters count as words or names where most neighbours are pairs that European languages use.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.spans import Kind, add_spans, listed
from pricegrid.sources.tables import read_table

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ANY = lambda value: F.lit(True)
#: Runs are taken whole: what could match inside a run that is too short is shorter still.
FORMS = {
    "assign": Kind(_ASSIGN, "", lambda value: F.length(F.regexp_extract(value, _ASSIGN, 2)) >= 6),
    "access": Kind("AKIA[A-Z0-9]{16,}+", "AKIA", _ANY),
    "hex": Kind("(?<![0-9a-f])[0-9a-f]{24,}+", "", _ANY),
}
WINDOW = 20
#: Least entropy in bits per character of some window, by what a candidate consists of; the first that fits counts.
LEAST_ENTROPY = (("^[0-9A-Fa-f]+$", 3.0), ("^[A-Za-z]+$", 3.3), ("^[0-9A-Za-z]+$", 3.5), ("", 3.7))
#: Candidates of these forms are no secrets: without letters, UUIDs and integrity digests of files.
ALLOWED = ("^[^A-Za-z]*$", "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", "^sha(256|384|512)-")
#: Names such as ``covid19-rollout_2`` are no secrets either if their letters read like words.  A part of a name changes between
#: letters and digits once; one that changes back, as found by this pattern, is no name.
MIXED = "[A-Za-z][0-9]++[A-Za-z]|[0-9][A-Za-z]++[0-9]"
#: Runs of key characters; not the content of data URIs, which are embedded files.
CANDIDATE = f"(?<!;base64,|[0-9A-Za-z+/_=-])[0-9A-Za-z+/_=-]{{{WINDOW},}}+"
#: The letters that often follow each letter.  Of random pairs four in ten are among them, of those in words nine in ten.
FOLLOWERS = {
    "a": "bcdfgiklmnprstuvy", "b": "aeilorsuy", "c": "aehiklortu", "d": "adeiorsu", "e": "abcdefgilmnprstuvwxy", "f": "aefilortu",
    "g": "aehilnoru", "h": "aeinortu", "i": "abcdefgklmnoprstvz", "j": "aeou", "k": "aeinost", "l": "adefiklostuy", "m": "abeimopu",
    "n": "acdefgiknostuy", "o": "bcdfgiklmnoprstuvw", "p": "aehiloprtu", "q": "u", "r": "acdegiklmnorstuy", "s": "acehiklmopstuw",
    "t": "aehiorstuy", "u": "abcdegilmnprst", "v": "aeio", "w": "aehinor", "x": "aipt", "y": "eos", "z": "aeou",
}
LEAST_READABLE = 0.7
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def top_entropy(value: Column) -> Column:
    """The highest entropy of ``WINDOW`` neighbouring characters; shorter values have none (0)."""
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda window, char: F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def slide(s: Column, char: Column) -> Column:
        # sum holds n * log2(n) over the characters in the window, each occurring n times
        full = F.length(s["window"]) == WINDOW
        first = F.substring(s["window"], 1, 1)
        left = F.when(full, count(s["window"], first)).otherwise(0)
        rest = F.when(full, F.substring(s["window"], 2, WINDOW)).otherwise(s["window"])
        entered = count(rest, char) + 1
        total = s["sum"] - term(left) + term(left - 1) + term(entered) - term(entered - 1)
        entropy = F.when(F.length(rest) == WINDOW - 1, log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(
            F.concat(rest, char).alias("window"), total.alias("sum"), F.greatest(s["top"], entropy).alias("top")
        )

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("top"))
    return F.aggregate(F.split(value, ""), start, slide, lambda s: s["top"])


def reads_like_words(value: Column) -> Column:
    """Whether the letters of a value follow each other as in words, or as in the alphabet."""
    value = F.lower(value)
    usual = F.regexp_count(value, F.lit("|".join(f"{a}(?=[{b}])" for a, b in FOLLOWERS.items())))
    return (usual >= LEAST_READABLE * F.regexp_count(value, F.lit("[a-z](?=[a-z])"))) | F.lit(2 * _ALPHABET).contains(value)


def looks_random(value: Column) -> Column:
    least = F.lit(99.0)
    for made_of, bits in reversed(LEAST_ENTROPY):
        least = F.when(value.rlike(made_of), bits).otherwise(least)
    allowed = ~value.rlike(MIXED) & reads_like_words(value)
    for form in ALLOWED:
        allowed = allowed | value.rlike(form)
    return F.when(allowed, False).otherwise(top_entropy(value) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the spans of each known form and, as ``random``, of other secrets.

    Random strings inside a known form are not repeated.  Null and empty texts have no spans.
    """
    kinds = FORMS | {"random": Kind(CANDIDATE, "", looks_random)}
    found = add_spans(docs.select("doc_id", "text"), "text", kinds).drop("text")
    known = F.concat(*FORMS)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn("known", known).withColumn("random", F.filter("random", apart))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by form, a digest of the known forms' spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("known", "random")).alias("spans"),
    )
