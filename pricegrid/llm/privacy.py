"""Personal data, and terms that reveal whose it is.

Emails, IP addresses, card numbers and phone numbers are found by their form.  Taking only these out is
not enough where the words around them identify the same person.  The corpus tells which words do:
for a term and a protected value that share lines, the share of the term's documents that hold the
value is the chance of guessing the value from the term, lowered where few different texts show it.  Terms at or
above ``DISCLOSED`` are marked as well, in every text, since they tell of the person also where the value is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.spans import SPAN, Kind, add_spans, listed
from pricegrid.sources.staging import stage
from pricegrid.sources.tables import read_table

_DIGITS = lambda value: F.regexp_replace(value, "[^0-9]", "")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Runs are read from their start and never given back, which finds the same matches in linear time.
FORMS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda value: F.lit(True)
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "", lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    ),
    "card": Kind(
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", "", lambda value: F.call_function("luhn_check", _DIGITS(value))
    ),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value: F.length(_DIGITS(value)).between(9, 15)),
}
DISCLOSED = 0.5
#: Weight of the doubt in a share, in texts: one text alone proves nothing, two that agree do.
DOUBT = 1.5
_WORD = r"\p{L}{4,}+"


def _values(spans: str) -> Column:
    return F.array_distinct(F.transform(spans, lambda s: s["value"]))


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def revealing_terms(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """``(value, term, disclosed)``: terms from which a protected value can be guessed.

    ``holders(text, known)`` are the texts with protected values; ``docs(text)`` is the whole corpus.
    """
    lines = holders.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("copy"), "known", F.explode(F.split("text", "\n")).alias("context")
    )
    shared = lines.select("row", "copy", _words("context").alias("terms"), F.explode(F.filter(_values("known"), lambda v: F.col("context").contains(v))).alias("value"))
    pairs = shared.select("row", "copy", "value", F.explode("terms").alias("term")).where(~F.col("value").contains(F.col("term")))
    # Count documents and different texts one after the other, so that copies of a text never gather in one task.
    together = (
        pairs.distinct().groupBy("value", "term", "copy").agg(F.count("*").alias("n"))
        .groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_texts"))
    )
    sure = F.col("n_texts") / (F.col("n_texts") + DOUBT)
    together = together.withColumn("sure", sure).where(F.col("sure") >= DISCLOSED)
    everywhere = docs.select(F.explode(_words("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    disclosed = F.col("sure") * F.col("n_both") / F.col("n_term")
    return together.join(everywhere, "term").select("value", "term", disclosed.alias("disclosed")).where(F.col("disclosed") >= DISCLOSED)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: spans by form, all of them as ``known``, and ``terms`` that reveal them.

    Null and empty texts have no spans.  Terms inside a known span are not repeated.
    """
    docs = docs.select("doc_id", "text")
    found = add_spans(docs, "text", FORMS).withColumn("known", F.concat(*FORMS))
    holds, key = F.size("known") > 0, F.xxhash64("doc_id", "text")
    found = stage(found.withColumn("key", key).withColumn("text", F.when(holds, F.col("text"))), "personal")
    terms = stage(revealing_terms(docs, found.where(holds).select("text", "known")).select("term").distinct(), "terms")
    told = docs.select(key.alias("key"), F.explode(_words("text")).alias("term")).join(terms, "term")
    told = stage(told.groupBy("key").agg(F.collect_set("term").alias("told")), "told")
    texts = docs.select(key.alias("key"), "text").join(told, "key").dropDuplicates(["key"])
    words = add_spans(texts, "text", {"term": Kind(_WORD, "", lambda value: F.lit(True))})
    marked = F.filter("term", lambda s: F.array_contains("told", s["value"]))
    words = words.select("key", F.transform(marked, lambda s: s.withField("rank", F.lit(len(FORMS)))).alias("terms"))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    return found.join(words, "key", "left").select("doc_id", *FORMS, "known", F.coalesce(F.filter("terms", apart), none).alias("terms"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    done = F.aggregate(
        F.array_sort(spans), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(
            F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), x["kind"], F.lit("]")).alias("text"),
            x["end"].alias("at"),
        )),
    )
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))


def privacy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data by form, a digest of these spans, and all spans with revealing terms."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("known", "terms")).alias("spans"),
    )
