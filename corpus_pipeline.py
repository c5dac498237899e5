"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Every stage takes the session, the documents that the stage before it kept and the data folder, and
returns a table that is written before the next stage starts.

Ids are expected to be unique.  Documents without an id cannot be followed and leave in the first stage.  Null and empty texts have no
words, so the quality rules reject them.  Rows that share an id are judged by their own texts, but of their other columns
one row's are kept for all.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm import contamination, lines, ngrams, pieces, quality
from pricegrid.session import small_batches
from pricegrid.sources.staging import free_exchanges, stage
from pricegrid.sources.tables import read_table


def _with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The columns of ``docs`` for the documents in ``texts(doc_id, text)``, with these texts and their lengths."""
    others = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return texts.join(others, "doc_id").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge(docs, read_table(spark, data_dir, "labels"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier one; those left without words go."""
    found = lines.drop_repeated_lines(docs).where(r"n_removed = 0 or text rlike '[^ \\t\\n\\x0B\\f\\r]'")
    length = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = ngrams.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(docs.columns)


def drop_test_material(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages: contaminated ones go, single passages are cut."""
    return _with_texts(docs, contamination.decontaminate(docs, read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed, and the text that they decode to."""
    return pieces.encode_texts(docs, pieces.default_model())


#: Rows handed to a Python worker at once.
BATCH_ROWS = 512

STAGES = [
    ("quality rules", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_test_material),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, step in STAGES:
        with small_batches(spark, BATCH_ROWS):
            docs = stage(step(spark, docs, data_dir), "corpus")
        free_exchanges(spark)
    return docs
