"""Turns the ``documents`` table of a crawl into packed training sequences.

Each stage is a function of (spark, docs, tables_dir) that works on all documents the stage before it kept and
returns a DataFrame.  Stages but the last return the columns of ``documents``.  ``run`` writes each stage's
result as Parquet in the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.llm.decontamination import mark_passages
from schedkit.llm.language import UNKNOWN, identify, learn_profiles
from schedkit.llm.packing import packed_documents
from schedkit.llm.personal_data import find_personal_data, learn_spans, redact
from schedkit.llm.simhash import near_duplicates
from schedkit.llm.tokens import default_tokenizer_path
from schedkit.session import materialize
from schedkit.sources.tables import read_table

# Nearness to a language profile below which a text is in none of the languages.  Short and
# noisy texts in a known language stay well above it.
LEAST_LANGUAGE_SCORE = 0.25
SHINGLE_WORDS = 4
MOST_DIFFERENT_BITS = 4


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the table's own labels teach.  Null texts and texts without
    letters go, as do texts far from every language.  If no document has a label, only the former go."""
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return identify(docs, profiles).filter(known).select(*_columns(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.  Of rows with the same id and text
    one stays; different texts under that id stay, as do rows without an id, which nothing can refer to."""
    groups = near_duplicates(docs, SHINGLE_WORDS, MOST_DIFFERENT_BITS)
    first = materialize(groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")),
                        "first-of-group")
    # The kept ids grow with the documents, so both sides are sorted, also while one is still small.
    kept = docs.join(first.select("doc_id").hint("merge"), "doc_id", "left_semi")
    if not first.filter("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter("doc_id IS NULL")).select(*_columns(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with an item of the ``benchmark`` table."""
    found = mark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.filter(F.size("hit_ranges") == 0).select(*_columns(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets; n_chars follows the new text."""
    found = find_personal_data(docs, learn_spans(docs)).withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return found.select(*_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 1,024 tokens."""
    return packed_documents(spark, docs, default_tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal-data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
