"""Removes lines that many documents share, such as menus, licence notes and signatures.

Lines are compared by a key: the line without white space at its ends and with ASCII letters in lower case.
Every document's keys are exploded and hashed, the documents are counted for each hash, and lines over the
threshold go, except from the first document that holds them.  Only hashes and positions are shuffled for
that; the texts meet the positions to drop once, and are put together again in order.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.session import materialize
from schedkit.sources.tables import read_table

_WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RESULTS = ("text", "n_lines", "n_dropped")


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped`` (from 0), joined again.

    What lies between two dropped lines is copied as a whole, so the work grows with the number of lines
    alone.  Both arrays are bound once by the outer function, not computed again for every piece.
    """
    def joined(of: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(of["dropped"], lambda at: at + 1))
        ends = F.concat(of["dropped"], F.array(F.size(of["lines"])))
        pieces = F.zip_with(starts, ends, lambda start, end: F.slice(of["lines"], start + 1, end - start))
        return F.array_join(F.flatten(pieces), "\n")

    return F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), joined)[0]


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """``docs`` (any columns, among them doc_id and text) without lines that repeat across documents.

    A line whose key has at least ``least_chars`` code points and stands in at least ``least_documents``
    documents stays only in the one with the smallest doc_id; repeats inside that document stay too.  Adds n_lines (before
    dropping) and n_dropped; columns of these names are replaced.

    A null or empty text is one empty line and comes back empty.  Every row is a document: rows that share a
    doc_id count singly, and all of them keep a line if theirs is the smallest id.  A null doc_id comes last.
    Equal rows give equal rows.
    """
    doc_id, text = F.col("doc_id"), F.coalesce(F.col("text"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _RESULTS]
    # Two rows of one doc_id are told apart by their texts, so nothing has to number the rows.
    same_text = F.xxhash64(text)
    hashes = F.transform(_lines(F.col("text")), lambda line: F.when(
        F.length(line_key(line)) >= least_chars, F.unhex(F.md5(line_key(line)))))
    # Used twice, and far smaller than the texts.
    hashed = materialize(docs.select(doc_id, same_text.alias("text_id"), hashes.alias("hashes")), "line-hashes")

    # explode_outer: explode would first filter by the size of the array, and so compute it twice.
    repeated = materialize(
        hashed.select("doc_id", F.explode_outer(F.array_distinct("hashes")).alias("hash"))
        .filter("hash IS NOT NULL").groupBy("hash")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        .filter(F.col("documents") >= least_documents).select("hash", "first"), "repeated-lines")
    # The join stands between two shuffles, so that Spark can split the rows of a very frequent line.
    dropped = materialize(
        hashed.select("doc_id", "text_id", F.posexplode_outer("hashes").alias("at", "hash"))
        .filter("hash IS NOT NULL").join(repeated, "hash").filter(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set("at")).alias("dropped")), "dropped-lines")

    rows = docs.select(F.struct(*kept).alias("doc"), doc_id.alias("id"), same_text.alias("same"), text.alias("text"))
    met = rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("same") == F.col("text_id")), "left")
    some = F.col("dropped").isNotNull()
    return met.select(
        "doc.*", F.when(some, _without(_lines(F.col("text")), F.col("dropped"))).otherwise(F.col("text")).alias("text"),
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.when(some, F.size("dropped")).otherwise(0).cast("long").alias("n_dropped"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and the hash of what is left of each of the ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
