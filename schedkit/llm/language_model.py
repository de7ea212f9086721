"""Scores documents by cross-entropy difference between two n-gram models.

A target model is learned from documents known to be good, a background model from all documents.  Both are
bigram models of the same form over the same subword vocabulary.  A document's score is the mean difference of its
tokens' losses under the two: the lower, the more it reads like the target.

Texts are put together in blocks of bounded size.  Each block gives its distinct token pairs with their counts, and
gets back what all blocks together hold of these pairs, so no task ever needs the pairs of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedkit.llm.batches import by_size
from schedkit.llm.tokens import default_tokenizer_path, read_tokenizer_file, shared_tokenizer
from schedkit.session import materialize
from schedkit.sources.tables import read_table


_BLOCK = "block long, doc_ids binary, known binary, targets binary, sizes binary, ids binary"
_PAIRS = "block long, pair long, target long, background long"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def _losses(pairs: np.ndarray, before: np.ndarray, alone: np.ndarray, prior: float) -> np.ndarray:
    """Negative log probability of each token after the one before it, from the counts of the pair and of the
    token before, and the share of the token.  Pairs seldom seen lean on that share."""
    return -np.log((pairs + prior * alone) / (before + prior))


def _token_blocks(docs: DataFrame, tokenizer_path: str, id_type: str, end_id: int, block_tokens: int) -> DataFrame:
    """Token ids of the texts, each followed by ``end_id``, in rows of about ``block_tokens`` tokens: packed
    numbers for all texts of the row.  A longer text is a row of its own."""
    definition = read_tokenizer_file(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        parts, held = [], 0
        for batch in by_size(batches):
            ids, sizes = tokenizer.encode(batch.column("text"))
            doc_id = batch.column("doc_id")
            part = (pc.fill_null(doc_id, 0).to_numpy(), pc.is_valid(doc_id).to_numpy(zero_copy_only=False),
                    batch.column("target").to_numpy(zero_copy_only=False).astype(bool), (sizes + 1).astype("<i8"),
                    np.insert(ids, np.cumsum(sizes), end_id).astype(id_type))
            if held and held + len(part[-1]) > block_tokens:
                yield packed(parts)
                parts, held = [], 0
            parts.append(part)
            held += len(part[-1])
        if parts:
            yield packed(parts)

    def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = ["doc_ids", "known", "targets", "sizes", "ids"]
        return pa.record_batch({"block": pa.array([0], pa.int64())} | {
            name: pa.array([np.concatenate(values).tobytes()], pa.binary()) for name, values in zip(names, zip(*parts))})

    return (docs.mapInArrow(encode, _BLOCK)
            .withColumn("block", F.monotonically_increasing_id()))


def _numbers(table: pa.Table | pa.RecordBatch, column: str, kind: str, row: int = 0) -> np.ndarray:
    return np.frombuffer(table.column(column)[row].as_py(), kind)


def _pairs(token: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The token before each (``end_id`` at the start of a text), and both as one number."""
    before = np.concatenate([[end_id], token[:-1]]).astype(np.int64)
    before[np.cumsum(sizes) - sizes] = end_id
    return before, before << 32 | token


def _count_tokens(id_type: str, vocabulary: int):
    """How often a task's texts hold each token, one row for each that occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, vocabulary), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                token, sizes = _numbers(batch, "ids", id_type, row), _numbers(batch, "sizes", "<i8", row)
                good = np.repeat(_numbers(batch, "targets", "?", row), sizes)
                totals[0] += np.bincount(token[good], minlength=vocabulary)
                totals[1] += np.bincount(token, minlength=vocabulary)
        token = np.flatnonzero(totals[1])
        yield pa.record_batch({"token": pa.array(token.astype(np.int32)), "target": pa.array(totals[0, token]),
                               "background": pa.array(totals[1, token])})
    return count


def _count_pairs(id_type: str, end_id: int):
    """How often each block holds each of its distinct token pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                token, sizes = _numbers(batch, "ids", id_type, row), _numbers(batch, "sizes", "<i8", row)
                coded = pa.array(_pairs(token, sizes, end_id)[1]).dictionary_encode()
                code, n = coded.indices.to_numpy(), len(coded.dictionary)
                good = np.repeat(_numbers(batch, "targets", "?", row), sizes)
                found = pa.record_batch({
                    "block": pa.array(np.full(n, batch.column("block")[row].as_py())), "pair": coded.dictionary,
                    "target": pa.array(np.bincount(code[good], minlength=n)),
                    "background": pa.array(np.bincount(code, minlength=n))})
                for at in range(0, n, 200_000):
                    yield found.slice(at, 200_000)
    return count


def score_documents(docs: DataFrame, targets: DataFrame, tokenizer_path: str, vocabulary: int = 50_257,
                    prior: float = 50.0, end_id: int = 2, block_tokens: int = 2_000_000) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) of every document's whole text.

    ``docs`` has doc_id and text, ``targets`` the doc_id of documents to learn the target from; repeated ids count
    once.  Losses are means over the text's tokens and its end, so a null or empty text is scored by
    its end alone.  Without targets the target model gives each token the same share.

    Counts are exact and cover all documents.  Those of single tokens, ``vocabulary`` numbers for each model, are sent
    to all tasks; those of pairs, which grow with the corpus, only to the blocks of texts that hold the pair.
    """
    known = targets.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL").distinct()
    # Targets grow with the documents, so both sides are sorted, also while one is still small.
    marked = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .join(known.withColumn("target", F.lit(True)).hint("merge"), "doc_id", "left")
              .select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target")))
    id_type = "<u2" if vocabulary <= 1 << 16 else "<u4"
    blocks = materialize(_token_blocks(marked, tokenizer_path, id_type, end_id, block_tokens), "token-blocks")
    counts = (blocks.select("targets", "sizes", "ids")
              .mapInArrow(_count_tokens(id_type, vocabulary), "token int, target long, background long")
              .groupBy("token").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toPandas())
    totals = np.zeros((2, vocabulary))
    totals[:, counts["token"].to_numpy()] = counts[["target", "background"]].to_numpy().T
    tokens = docs.sparkSession.sparkContext.broadcast(totals)

    of_pair = Window.partitionBy("pair")
    pairs = (blocks.select("block", "targets", "sizes", "ids").mapInArrow(_count_pairs(id_type, end_id), _PAIRS)
             .select("block", "pair", F.sum("target").over(of_pair).alias("target"),
                     F.sum("background").over(of_pair).alias("background")))

    def score(block: pa.Table, pairs: pa.Table) -> pa.Table:
        token, sizes = _numbers(block, "ids", id_type), _numbers(block, "sizes", "<i8")
        before, pair = _pairs(token, sizes, end_id)
        at = pc.index_in(pa.array(pair), value_set=pairs.column("pair").combine_chunks()).to_numpy()
        starts = np.cumsum(sizes) - sizes
        losses = []
        for single, name in zip(tokens.value, ("target", "background")):
            alone = (single + 1) / (single.sum() + len(single))
            loss = _losses(pairs.column(name).to_numpy()[at], single[before], alone[token], prior)
            losses.append(np.add.reduceat(loss, starts) / sizes)
        target, background = losses
        return pa.table({
            "doc_id": pa.array(_numbers(block, "doc_ids", "<i8"), mask=~_numbers(block, "known", "?")),
            "n_tokens": pa.array(sizes), "target_loss": pa.array(target), "background_loss": pa.array(background),
            "score": pa.array(target - background)})

    return blocks.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(score, _SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each text of the ``documents`` table reads like those that ``labels`` calls good."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1")
    return score_documents(read_table(spark, tables_dir, "documents"), good, default_tokenizer_path())
