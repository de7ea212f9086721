"""Best-fit packing of documents into token sequences of one length.

Documents become pieces of at most ``capacity`` tokens.  Pieces are dealt to groups
of bounded size; each group is packed by best-fit decreasing and compared with a
lower bound from dual-feasible functions, which proves how few sequences its pieces
need.  Groups that miss their bound hand back the pieces of their unfilled
sequences, the others only those of their emptiest one; these are dealt anew and
packed again, until the bound of what is left is met or a round brings nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedkit.llm.batches import by_size
from schedkit.llm.tokens import default_tokenizer_path, read_tokenizer_file, shared_tokenizer
from schedkit.session import materialize
from schedkit.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A document is
    the ids of its whole text and then ``end_id``, so a null or empty text is that one
    id.  A document over ``capacity`` is cut from its end, so that only its first
    piece may be shorter.  Returns doc_id, piece (from 0), start (ids before it),
    length and ids (little-endian unsigned 32-bit numbers).
    """
    definition = read_tokenizer_file(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        for batch in by_size(batches):
            ids, sizes = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = (sizes - (pieces - 1) * capacity)[doc]
            length = np.where(piece == 0, short, capacity)
            start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
            bounds = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
            })

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(cut, PIECE_SCHEMA)


def sequence_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences below which ``lengths`` cannot be packed.

    The largest of the bounds by two families of dual-feasible functions: one rounds
    lengths near ``capacity`` up to it and drops those that could fill the rest, the
    other rounds every length down to a multiple of ``capacity / k``.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = np.cumsum(count * size)
    number = np.cumsum(count)
    cut = np.arange(1, capacity // 2 + 1)
    large = number[capacity] - number[capacity - cut]
    middle = total[capacity - cut] - total[cut - 1]
    bounds = [-(-int(total[capacity]) // capacity),
              int((large - (-middle // capacity)).max()) if len(cut) else 0]
    for k in range(1, 33):
        scaled = size * (k + 1)
        # Lengths that are a whole number of (k+1)-ths keep their size; all in k(k+1)-ths.
        worth = np.where(scaled % capacity == 0, scaled * k, scaled // capacity * capacity * (k + 1))
        bounds.append(-(-int((count * worth).sum()) // (capacity * k * (k + 1))))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each length, and how full each
    sequence is.  Open sequences are kept by the room they have left."""
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has r left
    fill: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        sequence[i], offset[i] = at, fill[at]
        fill[at] += need
        left = room - need
        if left:
            by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, np.array(fill, np.int64)


def _pack_group(capacity: int, turn: int):
    def pack_one(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("need").to_numpy().astype(np.int64)
        sequence, offset, fill = best_fit(lengths, capacity)
        unfilled = fill < capacity
        if len(fill) <= sequence_bound(lengths, capacity):
            unfilled &= np.arange(len(fill)) == np.argmin(fill)
        first = (turn << 56) + (key[0].as_py() << 26)
        return pa.table({"entry": table.column("entry"), "need": table.column("need"),
                         "sequence": pa.array(first + sequence), "place": pa.array(offset),
                         "unfilled": pa.array(unfilled[sequence])})
    return pack_one


def pack(rows: DataFrame, length: str = "length", capacity: int = 1024,
         group_rows: int = 25_000, turns: int = 6) -> DataFrame:
    """``rows`` with a ``sequence_id`` and an ``offset`` in that sequence.

    ``rows`` is anything with a column of lengths from 1 to ``capacity``; it is read
    twice, so it should be a written table.  Rows of one sequence follow each other without gaps
    from offset 0 and never pass ``capacity``.  Equal rows are packed one by one.  An
    empty table gives an empty result.  Columns that are already named sequence_id
    or offset are replaced.
    """
    kept = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    left = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("entry"),
                       F.col(f"`{length}`").cast("long").alias("need"))
    schema = T.StructType([*left.schema.fields, T.StructField("sequence", T.LongType()),
                           T.StructField("place", T.LongType()),
                           T.StructField("unfilled", T.BooleanType())])
    number = left.count()
    done, before = [], math.inf
    for turn in range(turns):
        # Few rows fit one task; more are spread over several.
        groups = max(-(-number // group_rows), min(16, -(-number // 256)), 1)
        order = F.monotonically_increasing_id()
        dealt = left.withColumn("dealt_to", F.pmod(F.xxhash64(order, F.lit(turn)), F.lit(groups)))
        packed = materialize(
            dealt.groupBy("dealt_to").applyInArrow(_pack_group(capacity, turn), schema),
            f"packed-{turn}")
        rest = packed.filter("unfilled")
        number, used, need = rest.agg(
            F.count("*"), F.count_if(F.col("place") == 0), F.coalesce(F.sum("need"), F.lit(0))).first()
        if used <= -(-need // capacity) or (used >= before and groups == 1) or turn == turns - 1:
            done.append(packed)
            break
        before = used
        done.append(packed.filter("NOT unfilled"))
        left = rest.select("entry", "need")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("entry.*", F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                     capacity: int = 1024) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of
    its ids: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_path, capacity)
    written = materialize(pieces.select("doc_id", "piece", "start", "length",
                                        F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(written, capacity=capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the ``documents`` table into sequences of at most 1,024 tokens."""
    return packed_documents(spark, read_table(spark, tables_dir, "documents"), default_tokenizer_path())
