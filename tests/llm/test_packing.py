import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from schedkit.llm import packing
from schedkit.llm.tokens import TextTokenizer, read_tokenizer_file

# Texts whose blanks stand where a tokenizer joins them, and other odd ones.
ODD_TEXTS = ["", None, "a", "a  b", "a   b", " a b ", "x \n y", "\n  z", "a\t b  \n", "don't we'll", "é  x",
             "<|endoftext|> is a token", "so is a<|endoftext|>b", "x  <|endoftext|> ", "日本 語", "word " * 3000, "aaaa" * 2000]


def test_token_ids_equal_those_of_the_whole_text(tokenizer_path):
    ids, sizes = TextTokenizer(read_tokenizer_file(tokenizer_path)).encode(pa.array(ODD_TEXTS))
    plain = Tokenizer.from_file(tokenizer_path)
    ends = np.cumsum(sizes)
    for text, end, size in zip(ODD_TEXTS, ends, sizes):
        assert ids[end - size:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_documents_are_packed_whole(spark, texts, tokenizer_path):
    docs = texts([*enumerate(ODD_TEXTS), (3, "a  b"), (None, "no id")])
    rows = packing.packed_documents(spark, docs, tokenizer_path, capacity=64).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(ODD_TEXTS):
        if doc_id == 3:
            continue  # stands in two rows
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece, row in enumerate(sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)):
            assert (row.piece, row.start) == (piece, at)
            assert row.length == 64 or piece == 0
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    places = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == places.get(row.sequence_id, 0)
        places[row.sequence_id] = row.offset + row.length
    assert max(places.values()) <= 64


def test_no_documents(spark, texts, tokenizer_path):
    assert packing.packed_documents(spark, texts([]), tokenizer_path).count() == 0


def test_pack_keeps_other_columns_and_replaces_its_own(spark):
    rows = spark.createDataFrame([(5, "a", 1), (5, "a", 1), (3, None, 2)], "length int, offset string, need int")
    packed = packing.pack(rows, capacity=8).collect()
    assert sorted((r.length, r.need, r.offset) for r in packed) == [(3, 2, 5), (5, 1, 0), (5, 1, 0)]


def _fewest(lengths, capacity):
    """The true minimum, by trying every way to place the longest length left."""
    best = len(lengths)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= left[0]}.values():
            place(left[1:], [*rooms[:i], rooms[i] - left[0], *rooms[i + 1:]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_bound_never_passes_the_true_minimum(lengths):
    fewest = _fewest(lengths, 20)
    assert packing.sequence_bound(np.array(lengths), 20) <= fewest
    assert len(packing.best_fit(np.array(lengths), 20)[2]) >= fewest


@pytest.mark.parametrize("lengths, bound", [([11] * 5, 5), ([7] * 6, 3), ([20, 20, 1], 3)])
def test_bound_sees_lengths_that_cannot_share(lengths, bound):
    assert packing.sequence_bound(np.array(lengths), 20) == bound
