"""Removal of shared lines against a loop over the same documents."""

import hashlib
import random
from collections import defaultdict

import pytest

from schedkit.llm.line_duplicates import deduplicated_documents, drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def lower(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def expected(rows, least_chars=10, least_documents=2):
    """(doc_id, text, lines, dropped) of every row, by the definition."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {lower(line) for line in (text or "").split("\n")}:
            holders[key].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(lower(line)) < least_chars or len(holders[lower(line)]) < least_documents
                or min((d for d in holders[lower(line)] if d is not None), default=None) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def check(texts, rows, **options):
    got = drop_repeated_lines(texts(rows), **options)
    assert got.columns == ["doc_id", "length", "score", "text", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=repr) == expected(rows, **options)


@pytest.mark.parametrize("least_documents", [2, 4])
def test_equals_a_plain_loop(texts, least_documents):
    rng = random.Random(7)
    shared = ["All rights reserved.", " ALL rights RESERVED.\t", "\x0bShort", "0123456789", "012345678", "Ünïcödé Zeile", "ünïcödé Zeile",
              "", "  ", "\r", "last line \r"]
    rows = [(i, "\n".join(rng.choices([*shared, f"line of {i} alone", f"line of {i // 3} and others"], k=rng.randint(1, 30))))
            for i in range(300)]
    check(texts, rows, least_documents=least_documents)


def test_odd_rows(texts):
    line = "a line that stands in most documents"
    check(texts, [(5, None), (6, ""), (1, line), (1, line), (2, line), (2, f"{line}\n{line}\nmore"), (None, line), (3, "\n"),
                  (4, f"\n\n{line.upper()}\n\n"), (7, "\n".join(f"{line}\nsingle {i} {'x' * 90}" for i in range(20_000)))])


def test_lines_held_by_rows_without_id_stay_there(texts):
    got = drop_repeated_lines(texts([(None, "one and the same line"), (None, "one and the same line")]))
    assert [r.n_dropped for r in got.collect()] == [0, 0]


def test_no_documents(texts, spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_the_table(spark, store):
    rows = [(1, "the same words\nA"), (2, "the same words\nB"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{store}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in deduplicated_documents(spark, store).collect()}
    digest = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in ((1, "the same words\nA"), (2, "B"), (3, ""))}
    assert got == {1: (2, 0, digest[1]), 2: (2, 1, digest[2]), 3: (1, 0, digest[3])}
