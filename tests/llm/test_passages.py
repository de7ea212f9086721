import random
import re
import string

import pytest

from schedkit.llm import decontamination, repeated_passages

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _text(rng, count, words=400):
    return " ".join(f"{rng.choice(string.ascii_lowercase)}{rng.randrange(words)}" for _ in range(count))


@pytest.fixture(scope="module")
def passages():
    """Documents that share passages of 40 to 90 words with each other or with benchmark items."""
    rng = random.Random(11)
    shared = [_text(rng, n) for n in (40, 49, 50, 51, 90)]
    docs = {i: _text(rng, rng.randrange(20, 300)) for i in range(60)}
    for i in range(60, 100):
        docs[i] = f"{_text(rng, rng.randrange(60))} {rng.choice(shared)} {_text(rng, rng.randrange(60))}"
    docs |= {100: None, 101: "", 102: "same " * 130, 103: docs[4], 104: shared[4], 105: f"  {docs[5]}\n"}
    return shared, docs


@pytest.mark.parametrize("shard_bytes", [32_000_000, 300])
def test_marked_passages_equal_brute_force(spark, texts, passages, shard_bytes):
    shared, docs = passages
    items = [(1, shared[0].upper()), (2, shared[1]), (2, shared[1]), (3, "a1 b2, B3!"), (4, None), (5, "?!"),
             (6, shared[4].replace(" ", " - ")), (None, shared[2]), (7, "word")]
    docs = docs | {200: "x a1 b2 b3 y a1 b2 b3", 201: "Word word", 202: "Déjà-vu word's"}
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.mark_passages(texts(docs.items()), benchmark, shard_bytes=shard_bytes).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = WORD.findall((docs[row.doc_id] or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        ranges = zip(row.hit_ranges[::2], row.hit_ranges[1::2])
        assert {i for a, b in ranges for i in range(a, b)} == hit
        assert (row.n_words, row.item_ids, row.length) == (len(words), sorted(found - {None}), "x")


def test_no_benchmark_and_no_documents(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.mark_passages(texts([(1, "a b")]), none).first().hit_ranges == []
    assert decontamination.mark_passages(texts([]), none).count() == 0


def test_repeated_passages_equal_brute_force(spark, texts, passages):
    _, docs = passages
    places = {}
    for doc_id, text in docs.items():
        words = (text or "").split()
        for i in range(len(words) - 49):
            places.setdefault(tuple(words[i:i + 50]), []).append((doc_id, i))
    wanted = {}
    for found in places.values():
        for doc_id, i in found if len(found) > 1 else []:
            wanted.setdefault(doc_id, set()).update(range(i, i + 50))
    rows = repeated_passages.repeated_passages(texts(docs.items()).repartition(3)).collect()
    assert {r.doc_id: {i for p in r.passages for i in range(p.start, p.end)} for r in rows} == wanted
    assert all(r.n_repeated == len(wanted[r.doc_id]) for r in rows)
    assert repeated_passages.repeated_passages(texts([(1, "a b"), (2, None)])).count() == 0


def test_places_across_tasks_are_compared(spark, texts):
    rng = random.Random(2)
    passage = _text(rng, 70)
    docs = texts([(i, f"{f'{i}a ' * 30}{passage}{f' {i}b' * 30}") for i in range(200)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    try:
        rows = repeated_passages.repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == 200 and all([tuple(p) for p in r.passages] == [(30, 100)] for r in rows)


def test_passages_that_end_in_a_very_common_line(spark, texts):
    """Each passage of two documents is half their own words, half one of a few lines that many documents hold."""
    rng = random.Random(4)
    lines = [_text(rng, 25) for _ in range(6)]
    docs = {}
    for i in range(150):
        line = lines[i % 6]
        own = _text(rng, 25, 10_000)
        docs |= {2 * i: f"{_text(rng, 40, 10_000)} {own} {line} {_text(rng, 40, 10_000)}",
                 2 * i + 1: f"{_text(rng, 30, 10_000)} {own} {line} {_text(rng, 40, 10_000)}"}
    docs |= {1_000 + i: f"{_text(rng, 40, 10_000)} {lines[i % 6]} {_text(rng, 40, 10_000)}" for i in range(1_500)}
    rows = repeated_passages.repeated_passages(texts(docs.items())).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in rows} == {
        i: [(30, 80) if i % 2 else (40, 90)] for i in range(300)}


def test_a_single_text_does_not_repeat_itself(spark, texts):
    assert repeated_passages.repeated_passages(texts([(1, _text(random.Random(6), 90, 10_000))])).count() == 0
