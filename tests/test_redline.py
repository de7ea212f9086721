"""Alignment of lines against a plain table of common subsequences."""

import random

from hypothesis import given
from hypothesis import strategies as st

from schedkit.plans.redline import LINE_TEXTS, aligned, redline, redline_counts


def longest(old, new):
    best = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i, a in enumerate(old):
        for j, b in enumerate(new):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@given(st.lists(st.integers(0, 4), max_size=30), st.lists(st.integers(0, 4), max_size=30))
def test_as_many_lines_as_possible_are_kept_in_order(old, new):
    pairs = aligned(old, new)
    assert [i for i, _ in pairs if i is not None] == list(range(len(old)))
    assert [j for _, j in pairs if j is not None] == list(range(len(new)))
    kept = [(i, j) for i, j in pairs if i is not None and j is not None]
    assert all(old[i] == new[j] for i, j in kept) and len(kept) == longest(old, new)


def test_counts_of_chapters(spark):
    rng = random.Random(1)
    texts = {(edition, chapter): [rng.choice("abcdef") for _ in range(rng.randint(0, 40))] for edition in (1, 2, 3) for chapter in (1, 2)}
    texts[3, 9] = ["a", "b"]
    rows = [(edition, chapter, (None if i > 30 else 1, i % 31, 0), *[text] * 5) for (edition, chapter), lines in texts.items()
            for i, text in enumerate(lines)]
    rng.shuffle(rows)
    lines = spark.createDataFrame(rows, "edition_id long, chapter_number int, place struct<a:int,b:int,c:int>, "
                                  + ", ".join(f"{c} string" for c in LINE_TEXTS))
    sequence = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "edition_id long, prev_edition_id long")
    got = {(r.edition_id, r.chapter_number): tuple(r)[3:] for r in redline_counts(redline(lines, sequence)).collect()}
    want = {}
    for edition in (2, 3):
        for chapter in (1, 2, 9):
            old, new = texts.get((edition - 1, chapter), []), texts.get((edition, chapter), [])
            if old or new:
                n = longest(old, new)
                want[edition, chapter] = (len(old), len(new), n, len(new) - n, len(old) - n)
    assert got == want
