"""What each new edition changed in the text of every chapter, line by line.

A chapter's lines in two consecutive editions are aligned so that as many equal lines as possible stay in
order; the rest was added or removed.  A chapter is a page or a few, so each is aligned in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedkit.functions.codes import digits_int
from schedkit.plans import editions as pe
from schedkit.plans.schedule import DOC_ORDER

LINE_TEXTS = ["reference_number", "statistical_code", "unit", "goods", "rate"]
_REDLINE = ("edition_id long, prev_edition_id long, chapter_number int, line_no int, change string, "
            + ", ".join(f"{c} string" for c in LINE_TEXTS))


def chapter_lines(editions: DataFrame, crawl: DataFrame) -> DataFrame:
    """Every line of every chapter, headings and notes included: edition_id, chapter_number, place, the line's texts.

    White-space runs, no-break spaces included, are one space, ends are trimmed and NULL is empty.  Chapters without a
    number are left out.  ``place`` sorts a chapter's lines in reading order.
    """
    parts = []
    for spec in (pe.ROMAN, pe.ASPX):
        build = pe.walk_editions(spec, editions, crawl)
        chapters = build.chapters.select("edition_id", "chapter_href", "chapter_ord",
                                         digits_int(F.col("chapter_number").cast("string")).alias("chapter_number"))
        texts = [F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"[\s\x{a0}]+", " ")).alias(c) for c in LINE_TEXTS]
        parts.append(build.lines.join(chapters.where(F.col("chapter_number").isNotNull()), ["edition_id", "chapter_href"])
                     .select("edition_id", "chapter_number", F.struct(*DOC_ORDER).alias("place"), *texts))
    return parts[0].unionByName(parts[1])


def aligned(old: list, new: list) -> list[tuple[int | None, int | None]]:
    """The places of both lists in reading order, equal items paired: as many pairs as possible without crossing.

    For every item of ``old``, one bit for each item of ``new`` tells where the longest common subsequence grows; going back
    through these bits finds the pairs.  What was removed comes before what was added in its place.
    """
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    end = 0
    while end < min(len(old), len(new)) - start and old[-1 - end] == new[-1 - end]:
        end += 1
    a, b = old[start:len(old) - end], new[start:len(new) - end]
    where: dict = {}
    for j, item in enumerate(b):
        where[item] = where.get(item, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, [full]
    for item in a:
        met = row & where.get(item, 0)
        row = ((row + met) | (row - met)) & full
        rows.append(row)
    # A zero bit at j: the subsequence of the items so far grows with item j of ``b``.
    i, j, middle = len(a), len(b), []
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
            middle.append((None, start + j))
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
            middle.append((start + i, None))
        else:
            i, j = i - 1, j - 1
            middle.append((start + i, start + j))
    middle += [(None, start + k) for k in range(j - 1, -1, -1)] + [(start + k, None) for k in range(i - 1, -1, -1)]
    return ([(k, k) for k in range(start)] + middle[::-1]
            + [(len(old) - k, len(new) - k) for k in range(end, 0, -1)])


def _compare(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: [x is None or x for x in r["place"].values()])
    old, new = ([r for r in rows if r["is_new"] is side] for side in (False, True))
    out = []
    for i, j in aligned(*([tuple(r[c] for c in LINE_TEXTS) for r in side] for side in (old, new))):
        line = new[j] if j is not None else old[i]
        out.append({k: line[k] for k in ("edition_id", "prev_edition_id", "chapter_number", *LINE_TEXTS)} | {
            "line_no": len(out) + 1, "change": "added" if i is None else "removed" if j is None else "kept"})
    return pa.Table.from_pylist(out, pa.schema(
        [("edition_id", pa.int64()), ("prev_edition_id", pa.int64()), ("chapter_number", pa.int32()), ("line_no", pa.int32()),
         ("change", pa.string()), *((c, pa.string()) for c in LINE_TEXTS)]))


def redline(lines: DataFrame, sequence: DataFrame) -> DataFrame:
    """All lines of every chapter of consecutive editions, each with its change: kept, added or removed.

    ``lines`` are ``chapter_lines``; ``sequence`` has edition_id and prev_edition_id.  ``line_no`` counts from 1 in reading
    order.  A line that moved counts as removed and added.
    """
    steps = sequence.where(F.col("prev_edition_id").isNotNull()).select("edition_id", "prev_edition_id")
    new = lines.join(steps, "edition_id").withColumn("is_new", F.lit(True))
    old = (lines.withColumnRenamed("edition_id", "prev_edition_id").join(steps, "prev_edition_id")
           .withColumn("is_new", F.lit(False)))
    return new.unionByName(old).groupBy("edition_id", "prev_edition_id", "chapter_number").applyInArrow(_compare, _REDLINE)


def redline_counts(marked: DataFrame) -> DataFrame:
    """Lines of each chapter before and after, and how many were kept, added and removed."""
    kept, added, removed = (F.count_if(F.col("change") == c) for c in ("kept", "added", "removed"))
    return marked.groupBy("edition_id", "prev_edition_id", "chapter_number").agg(
        (kept + removed).alias("n_old"), (kept + added).alias("n_new"), kept.alias("n_kept"), added.alias("n_added"),
        removed.alias("n_removed"))
