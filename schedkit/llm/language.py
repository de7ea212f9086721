"""Language identification by rank-order profiles of character n-grams.

The profile of a language is the list of its most frequent letter sequences of one to three
characters, most frequent first.  A document gets a list of its own; its distance from a
language is the sum over its sequences of how far each is out of place in the language's
profile.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedkit.llm.batches import by_size
from schedkit.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 300
_BLANK = 32
_KEPT_GRAMS = 1_000_000
_PREDICTED = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


class Profiles(NamedTuple):
    """Rank of every profile n-gram in each language; ``size`` where it has none."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """Codes of all runs of one to three characters inside the words of a text, in lower case, a
    blank standing for the start and end of a word.  Empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # one blank after each word
    chars = np.concatenate([[_BLANK], np.where(letter, codes, _BLANK)[kept], [_BLANK]]).astype(np.int64)
    inner = chars != _BLANK
    pairs = (chars[:-1] << 21 | chars[1:])[inner[:-1] | inner[1:]]
    triples = (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[inner[1:-1]]
    return np.concatenate([chars[inner], pairs, triples])


def _counted(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(grams, return_counts=True)
    found, place = np.unique(grams, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (grams, counts) in totals.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                   "gram": pa.array(grams), "n": pa.array(counts)})
        totals.clear()

    for batch in by_size(batches, most_bytes=4_000_000):
        texts = batch.column("text").to_pylist()
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            grams, counts = _counted(np.concatenate(
                [np.empty(0, np.int64), *[letter_grams(texts[i]) for i in np.flatnonzero(langs == lang)]]))
            if lang in totals:
                grams = np.concatenate([totals[lang][0], grams])
                grams, counts = _counted(grams, np.concatenate([totals[lang][1], counts]))
            totals[lang] = grams, counts
        if sum(len(grams) for grams, _ in totals.values()) > _KEPT_GRAMS:
            yield from rows()
    yield from rows()


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from every row of ``labelled`` (text, lang); rows without a lang are ignored.

    What comes to the driver is a few times ``size`` rows for each language, whatever the
    number of documents.  Equally frequent n-grams are ranked by their characters.
    """
    texts = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = (texts.filter("lang IS NOT NULL AND text IS NOT NULL")
              .mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # The best of each part of a language's n-grams hold the best of all of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(16))).orderBy(F.desc("n"), "gram")
    best = (counts.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= size)
            .select("lang", "gram", "n").toPandas().sort_values(["n", "gram"], ascending=[False, True])
            .groupby("lang").head(size))
    languages = sorted(best["lang"].unique())
    grams = np.unique(best["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    for row, lang in enumerate(languages):
        own = best.loc[best["lang"] == lang, "gram"].to_numpy(np.int64)
        ranks[row, np.searchsorted(grams, own)] = np.arange(len(own))
    return Profiles(languages, grams, ranks, size)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile is nearest, and how near it is: 1 if every n-gram is in
    its place, 0 if the profile has none of them.  Languages at the same distance are taken in
    order of name."""
    grams = letter_grams(text)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    found, counts = _counted(grams)
    own = found[np.lexsort((found, -counts))[:profiles.size]]
    place = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[place] == own
    ranks = np.where(known, profiles.ranks[:, place], profiles.size)
    apart = np.where(ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(own))))
    distance = apart.sum(1)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (len(own) * profiles.size))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), judged by the whole ``text`` alone.

    Texts that are null or have no letters get ``und`` and 0, as all texts do when nothing was
    learned.  Columns that already have these names are replaced.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = [nearest_language(t, profiles) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.mapInArrow(judge, T.StructType([*kept.schema.fields, *_PREDICTED]))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that profiles are not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text of the ``documents`` table, learned from four fifths of
    them; held_out marks the rest, by which the accuracy can be measured."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.filter(~held_out(F.col("doc_id"))))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
