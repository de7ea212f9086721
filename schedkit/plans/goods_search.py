"""Suggests schedule codes for free-text descriptions of goods.

The codes' words form an inverted index.  Rare words weigh more: a word weighs the logarithm of how many codes
there are for each one that has it.  A code scores the weight of the words it shares with the description,
out of the weight of all words that either has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedkit.functions.text import distinct_words
from schedkit.session import materialize

# Pairs of a description's word and a code that has it, for each task that adds them up.
PAIRS_A_TASK = 1_000_000
# Entries (word, set of words) up to which an index is sent to every task; that of a schedule has some 100,000.
BROADCAST_ENTRIES = 2_000_000


def _shared_weights(words: DataFrame, index: DataFrame, pairs_a_task: int = PAIRS_A_TASK,
                    broadcast_entries: int = BROADCAST_ENTRIES) -> DataFrame:
    """description, set, shared, set_weight: the weight of the words that a description shares with each set.

    Descriptions are dealt out to as many tasks as there are pairs to add up, so a task's memory does not grow with
    the number of descriptions.
    """
    asked = words.groupBy("word").agg(F.count("*").alias("asked"))
    listed = index.groupBy("word").agg(F.count("*").alias("listed"))
    pairs, entries = asked.join(listed, "word", "right").agg(F.sum(F.col("asked") * F.col("listed")), F.sum("listed")).first()
    tasks = (pairs or 0) // pairs_a_task + 1
    if (entries or 0) <= broadcast_entries:
        met = words.repartition(tasks, "description").join(F.broadcast(index), "word")
    else:
        met = words.join(index, "word").repartition(tasks, "description")
    return met.groupBy("description", "set").agg(F.sum("weight").alias("shared"), F.first("set_weight").alias("set_weight"))


def suggest_codes(descriptions: DataFrame, codes: DataFrame, most: int = 5) -> DataFrame:
    """``descriptions`` (any columns, one of them ``description``) with their ``most`` best codes:
    rank (from 1), reference_number, score.

    ``codes``: reference_number, commodity_name, goods, one row a code.  Scores are rounded to six decimals; only those
    above 0 count, ties go to the smaller number.  Words that no code has are ignored; case, order and repeats of words do
    not matter.  NULL descriptions, and those that match nothing, give no rows.

    Codes with the same words score the same and are compared as one; so are equal descriptions.  The index is as
    small as the schedule: as long as it can be broadcast, a description is scored in one task.
    """
    worded = codes.select("reference_number", distinct_words("commodity_name", "goods").alias("words"))
    total = codes.count()
    # Of codes with the same words only the first few can be suggested.
    sets = materialize(worded.groupBy("words").agg(
        F.count("*").alias("n"), F.slice(F.sort_array(F.collect_list("reference_number")), 1, most).alias("members")), "word-sets")
    entries = sets.select(F.element_at("members", 1).alias("set"), "n", F.explode("words").alias("word"))
    weights = materialize(entries.groupBy("word").agg(F.log(F.lit(total) / F.sum("n")).alias("weight")), "word-weights")
    index = entries.join(weights, "word")
    heavy = index.groupBy("set").agg(F.sum("weight").alias("set_weight"))
    index = materialize(index.join(heavy, "set").select("word", "weight", "set", "set_weight"), "word-index")

    texts = descriptions.select("description").where(F.col("description").isNotNull()).distinct()
    words = texts.select("description", F.explode(distinct_words("description")).alias("word"))
    known = words.join(weights, "word")
    own = known.groupBy("description").agg(F.sum("weight").alias("own_weight"))
    shared = _shared_weights(words, index)
    score = F.round(F.col("shared") / (F.col("own_weight") + F.col("set_weight") - F.col("shared")), 6)
    scored = shared.join(own, "description").withColumn("score", score).where(F.col("score") > 0)
    # First the best sets, so that few rows carry their members.
    best_sets = Window.partitionBy("description").orderBy(F.desc("score"), "set")
    best_codes = Window.partitionBy("description").orderBy(F.desc("score"), "reference_number")
    found = (scored.withColumn("place", F.row_number().over(best_sets)).where(F.col("place") <= most)
             .join(sets.select(F.element_at("members", 1).alias("set"), "members"), "set")
             .select("description", "score", F.explode("members").alias("reference_number"))
             .withColumn("rank", F.row_number().over(best_codes)).where(F.col("rank") <= most))
    return descriptions.join(found, "description").select(*descriptions.columns, "rank", "reference_number", "score")
