"""Suggested codes against scores of all codes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from schedkit.plans.goods_search import _shared_weights, suggest_codes

WORDS = "maize oats fresh dried other of for the pumps valves steel copper frozen live horses mules".split()


def test_equals_the_scores_of_all_codes(spark):
    rng = random.Random(5)
    texts = [" ".join(["other"] + rng.choices(WORDS, k=rng.randint(0, 4))) for _ in range(70)]
    codes = [(n, rng.choice(texts), None) for n in rng.sample(range(10_000), 150)] + [(1, None, None)]
    asked = [*(" ".join(rng.choices([*WORDS, "Unknown", "MAIZE,"], k=rng.randint(1, 6))) for _ in range(60)), None, "", "unknown", "Other", "other"]
    got = suggest_codes(spark.createDataFrame(list(enumerate(asked)), "line int, description string"),
                        spark.createDataFrame(codes, "reference_number int, commodity_name string, goods string")).collect()
    listed = {n: set((text or "").split()) for n, text, _ in codes}
    weight = {w: math.log(len(codes) / n) for w in WORDS if (n := sum(w in words for words in listed.values()))}
    want = {}
    for line, text in enumerate(asked):
        words = {w for w in (text or "").lower().replace(",", "").split() if w in weight}
        scores = []
        for n, own in listed.items():
            either = sum(weight[w] for w in words | own)
            score = round(sum(weight[w] for w in words & own) / either, 6) if either else 0
            if score > 0:
                scores.append((-score, n))
        want |= {(line, rank): (n, -score) for rank, (score, n) in enumerate(sorted(scores)[:5], start=1)}
    found = {(r.line, r["rank"]): (r.reference_number, r.score) for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    assert all(found[k][0] == want[k][0] and abs(found[k][1] - want[k][1]) < 2e-6 for k in want)


@pytest.mark.parametrize("broadcast_entries", [100, 0])
def test_descriptions_are_added_up_in_tasks_of_bounded_size(spark, broadcast_entries):
    words = spark.range(400).select(F.col("id").cast("string").alias("description"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("word"))
    index = spark.createDataFrame([(w, n, 1.5, 3.0) for n in range(10) for w in "ab"], "word string, set int, weight double, set_weight double")
    shared = _shared_weights(words, index, 1_000, broadcast_entries).withColumn("task", F.spark_partition_id()).collect()
    assert len(shared) == 4_000 and {r.shared for r in shared} == {3.0}
    tasks = {}
    for r in shared:
        tasks.setdefault(r.task, []).append(r.description)
    assert len({d for found in tasks.values() for d in found}) == 400 and max(map(len, tasks.values())) < 1_000
