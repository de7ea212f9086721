import random

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ten"], "bb": ["stra", "gen", "erk", "ol", "int"]}


def _text(rng, lang, count=120):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count))


def test_each_stage_takes_effect(spark, store):
    rng = random.Random(12)
    rows = [(i, _text(rng, "aa" if i % 3 else "bb"), "aa" if i % 3 else "bb", "s", 1) for i in range(60)]
    item = _text(rng, "aa", 30)
    rows += [(100, rows[7][1], "bb", "s", 1),                                   # a copy
             (101, f"{_text(rng, 'aa')} {item} {_text(rng, 'aa')}", None, "s", 1),  # holds a benchmark item
             (102, f"{_text(rng, 'bb')} me@mail.example {_text(rng, 'bb')}", "bb", None, None),  # made-up address
             (103, None, "aa", "s", 1), (104, "12 34 !", "aa", "s", 1), (None, _text(rng, "aa"), None, None, None),
             (5, rows[5][1], "aa", "s", 1),                                     # a repeated row
             (9, _text(rng, "aa"), "aa", "s", 1)]                               # another text under a used id
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{store}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{store}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{store}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, store).write.parquet(f"{store}/{i}")
        docs = spark.read.parquet(f"{store}/{i}")
        assert [(f.name, f.dataType) for f in docs.schema] == [
            (f.name, f.dataType) for f in spark.createDataFrame([], schema).schema]
        kept[name] = sorted((r.doc_id or -1) for r in docs.collect())
    everything = sorted([-1, *range(60), 5, 9, 100, 101, 102])
    assert kept["language"] == sorted([*everything[:1], *(i or -1 for i in range(60)), 5, 9, 100, 101, 102])
    assert kept["near-duplicates"] == sorted([-1, *(i or -1 for i in range(60)), 9, 101, 102])
    assert kept["decontamination"] == kept["personal-data"] == sorted([-1, *(i or -1 for i in range(60)), 9, 102])
    redacted = docs.filter("doc_id = 102").first()
    assert " [EMAIL] " in redacted.text and redacted.n_chars == len(redacted.text)
    packed = corpus_pipeline.run(spark, store)
    assert packed.filter("piece = 0").count() == len(kept["personal-data"])


def test_no_documents(spark, store):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{store}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{store}/benchmark.parquet")
    assert corpus_pipeline.run(spark, store).count() == 0
