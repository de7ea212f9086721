"""Language, likeness to good texts, and the reputation of hosts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schedkit.llm import language, language_model, url_filter
from schedkit.llm.tokens import read_tokenizer_file, shared_tokenizer

# Syllables of three made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["stra", "gen", "üft", "erk"], "cc": ["жи", "до", "ко", "на"]}


def _words(rng, syllables, count):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def languages():
    rng = random.Random(5)
    return [(_words(rng, s, rng.randint(3, 80)), lang) for lang, s in SYLLABLES.items() for _ in range(60)]


def test_held_out_texts_get_their_language(spark, languages):
    train = spark.createDataFrame([*languages[::2], (None, "aa"), ("some text", None), ("12 !", "bb")],
                                  "text string, lang string")
    profiles = language.learn_profiles(train)
    assert profiles.languages == ["aa", "bb", "cc"]
    tests = [*languages[1::2], (None, "und"), ("", "und"), ("12 — !?", "und"), (languages[1][0] * 500, "aa")]
    table = spark.createDataFrame([(*t, 0.5, "x") for t in tests], "text string, lang string, score double, other string")
    rows = language.identify(table, profiles).collect()
    assert len(rows) == len(tests)
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 and r.other == "x" and (r.lang_pred != "und" or r.score == 0) for r in rows)


def test_profile_holds_the_most_frequent_sequences(spark):
    profiles = language.learn_profiles(spark.createDataFrame([("Ab ab b", "x")], "text string, lang string"), size=4)
    ranked = profiles.grams[np.argsort(profiles.ranks[0])].tolist()
    # "b" and "b " stand three times; of those that stand twice, "a" and " a" come first.
    assert ranked == [98, 98 << 21 | 32, 97, 32 << 21 | 97]


def test_nothing_learned(spark, languages):
    profiles = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert language.nearest_language("any text", profiles) == ("und", 0.0)


def test_texts_like_the_target_score_lower(spark, tokenizer_path):
    rng = random.Random(8)
    good = [(i, _words(rng, SYLLABLES["aa"], 60)) for i in range(80)]
    other = [(100 + i, _words(rng, SYLLABLES["bb"], 60)) for i in range(80)]
    odd = [(300, None), (301, ""), (302, "ka " * 20_000), (None, "kalo miru"), (80, good[0][1]), (80, good[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in good + other + odd], "doc_id long, text string, target int")
    targets = spark.createDataFrame([(i,) for i in [*range(0, 80, 2), 0, None, 999]], "doc_id long")
    rows = language_model.score_documents(docs, targets, tokenizer_path).collect()
    assert len(rows) == len(good + other + odd)
    score = {r.doc_id: r.score for r in rows}
    assert max(score[i] for i in range(1, 80, 2)) < min(score[i] for i in range(100, 180))
    assert {r.n_tokens for r in rows if r.doc_id in (300, 301)} == {1}
    assert all(np.isfinite([r.score, r.target_loss, r.background_loss]).all() for r in rows)
    assert language_model.score_documents(docs.limit(0), targets, tokenizer_path).count() == 0


@pytest.mark.parametrize("block_tokens", [2_000_000, 20_000])
def test_losses_follow_from_exact_pair_counts(spark, tokenizer_path, block_tokens):
    """Texts of random words, so that there are many distinct pairs and most are rare."""
    rng = np.random.default_rng(9)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"])
    texts = [" ".join(rng.choice(words, 3_000)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    targets = spark.createDataFrame([(i,) for i in range(0, 400, 4)], "doc_id long")
    rows = language_model.score_documents(docs, targets, tokenizer_path, block_tokens=block_tokens).collect()
    ids, sizes = shared_tokenizer(read_tokenizer_file(tokenizer_path)).encode(pa.array(texts))
    token = np.insert(ids, np.cumsum(sizes), 2).astype(np.int64)
    text = np.repeat(np.arange(400), sizes + 1)
    before = np.where(np.diff(text, prepend=-1) > 0, 2, np.roll(token, 1))
    wanted = []
    for used in (text % 4 == 0, text >= 0):
        single = np.bincount(token[used], minlength=50_257)
        pairs, count = np.unique(before[used] << 32 | token[used], return_counts=True)
        at = np.minimum(np.searchsorted(pairs, before << 32 | token), len(pairs) - 1)
        seen = np.where(pairs[at] == before << 32 | token, count[at], 0)
        share = (single[token] + 1) / (single.sum() + 50_257)
        wanted.append(np.bincount(text, -np.log((seen + 50 * share) / (single[before] + 50))) / (sizes + 1))
    found = np.array([(r.target_loss, r.background_loss) for r in sorted(rows)]).T
    assert len(rows) == 400 and np.allclose(found, wanted, rtol=1e-9)


RULES = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "shop.org", "/ads/"),
         url_filter.Rule("block", "bad.net", "/x/"), url_filter.Rule("allow", "good.net", "/fine/")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://Shop.ORG/ads/1?q=/x", "shop.org", "/ads/1", "shop.org/ads/", "block"),
    ("http://m.shop.org/a", "m.shop.org", "/a", "org/", "allow"),
    ("http://myshop.org/ads/", "myshop.org", "/ads/", "org/", "allow"),
    ("http://shop.org", "shop.org", "", None, "allow"),
    ("a://b.net?c://d/e", "b.net", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://bad.net/other", "bad.net", "/other", None, "block"),
    ("http://good.net/other", "good.net", "/other", None, "allow"),
])
def test_rules_and_reputation(judged, url, host, path, rule, verdict):
    assert judged[url] == (host, path, rule, verdict)


@pytest.fixture(scope="module")
def judged(spark):
    urls = ["http://Shop.ORG/ads/1?q=/x", "http://m.shop.org/a", "http://myshop.org/ads/", "http://shop.org",
            "a://b.net?c://d/e", "no scheme", None, "http://bad.net/other", "http://good.net/other"]
    urls += [f"http://bad.net/x/{i}" for i in range(200)] + [f"http://good.net/fine/{i}" for i in range(300)]
    pages = spark.createDataFrame([(u, "x", "kept") for u in urls], "url string, verdict string, host_is_bad string")
    rows = url_filter.judge_urls(pages, RULES).collect()
    assert len(rows) == len(urls) and {r.host_is_bad for r in rows} == {"kept"}
    return {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_shares_of_small_hosts_lean_on_their_domain(spark):
    pages = ([(f"{i}.spam.com", j > 1) for i in range(30) for j in range(20)] + [("c.spam.com", None)]
             + [(f"{i}.fine.com", j < 2) for i in range(30) for j in range(20)] + [("e.fine.com", True)]
             + [("f.co.uk", False)] * 50)
    share = {r.host: r.bad_share for r in url_filter.host_reputation(
        spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert share["c.spam.com"] > 0.8 and 0.1 < share["e.fine.com"] < 0.3
    assert share["f.co.uk"] < 0.05
    assert url_filter.host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_registered_domain(spark):
    hosts = {"a.b.example.com": "example.com", "x.example.co.uk": "example.co.uk", "example.com:8080": "example.com",
             "u@www.example.org": "example.org", "10.0.0.1": "10.0.0.1", "localhost": "localhost", "": "",
             "co.uk": "co.uk"}
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = {r.host: r.d for r in table.select("host", url_filter.registered_domain(table.host).alias("d")).collect()}
    assert found == hosts


def test_chance_equals_the_beta_distribution(spark):
    """Against shares drawn from the same distributions."""
    rng = np.random.default_rng(2)
    cases = [(0.03, 0.2), (0.5, 0.5), (1.0, 1.0), (3.0, 1.5), (40.0, 31.0), (900.0, 905.0), (5e6, 5.004e6), (2.0, 1e-4)]
    for share in (0.3, 0.5):
        got = spark.createDataFrame(cases, "bad double, good double").select(
            url_filter.chance_above(share, F.col("bad"), F.col("good"))).collect()
        want = [np.mean(rng.beta(a, b, 400_000) > share) for a, b in cases]
        assert np.abs(np.array([r[0] for r in got]) - want).max() < 0.015


def test_reputation_tells_held_out_pages(spark):
    """Hosts with a known share of bad pages; half of each host's pages are labelled, the others are judged."""
    rng = random.Random(4)
    shares = {f"{i}.d{i % 9}.com": (0.97 if i % 9 < 3 else 0.03) for i in range(120)}
    pages = [(host, rng.random() < bad, rng.random() < 0.5) for host, bad in shares.items() for _ in range(rng.choice([1, 4, 30]))]
    known = spark.createDataFrame([(h, bad if seen else None) for h, bad, seen in pages], "host string, bad boolean")
    blocked = {r.host for r in url_filter.host_reputation(known).filter("chance_bad >= 0.95").collect()}
    hidden = [(bad, host in blocked) for host, bad, seen in pages if not seen]
    right = sum(bad and block for bad, block in hidden)
    assert right / sum(block for _, block in hidden) > 0.9 and right / sum(bad for bad, _ in hidden) > 0.8


def test_a_suffix_without_labels_stays_uncertain(spark):
    """All labelled hosts are bad and alike, but none of them is an org."""
    pages = [(f"{i}.a{i % 5}.net", True) for i in range(200)] + [(f"{i}.b.com", False) for i in range(20)] + [("x.org", None), ("new.a1.net", None)]
    chance = {r.host: r.chance_bad for r in url_filter.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert chance["x.org"] < 0.95 < chance["new.a1.net"]
