"""All names, numbers and addresses in these texts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from schedkit.llm import personal_data


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _strict(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m)]


ODD_TEXTS = [
    None, "", "a@b.c_x@d.e.f", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.0004", "+1 (234) 567-8901 23 +1+12345678901",
    "4012 8888-8888 1881 é 4012888888881881x", "😀a@b.co 1.2.3.4", "a.b@c @d.e x@y..z q@w.e.", "1" * 3000 + "@",
    "7" * 9000 + " a@b.c", "a@b.c " * 700, "12.12.12.12@x.y", "x" * 100_000, "@.+%-", "+(((((" * 50]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)

    def number(count):
        return "".join(rng.choices("0123456789", k=count))

    rows = []
    for i in range(1500):
        phone = f"({number(3)}) {number(3)}-{number(4)}"
        # Every hundredth lacks the plus sign; amounts and codes are no personal data.
        rows.append((i, f"call {'' if i % 100 == 0 else '+1 '}{phone} or write me{i}@mail.example "
                        f'total={number(12)} id="{number(9)}"'))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return personal_data.learn_spans(docs), docs


def test_strict_spans_equal_plain_expressions(spark, texts, model):
    found = personal_data.find_personal_data(texts(enumerate(ODD_TEXTS)), model[0]).collect()
    for row in found:
        wanted = _strict(ODD_TEXTS[row.doc_id] or "")
        assert [tuple(s) for s in row.strict_spans] == wanted
        assert set(wanted) <= {tuple(s) for s in row.spans} and row.length == "x"


def test_model_adds_numbers_without_their_plus(model):
    learned, docs = model
    rows = personal_data.find_personal_data(docs, learned).filter("doc_id % 100 = 0").collect()
    added = [[s for s in r.spans if s not in r.strict_spans] for r in rows]
    assert all(len(spans) == 1 and r.text[spans[0].start:spans[0].end].endswith(r.text[15:19])
               for r, spans in zip(rows, added))


def test_secrets_are_learned_from_named_ones(spark):
    """Tokens are accepted by their form, also where no name stands before them; long words are not."""
    rng = random.Random(5)
    rows = []
    for i in range(1_200):
        token = "".join(rng.choices("0123456789abcdef", k=40))
        word = "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(20, 45)))
        rows.append((i, f'{"so" if i % 100 == 0 else "api_token ="} "{token}" and "{word}" stay', token))
    docs = spark.createDataFrame(rows, "doc_id long, text string, token string")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs)).collect()
    secrets = [(r.doc_id, r.text[s.start:s.end] == r.token) for r in found for s in r.spans if s.kind == "secret"]
    right = {doc_id for doc_id, same in secrets if same}
    assert len(right) >= 0.9 * len(rows) and len(right) >= 0.98 * len(secrets)
    assert len([i for i in right if i % 100 == 0]) >= 9
    assert "secret" not in {s.kind for r in found for s in r.strict_spans}


def test_redacted_text(spark, model):
    text = "to a@b.co, 12.12.12.12@x.y and 4012888888881881."
    docs = spark.createDataFrame([(text,), (None,), ("clean",)], "text string")
    found = personal_data.find_personal_data(docs, None)
    rows = found.select(personal_data.redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert [r.text for r in rows] == ["to [EMAIL], [EMAIL] and [CARD].", None, "clean"]


def test_nothing_to_learn_from(spark, texts):
    assert personal_data.learn_spans(texts([(1, "no numbers"), (2, None)])) is None
    assert personal_data.find_personal_data(texts([]), None).count() == 0


def test_threshold_covers_a_line_that_many_texts_copy(spark):
    """A third of the texts hold the same number, which nothing confirms, in the form of the others' phone numbers."""
    rng = random.Random(3)
    rows = []
    for i in range(3_000):
        phone = "555 010 0199" if i % 3 == 0 else f"+1 {rng.randrange(200, 999)} 010 {rng.randrange(1_000, 9_999)}"
        rows.append((i, f'call {phone} at any time of the day, id="{rng.randrange(10 ** 8, 10 ** 9)}"'))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs, sample=600))
    assert found.filter("size(spans) > size(strict_spans)").count() == 0
