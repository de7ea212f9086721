"""Finds and removes personal data: e-mail and IP addresses, card and phone numbers, and secrets such as access tokens.

Strict patterns with checks (parts of an address, Luhn's sum, number of digits) find what certainly has
the form of personal data.  Looser patterns propose further spans, which may overlap; boosted
trees judge these by their format and the words around them.  The trees are learned from the data itself: a
proposed span that a strict pattern confirms is an example, one that none confirms a
counter-example.  Secrets have no strict form: a long run of letters and digits is an example if the text calls it a
token, key or password.  The deciding marks (the plus sign, Luhn's sum, the range of the parts, the name of a
secret) are kept from the trees, which therefore also accept spans that look like personal data without
one of them.  Everything runs as DataFrame expressions, the trees as one arithmetic expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.session import materialize
from schedkit.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
ALL_KINDS = [*KINDS, "secret"]  # only the trees find secrets

# Possessive repeats never step back, and a match starts only where a run of its characters
# does (or where the match before ended), so long runs without a match cost no more than their length.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a strict pattern to match at all.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}

# Proposed spans: anything around an @ or a written-out one, digits in loosely joined groups, and
# long runs without a blank.
_LOOSE = {
    "address": r"(?:\G|(?<![^\s<>,;|]))[^\s<>,;|@]++(?:@|\x20?[\[(]at[\])]\x20?)[^\s<>,;|@]++",
    "number": r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
    "secret": r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}+={0,2}+",
}
_LOOSE_HINT = {"address": r"@|[\[(]at[\])]", "number": r"[0-9](?:[\x20()./-]{0,2}[0-9]){6}",
               "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"}
_FORMS = list(_LOOSE)
# What stands before a run of characters that the text itself calls a secret.
_SECRET_NAME = r"(?i)(token|secret|passw(or)?d|key|auth)[\"']?\x20?[:=]{1,2}\x20?[\"']?$"


def _local(span: Column) -> Column:
    """A proposed span without a leading plus sign and country code."""
    return F.regexp_replace(span["value"], r"^\+[0-9]{1,3}[\x20.-]*", "")


def _count(characters: str):
    return lambda s: F.length(F.regexp_replace(_local(s), f"[^{characters}]", ""))


# What the trees see of a span: its format, and the characters before and after it.
FEATURES = {
    "form": lambda s: s["form"],
    "length": lambda s: F.length(_local(s)),
    "digits": _count("0-9"),
    "dots": _count("."),
    "dashes": _count("/-"),
    "blanks": _count(" "),
    "brackets": _count("()"),
    "letters": _count("A-Za-z"),
    "runs": lambda s: F.length(F.regexp_replace(F.regexp_replace(_local(s), "[0-9]+", "0"), "[^0]+", "a")),
    "dots_after_at": lambda s: F.length(F.regexp_replace(
        F.regexp_extract(s["value"], "@(.*)$", 1), "[^.]", "")),
    "longest_group": lambda s: F.array_max(F.transform(F.split(_local(s), "[^0-9]"), F.length)),
    "glued": lambda s: (s["before"].rlike("[A-Za-z0-9_]$").cast("int")
                        + s["after"].rlike("^[A-Za-z0-9_]").cast("int")),
    "quoted": lambda s: s["before"].rlike("[\"'=/]$"),
    "named": lambda s: F.lower(s["before"]).rlike(
        "(mail|phone|tel|fax|call|mobile|card|visa|contact|host|addr)[^ ]* ?$"),
}
_CONTEXT = 16


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, combine) -> Column:
    """Running totals of an array under ``combine``, in steps that double, so that long arrays
    cost little more than short ones."""
    steps = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda x, i: F.when(i >= step, combine(x, F.get(sums, i - step))).otherwise(x)))


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """All matches of a pattern as an array of (start, end, value), counted in characters.
    A match ends after all matches and all text between matches so far."""
    def placed(found: Column) -> Column:
        lengths = F.transform(found["value"], lambda v, i: F.length(F.get(found["between"], i)) + F.length(v))
        return _let(_let(lengths, lambda n: _running(n, lambda x, y: x + y)), lambda ends: F.transform(
            found["value"], lambda v, i: F.struct(
                (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"))))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                     F.split(text, pattern, -1).alias("between"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(hint), _let(found, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def strict_spans(text: Column) -> Column:
    """Certain personal data: an array of (kind, start, end), by kind and then start."""
    def of_kind(kind: str) -> Column:
        found = _spans(text, _STRICT[kind], _HINT[kind])
        return F.transform(F.filter(found, lambda s: _CHECKS[kind](s["value"])), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(of_kind, KINDS))


def _proposed_spans(text: Column) -> Column:
    """Loosely matched spans with the characters around them."""
    found = F.concat(*[F.transform(_spans(text, _LOOSE[form], _LOOSE_HINT[form]), lambda s: F.struct(
        F.lit(_FORMS.index(form)).alias("form"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].alias("value"))) for form in _FORMS])
    return F.transform(found, lambda s: F.struct(
        s["form"].alias("form"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.substr(text, F.greatest(s["start"] - _CONTEXT, F.lit(0)) + 1,
                 F.least(s["start"], F.lit(_CONTEXT))).alias("before"),
        F.substr(text, s["end"] + 1, F.lit(_CONTEXT)).alias("after")))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _is_secret(span: Column) -> Column:
    return span["form"] == _FORMS.index("secret")


def _features(span: Column) -> list[Column]:
    return [expression(span).cast("double").alias(name) for name, expression in FEATURES.items()]


class SpanModel(NamedTuple):
    """Boosted trees over FEATURES as weighted expressions, and for each form of proposed spans the
    score from which they count."""
    trees: list[tuple[float, list[str]]]
    thresholds: list[float]

    def score(self, features: Column | None = None) -> Column:
        """The trees' sum for the columns named as FEATURES, or for a struct of them."""
        parts = [F.lit(weight) * _tree(list(lines), features) for weight, lines in self.trees]
        return sum(parts[1:], parts[0])

    def accepts(self, features: Column) -> Column:
        least = F.element_at(F.array(*map(F.lit, self.thresholds)), features["form"].cast("int") + 1)
        return self.score(features) >= least


def _tree(lines: list[str], features: Column | None) -> Column:
    """One printed decision tree as nested conditions; ``lines`` is used up."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    number, limit = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    name = list(FEATURES)[int(number)]
    below = _tree(lines, features)
    lines.pop(0)  # Else
    value = F.col(name) if features is None else features[name]
    return F.when(value <= float(limit), below).otherwise(_tree(lines, features))


def learn_spans(docs: DataFrame, sample: int = 20_000, most_unconfirmed: float = 0.02,
                trees: int = 8) -> SpanModel | None:
    """Learns to judge proposed spans.

    The trees are fitted to about ``sample`` spans at most.  Of spans that look the same to them, such as copies of one
    line, the sample holds their share.  Each form's threshold is the lowest score above which at most
    ``most_unconfirmed`` of all its other spans, a fifth or more, are spans that nothing confirms.  None if the texts
    hold no spans of both sorts.
    """
    span = F.col("span")
    overlaps = _overlaps(span, F.col("strict"))
    proposed = materialize(
        docs.select(F.col("text").cast("string")).filter(F.col("text").rlike("|".join(_LOOSE_HINT.values())))
        .select(strict_spans(F.col("text")).alias("strict"), _proposed_spans(F.col("text")).alias("proposed"))
        .select("strict", F.explode("proposed").alias("span")).filter(~(_is_secret(span) & overlaps))
        .select(F.when(_is_secret(span), span["before"].rlike(_SECRET_NAME)).otherwise(overlaps).cast("double").alias("label"),
                *_features(span)), "proposed-spans")
    share = min(0.8, sample / max(proposed.count(), 1))
    alike = proposed.groupBy("label", *FEATURES).agg(F.count("*").alias("spans"))
    # Rounded up or down by chance, so that rare ones are drawn in proportion too.
    chance = F.pmod(F.xxhash64("label", *FEATURES), F.lit(1_000_000)) / 1_000_000
    table = materialize(alike.withColumn("fitted", F.floor(F.col("spans") * share + chance).cast("double")), "span-features")
    train = materialize(table.filter("fitted > 0").coalesce(2), "fitted-spans")
    if train.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7, weightCol="fitted").fit(vectors.transform(train))
    found = SpanModel([(weight, tree.toDebugString.splitlines()[1:])
                       for tree, weight in zip(model.trees, model.treeWeights)], [])
    others = F.col("spans") - F.col("fitted")
    scored = (table.filter(others > 0).groupBy("form", F.round(found.score(), 2).alias("score"))
              .agg(F.sum(others).alias("n"), F.sum(others * (1 - F.col("label"))).alias("unconfirmed"))
              .orderBy(F.desc("score")).collect())
    thresholds = [float("inf")] * len(_FORMS)
    n, unconfirmed = [0.0] * len(_FORMS), [0.0] * len(_FORMS)
    for row in scored:
        form = int(row.form)
        n[form], unconfirmed[form] = n[form] + row.n, unconfirmed[form] + row.unconfirmed
        if unconfirmed[form] <= most_unconfirmed * n[form]:
            thresholds[form] = row.score - 0.005
    return found._replace(thresholds=thresholds)


def _kind(span: Column) -> Column:
    digits = F.length(_digits(span["value"]))
    return (F.when(_is_secret(span), "secret").when(span["value"].rlike(r"@|[\[(]at[\])]"), "email")
            .when(span["value"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(digits >= 13, "card").otherwise("phone"))


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``, arrays of (kind, start, end).

    ``spans`` holds the strict ones and those that the model adds, all by kind in the order of ALL_KINDS and then
    by start; added ones never overlap a strict one.  Null and empty texts have none.
    Columns that already have these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rest = docs.drop("strict_spans", "spans")
    if model is None:
        return rest.withColumn("strict_spans", strict_spans(text)).withColumn("spans", F.col("strict_spans"))
    hint = text.rlike("|".join(_LOOSE_HINT.values()))
    both = _let(strict_spans(text), lambda strict: F.struct(
        strict.alias("strict"),
        F.when(hint, _in_order(F.concat(strict, _added_spans(text, strict, model)))).otherwise(strict).alias("all")))
    name = max([*rest.columns, "found"], key=len) + "_"  # no column has it
    return (rest.withColumn(name, both)
            .withColumns({"strict_spans": F.col(f"`{name}`.strict"), "spans": F.col(f"`{name}`.all")})
            .drop(name))


def _added_spans(text: Column, strict: Column, model: SpanModel) -> Column:
    """Proposed spans that the model accepts and that overlap no strict one."""
    def judged(span: Column) -> Column:
        return _let(F.struct(*_features(span)), model.accepts)

    free = F.filter(_proposed_spans(text), lambda s: ~_overlaps(s, strict))
    return F.transform(F.filter(free, judged), lambda s: F.struct(
        _kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _in_order(spans: Column) -> Column:
    placed = F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, ALL_KINDS)), s["kind"]).alias("place"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(placed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of spans that overlap, the
    first (the longest of those that start together) is named and the rest goes with it."""
    def replaced(sorted_spans: Column) -> Column:
        reach = _running(F.transform(sorted_spans, lambda s: s["end"]), F.greatest)
        return _let(F.concat(F.array(F.lit(0)), reach), lambda ends: F.concat(
            F.array_join(F.transform(sorted_spans, lambda s, i: F.when(
                (s["start"] >= F.get(ends, i)), F.concat(
                    F.substr(text, F.get(ends, i) + 1, s["start"] - F.get(ends, i)),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")), ""),
            F.substr(text, F.element_at(ends, -1) + 1, F.length(text))))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("longest_first"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, _let(by_start, replaced)).otherwise(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each text of the ``documents`` table: how many strict spans of each kind, a digest
    of them, and all spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("strict_spans")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
