"""Merkle proofs against trees built in a loop."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from schedkit.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root over ``leaves`` and each leaf's siblings, level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % fanout
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + fanout])))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[g]], fanout) for g in names]
    root, tops = tree([t[0] for t in trees], fanout)
    return sorted((g or "", key or -1, leaf, subroot, root, tuple(proof + top)) for g, (subroot, proofs), top in zip(names, trees, tops)
                  for (key, leaf), proof in zip(groups[g], proofs))


@pytest.mark.parametrize("fanout,block_levels", [(2, 2), (2, 10), (3, 1)])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, block_levels):
    rng = random.Random(9)
    names = {None: 1, "a": 90, "B": 2, "é": 17, "b": 5, "zz": 33}
    rows = [(name, rng.choice([None, *range(500)]), digest(name or "", str(i))) for name, n in names.items() for i in range(n)]
    rows += rows[:1] + rows[5:9]
    table = spark.createDataFrame([(*r, "kept", "x") for r in rows], "lang string, id int, leaf string, place string, root string")
    got = merkle_manifest(table, "lang", "id", fanout, block_levels)
    assert got.columns == ["lang", "id", "place", "leaf", "subroot", "root", "proof"]
    found = got.withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")), "digest": proof_digest(F.col("proof")),
                             "wrong": folded_root(F.sha2("leaf", 256), F.col("proof"))}).collect()
    assert sorted((r.lang or "", -1 if not r.id else r.id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof))
                  for r in found) == expected(rows, fanout)
    assert all(r.folded == r.root != r.wrong and r.place == "kept" for r in found)
    assert all(r.digest == digest(*[x for s in r.proof for x in (s.left, s.right)]) for r in found)


def test_a_single_row_is_its_own_root(spark):
    row = merkle_manifest(spark.createDataFrame([("a", 1, "x")], "lang string, id int, leaf string"), "lang", "id").first()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])


def test_no_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], "lang string, id int, leaf string"), "lang", "id").collect() == []


def test_row_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", "é", 1), (None, "", None), ("-", "0:", 12)], "a string, b string, c int")
    assert [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()] == [
        digest("1:a", "2:é", "1:1"), digest("-", "0:", "-"), digest("1:-", "2:0:", "2:12")]
