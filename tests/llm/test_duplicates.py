import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from schedkit.llm import embedding_duplicates, simhash
from schedkit.llm.components import connected_components


def _least_reachable(nodes, linked):
    """Component of each node, by following links one by one."""
    found = {}
    for node in sorted(nodes):
        if node in found:
            continue
        found[node], left = node, [node]
        while left:
            for other in linked(left.pop()):
                if other not in found:
                    found[other] = node
                    left.append(other)
    return found


def test_components_of_chains_stars_and_odd_rows(spark):
    links = ([(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)]
             + [(7, 7), (159, 300), (300, 159), (None, 5), (5, None), (500, 500)])
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == (
        {i: 1 for i in range(1, 41)} | {i: 100 for i in [*range(100, 160), 300]} | {500: 500})
    assert len(rows) == 40 + 61 + 1
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_one_shingle_is_its_hash():
    assert simhash.fingerprint(b"One  TWO\nthree") == xxh64_intdigest(b"one two three", 42)
    assert simhash.fingerprint(b" \t\n") == simhash.fingerprint(b"") == 0


def test_fingerprint_bits_are_those_of_the_majority():
    words = [f"w{i % 11}" for i in range(700)]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(697)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words).encode()) == wanted


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_close_fingerprints_equal_brute_force(spark, max_bits):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):  # a chain of small changes
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    for i in range(40):  # many in one bucket
        values.add(12345 << 32 | 1 << i % 32 | 1 << (i * 7) % 32)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    found = {r.node: r.component for r in connected_components(links).collect()}

    def apart(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count()

    wanted = _least_reachable(signed, lambda a: [b for b in signed if apart(a, b) <= max_bits])
    assert {v: found.get(v, v) for v in signed} == wanted


def test_documents_without_words_are_one_group(spark, texts):
    rows = simhash.near_duplicates(texts([(4, None), (2, ""), (9, " \n"), (5, "a b c d e"), (6, "A b  c d e"),
                                          (6, "A b  c d e"), (None, "a b c d e"), (7, "x " * 50_000)])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [
        (-1, 5), (2, 2), (4, 2), (5, 5), (6, 5), (6, 5), (7, 7), (9, 2)]
    assert simhash.near_duplicates(texts([])).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        near = rows[rng.integers(len(rows))][1] if rows and i % 2 else rng.standard_normal(16)
        rows.append((i, [float(np.float32(x)) for x in np.array(near) + rng.normal(0, 0.12, 16)], int(i % 3)))
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(30)]  # equal vectors
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[5][1], None),
           (904, [None] + [1.0] * 15, 1), (905, [float("inf")] * 16, 1), (906, [], 1), (907, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, links string")
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(table, block_rows=60).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    component = _least_reachable(unit, links.get)
    for i in unit:
        assert (found[i].n_links, found[i].component_id) == (len(links[i]), component[i])
        assert found[i].kept == (component[i] == i)
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_large_blocks_find_pairs_at_the_limit():
    """8,000 pairs just above the least cosine, in blocks so large that only a part is near each run of queries."""
    rng = np.random.default_rng(8)
    missed = 0
    for _ in range(4):
        a, noise = rng.standard_normal((2, 2000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        noise -= np.einsum("ij,ij->i", a, noise)[:, None] * a
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        b = 0.9305 * a + np.sqrt(1 - 0.9305 ** 2) * noise
        found = {(x, y) for i, j in embedding_duplicates._close_pairs(a, b, False, 0.93, 24, 2.5, 0.9999) for x, y in zip(i, j)}
        missed += sum((i, i) not in found for i in range(2000))
    assert missed <= 4
