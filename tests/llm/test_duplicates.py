"""Duplicate search over texts, lines and vectors, compared with plain loops over small made-up rows."""

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedcraft.llm import exact_dedup, simhash_dedup, vector_dedup
from feedcraft.llm.components import connected_components

DOCS = "doc_id long, text string, digest string"


def groups(items, linked):
    """Smallest item reachable from each by links."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (200, 201), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_within_and_across_deliveries(spark):
    rows = [(1, "a b", "x"), (2, "a  b", "x"), (3, "ab", None), (4, None, "x"), (5, " \n", "x"), (6, "A b", "x"), (7, "", "x")]
    index = exact_dedup.new_index(spark)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(spark.createDataFrame(rows, DOCS), index).collect()}
    assert {i: r.keep_id for i, r in first.items()} == {1: 2, 2: 2, 3: 2, 4: 5, 5: 5, 6: 6, 7: 5}
    assert {i for i, r in first.items() if r.kept} == {2, 5, 6}
    assert first[1].group_size == 3 and bytes(first[1].digest) == hashlib.sha256(b"ab").digest()
    again = exact_dedup.DigestIndex(spark, index.path)  # as a later session would open it
    second = exact_dedup.deduplicate(spark.createDataFrame([(8, "ab", "x"), (9, "new", "x")], DOCS), again).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in second} == {8: (2, False), 9: (9, True)}
    assert exact_dedup.deduplicate(spark.createDataFrame([], DOCS), again).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_whole_texts():
    long = " ".join(random.Random(1).choices("AB cd É x \x1f ef".split(" "), k=3000))
    for text in ("", None, "One", "a B", "a\x0bb\tc  d\n", long):
        assert simhash_dedup.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_fingerprints_link_up_to_three_bits(spark, monkeypatch):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(40)} | {0}
    for base in list(bits)[:25]:
        for distance in (1, 2, 3, 4):
            bits.add(base ^ sum(1 << b for b in rng.sample(range(64), distance)))
    centre = rng.getrandbits(64)  # a crowd in which most pairs differ in two to six bits
    bits |= {centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 3))) for _ in range(150)}
    bits = dict(enumerate(sorted(bits)))
    want = groups(bits, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    rows = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()], "doc_id long, fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash_dedup.near_links(rows)).collect()}
    assert {i: got.get(i, i) for i in bits} == want


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, "same words here now", "x"), (2, "Same words  here now", "x"), (5, None, "x"), (4, " ", None), (9, "other", "x")]
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {2: 2, 3: 2, 4: 4, 5: 4, 9: 9}
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def similar(a, b):
    """Whether the edit distance is at most a fifth of the longer line."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return 5 * row[-1] <= max(len(a), len(b))


def test_lattice_points_are_nearest():
    x = np.random.default_rng(3).normal(size=(300, 8))
    points = vector_dedup.nearest_e8(x) / 2
    whole = points == np.rint(points)
    assert (whole.all(axis=1) | ~whole.any(axis=1)).all() and (points.sum(axis=1) % 2 == 0).all()
    assert (((x - points) ** 2).sum(axis=1) <= 1 + 1e-9).all()  # no point of space is further from the lattice


@pytest.mark.parametrize("root", [5, 0.7])  # the smaller it is, the more blocks a group is dealt to
def test_vector_links_equal_all_pairs(spark, monkeypatch, root):
    monkeypatch.setattr(vector_dedup, "_ROOT", root)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    near = base[rng.integers(0, 12, 120)] + rng.normal(size=(120, 24)) * rng.choice([0.1, 0.25, 0.4], size=(120, 1))
    vectors = np.concatenate([base, near, base[:5], 3 * base[:3]]).tolist()
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, base[0].tolist()]
    labels = [i % 2 for i in range(len(vectors) - 1)] + [None]
    rows = [(i, label, v) for i, (label, v) in enumerate(zip(labels, vectors))]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    unit = np.array(vectors[:-6])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= vector_dedup.THRESHOLD) & np.equal.outer(labels[:-6], labels[:-6])
    np.fill_diagonal(linked, False)
    root = groups(range(len(unit)), lambda a, b: linked[a, b])
    assert [(got[i].n_links, got[i].component_id) for i in range(len(unit))] == [(linked[i].sum(), root[i]) for i in range(len(unit))]
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(len(unit), len(vectors)))
