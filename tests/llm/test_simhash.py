"""Fingerprints and groups match a comparison of all documents."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from panelq.llm import simhash
from panelq.llm.components import components


def groups_of(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_by_its_definition():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b é", "b é d", "é d d")]
    bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A\tb  é\nD d".encode(), 3) == bits
    assert simhash.fingerprint(b"Two words", 3) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


def test_close_fingerprints_all_link(spark):
    rng = random.Random(2)
    prints = []
    for _ in range(25):
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(4)]
    signed = np.array(sorted(set(prints)), np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "point long, first long")
    got = {r.point: r.label for r in components(points, simhash.close_links(points, 3)).collect()}
    want = groups_of({i: p & (2**64 - 1) for i, p in enumerate(signed)}, 3)
    assert got == {p: want[i] for i, p in enumerate(signed)}


def test_copies_and_odd_texts(documents, words):
    text = words(300)
    docs = documents([None, text, "", text, words(300), text + " end", " \t"])
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs, max_bits=6).collect()}
    assert rows == {0: 0, 2: 0, 6: 0, 1: 1, 3: 1, 5: 1, 4: 4}
    kept = simhash.keep_one_per_group(docs.union(docs), max_bits=6)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4] and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chains_have_one_label(spark):
    points = spark.createDataFrame([(i, 1000 - i) for i in range(40)], "point long, first long")
    links = spark.createDataFrame([(i, i + 1) for i in range(29)], "src long, dst long")
    got = {r.point: r.label for r in components(points, links).collect()}
    assert got == {i: 971 if i < 30 else 1000 - i for i in range(40)}
