"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tripwise.llm import simhash
from tripwise.llm.components import connected_components


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(bits):
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if bin(bits[i] ^ bits[j]).count("1") <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_and_groups(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "One", "one two", "ONE two\tthree", "É b", "é b", "x " * 30_000]
    for _ in range(12):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(400)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(400)] = "changed"
    rows = [(10 + i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[-1], (None, "one", "x", 1)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    bits = [slow_fingerprint(t) for t in texts]
    want = {10 + i: (f"{b:016x}", 10 + g) for i, (b, g) in enumerate(zip(bits, slow_groups(bits)))}
    assert {r[0]: (r[1], r[2]) for r in got} == want
    assert len({g for _, g in want.values()}) < len(want) - 20


def test_trie_walk_finds_every_close_pair():
    draw = np.random.default_rng(3)
    bits = draw.integers(0, 1 << 64, 400, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 2000), np.uint64)
    bits = np.unique(np.concatenate((bits, bits[draw.integers(0, 400, 2000)] ^ flips[0] ^ flips[1] ^ flips[2])))
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    found = {(int(i), int(j)) for a, b in simhash._walk(bits, bits, 0, 0, 3, True) for i, j in zip(a, b)}
    assert found == {(int(i), int(j)) for i, j in np.argwhere(np.triu(near, 1))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {300: 300, 301: 300}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
