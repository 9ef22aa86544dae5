"""Phrase fingerprints: stable under shifts, equal in any batch, close to the true overlap."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm import phrase_fingerprints as pf


def text(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghino") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def names(data):
    found, starts = pf.FIRST_NAMES[np.frombuffer(data.encode(), np.uint8)], np.array([0])
    for _ in range(pf.LEVELS):
        found, starts = pf.parse(found, starts)
    return found


def test_equal_passages_share_phrases_at_any_offset():
    passage = text(1, 300)
    for front in ("", "x", "something else ", "aaaa" * 9):
        shared = np.isin(names(passage), names(front + passage))
        assert shared[3:].all()


def test_batches_do_not_change_fingerprints():
    texts = [t.encode() for t in ("", "a", "aa", "aaaa" * 5000, "ab", "é" * 9, text(2, 40), "a", text(3, 4000), "")]
    alone = [pf.fingerprint_texts([t])[0] for t in texts]
    assert pf.fingerprint_texts(texts) == alone
    assert alone[1] == alone[7] != alone[2] and set(alone[0]) == {"0"}


def test_likeness_follows_the_overlap(spark):
    a, b = text(4, 900), text(5, 900)
    rows = [(a, a, 1.0), (a, a[:len(a) * 2 // 3] + b[:len(b) // 3], 0.5), (a, b, 0.0), (None, "", 1.0), ("a", None, 0.0)]
    frame = spark.createDataFrame(rows, "a string, b string, want double")
    got = frame.select("want", pf.likeness(pf.fingerprint(F.col("a")), pf.fingerprint(F.col("b"))).alias("x")).collect()
    assert all(abs(r.x - r.want) < 0.15 for r in got), got
    assert frame.limit(0).select(pf.fingerprint(F.col("a"))).count() == 0
