"""Periodic runs against a direct comparison of every word with the one a period later."""

from __future__ import annotations

import hashlib
import random

import pytest

from tripwise.llm import text_runs


def slow_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(12, 2 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("seed", range(4))
def test_runs_of_random_words(seed, monkeypatch):
    monkeypatch.setattr(text_runs, "PAIRS_AT_ONCE", 200 if seed % 2 else 1 << 20)
    draw = random.Random(seed)
    for _ in range(40):
        texts = []
        for _ in range(draw.randrange(1, 12)):
            words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(80))]
            at, period = draw.randrange(len(words) + 1), draw.randrange(1, 12)
            texts.append(words[:at] + [i % period for i in range(draw.randrange(60))] + words[at:])
        assert text_runs.find_runs(texts) == [slow_runs(t) for t in texts]


def test_report(spark):
    texts = [None, "", " \n", "a  b", "x " * 11, "x " * 12, "s " + "a b c\t" * 5 + "a e", "é ß " * 50_000,
             "a b a b a b a b a b a b " + "c d e f " * 4 + "end"]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "y " * 12, "x", 7)], "doc_id long, text string, runs string, n_runs int")
    got = {r.doc_id: r for r in text_runs.run_report(docs).collect()}
    assert got[None].n_runs == 1 and len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 100_000, 2)] if i == 7 else slow_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        top = min(((-n, s, q) for s, n, q in runs), default=None)
        want = (len(runs), top[1], -top[0], top[2], -1000 * top[0] // top[2]) if top else (0, None, None, None, None)
        assert tuple(got[i])[1:6] == want


def test_empty_table(spark):
    assert text_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
