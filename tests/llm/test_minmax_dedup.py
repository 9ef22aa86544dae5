"""Groups of alike documents against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from tripwise.llm import minmax_dedup


def slow_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def slow_groups(texts):
    sets, group = [slow_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def made_texts():
    draw = random.Random(8)
    texts = [None, "", " \t\n", "One", "ONE", "one two", "One  two", "É b", "é b", "y " * 20_000, "y y"]
    for n in (6, 30, 30, 200, 200, 200):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
        for _ in range(25):
            texts.append(" ".join(words))
            copy = list(words)
            for _ in range(draw.randrange(n // 6 + 1)):
                copy[draw.randrange(n)] = f"x{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
            if draw.random() < 0.2:
                words = copy
    return texts


@pytest.mark.parametrize("block", [minmax_dedup.BLOCK_SHINGLES, 900])
def test_groups_equal_those_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(minmax_dedup, "BLOCK_SHINGLES", block)
    texts = made_texts()
    rows = [(10 + i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[-1], (None, "one two", 1, "x")],
                                 "doc_id long, text string, component_id int, digest string")
    got = minmax_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    sets, groups = slow_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        10 + i: (len(s), 10 + g) for i, (s, g) in enumerate(zip(sets, groups))}
    assert 20 < len(set(groups)) < len(texts) - 100


def test_empty_table(spark):
    assert minmax_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
