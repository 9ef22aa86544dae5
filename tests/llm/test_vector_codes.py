"""Codes and codebooks against plain Lloyd rounds that rescan everything."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripwise.llm import vector_codes


def slow_codes(vectors, parts, entries, rounds):
    """``vectors`` are whole-number lists in the order of their ids."""
    width = len(vectors[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else e for m, e in zip(members, book)]
    return [[nearest(v[p], books[p]) for p in range(parts)] for v in cut], books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_equal_full_rescans(spark, rounds):
    draw = random.Random(rounds)
    good = [(i, [draw.choice([-0.5, 0.01, draw.gauss(0, 0.05)]) for _ in range(8)], i % 3 or None) for i in range(300)]
    good[7] = (7, good[3][1], 1)
    bad = [(-1, None, 1), (-2, [math.nan] * 8, 1), (-3, [0.1] * 7 + [None], 1), (-4, [math.inf] + [0.0] * 7, 1), (-5, [], 1)]
    rows = good + bad
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, codes int").repartition(5)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=12, rounds=rounds)
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in good]
    want, want_books = slow_codes(whole, 4, 12, rounds)
    assert books.tolist() == [[list(e) for e in b] for b in want_books]
    got = {r.vec_id: list(zip(r.distances, r.codes)) for r in coded.collect()}
    assert got == {i: want[i] for i in range(300)}
    restored = {r.vec_id: r.restored for r in vector_codes.restore_vectors(coded, books).collect()}
    assert [sum((a * 256 - 0.5 - b) ** 2 for a, b in zip(restored[i], whole[i])) for i in range(300)] == [
        sum(d for d, _ in want[i]) for i in range(300)]


def test_repeated_rows_null_ids_and_few_vectors(spark):
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [-0.5, 0.0])]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2)
    assert sorted((r.vec_id or 0, r.codes, r.distances) for r in coded.collect()) == [
        (0, [2, 2], [0, 0]), (1, [0, 0], [0, 0]), (1, [0, 0], [0, 0])]
    assert books.shape == (2, 3, 1)


def test_empty_table(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress_vectors(table)[0].count() == 0
