"""Source targets against repeated sharing by hand, and rounding against the targets."""

from __future__ import annotations

import math

from tripwise.llm import source_mixing


def shared_targets(sizes):
    """Share the total by weight; cut what exceeds three times the size; share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in open_}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_copies(spark):
    counts = {"b": 600, "a": 900, "é": 40, "z": 3, None: 200, "Z": 700}
    rows = [(n, s, " ".join(["w"] * (1 + n * 7 % 90)), "x")
            for k, (s, c) in enumerate(counts.items()) for n in range(k * 1000, k * 1000 + c)]
    rows += [(9001, "a", None, "x"), (9002, "empty", "", "x"), (None, "b", "one two", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    got = source_mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix_sources(docs).collect()))
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = shared_targets(sizes)
    assert len(set(sizes.values())) == len(sizes)
    source_of = {n: s for s, n in sizes.items()}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.source_size]
        assert abs(r.target - want[source]) < 1e-6 * sum(sizes.values())
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 0.01 * want[source] + 3, source


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mixing.mix_sources(docs).count() == 0


def test_rates_are_an_exponential_tilt_by_size(spark):
    """The multipliers against a plain bisection over all documents; the sizes are far apart."""
    sizes = {"a": [1, 5, 5, 40, 900, 20_000], "b": [10] * 50 + [300] * 9, None: [7, 8, 9]}
    targets = {"a": 0.4, "b": 2.2, None: 3.0}
    sized = spark.createDataFrame([(s, n) for s, all_ in sizes.items() for n in all_], "source string, size long")
    sources = spark.createDataFrame([(s, sum(all_), len(all_), targets[s] * sum(all_)) for s, all_ in sizes.items()],
                                    "source string, source_size long, source_docs long, target double")
    got = {r.source: r.multiplier for r in source_mixing.balanced_multipliers(sized, sources).collect()}
    assert got[None] is None

    def taken(x, all_):
        return sum(n * 3 / (1 + 2 * math.exp(min(700, -x * n))) for n in all_)

    for source in ("a", "b"):
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if taken(middle, sizes[source]) < targets[source] * sum(sizes[source]) else (low, middle)
        total = sum(sizes[source])
        assert abs(taken(got[source], sizes[source]) - targets[source] * total) <= 1e-5 * total
        assert math.isclose(got[source], low, rel_tol=1e-2)


def test_taken_rows_keep_their_columns(spark):
    rows = [(i, "s", "one two three", i, "x") for i in range(20)] + [(None, "s", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies long, mixed_id string")
    got = source_mixing.take_mix(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, rows))
