"""Periodic runs: stretches of a text in which the same words come round again and again.

Recompression turns the words of many texts into one run-length grammar. Each level first
writes repeats of one symbol as a block, then joins pairs of a "left" and a "right" symbol,
and gives equal blocks and pairs equal names. As that depends on neighbouring symbols only,
equal passages get equal names wherever they stand. How far two places agree is then found by
climbing the levels while their symbols agree and going down again where they stop to.

A run of period q and length 2q or more covers a multiple of q whose word returns q words
later. These pairs of places are the candidates; extending them both ways gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 12
WORDS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 20
LEVELS = 48
RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS_TYPE = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN_TYPE)),
                          T.StructField("collapsed", T.StringType())])


@dataclass
class Level:
    """One level of the grammar, read from left to right."""

    symbols: np.ndarray   # names, equal for equal passages
    repeats: np.ndarray   # how often a symbol stands here in a row, from itself on
    widths: np.ndarray    # words below a symbol
    parents: np.ndarray   # place in the next level
    heads: np.ndarray     # whether a symbol is the first of its parent
    children: np.ndarray  # place of the first symbol below in the level before

    def mirrored(self, above: int, below: int) -> Level:
        """The same level read from right to left; ``above`` and ``below`` are the neighbours' sizes."""
        last = np.append(self.heads[1:], True)
        ends = np.append(self.children[1:], below) - 1
        symbols = self.symbols[::-1]
        return Level(symbols, _repeats(symbols), self.widths[::-1], above - 1 - self.parents[::-1], last[::-1],
                     below - 1 - ends[::-1])


def _repeats(symbols: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    lengths = np.diff(starts, append=len(symbols))
    return np.repeat(starts + lengths, lengths) - np.arange(len(symbols))


def build_grammar(symbols: np.ndarray) -> list[Level]:
    """Compress blocks and pairs in turn. Negative symbols mark the ends of texts and stay alone."""
    widths, children, levels = np.ones(len(symbols), np.int64), np.arange(len(symbols)), []
    ends = int((symbols < 0).sum())
    for number in range(LEVELS):
        repeats = _repeats(symbols)
        if number % 2 == 0:
            heads = np.append(True, symbols[1:] != symbols[:-1])
            second = repeats
        else:
            coin = ((symbols.astype(np.uint64) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            right = (np.bitwise_count(coin) & 1).astype(bool)
            joined = ~right[:-1] & right[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            heads = np.append(True, ~joined)
            second = np.where(np.append(joined, False), np.append(symbols[1:], 0) + 1, 0)
        parents = np.cumsum(heads) - 1
        levels.append(Level(symbols, repeats, widths, parents, heads, children))
        starts = np.flatnonzero(heads)
        if len(starts) <= 2 * ends:
            break
        names = pd.factorize((symbols[starts] << 32) | second[starts])[0]
        widths = np.add.reduceat(widths, starts)
        symbols, children = np.where(symbols[starts] < 0, symbols[starts], names), starts
    levels[-1].heads[:] = False
    return levels


def common_words(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words agree from places ``x`` and ``y`` of the lowest level on."""
    x, y, agreed = x.copy(), y.copy(), np.zeros(len(x), np.int64)

    def advance(level: Level, which: np.ndarray) -> np.ndarray:
        """Step over what agrees; returns those that stepped to new symbols."""
        a, b = x[which], y[which]
        same = level.symbols[a] == level.symbols[b]
        which, a, b = which[same], a[same], b[same]
        steps = np.minimum(level.repeats[a], level.repeats[b])
        agreed[which] += steps * level.widths[a]
        x[which], y[which] = a + steps, b + steps
        return which

    top, climbing = np.zeros(len(x), np.int64), np.arange(len(x))
    for number, level in enumerate(levels):
        top[climbing] = number
        ready, waiting = [], climbing
        while len(waiting):
            up = level.heads[x[waiting]] & level.heads[y[waiting]]
            ready.append(waiting[up])
            waiting = advance(level, waiting[~up])
        climbing = np.concatenate(ready) if ready else climbing
        x[climbing], y[climbing] = level.parents[x[climbing]], level.parents[y[climbing]]
    for number in range(len(levels) - 1, -1, -1):
        here = np.flatnonzero(top >= number)
        moving = here
        while len(moving):
            moving = advance(levels[number], moving)
        if number:
            x[here], y[here] = levels[number].children[x[here]], levels[number].children[y[here]]
    return agreed


def _candidates(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i`` and periods ``q`` with equal words at ``i`` and ``i + q``, ``i`` a multiple of q in its text.

    A run has q (and 12 - q) or more places in a row whose words return, so a neighbour's does, too.
    """
    texts = np.repeat(np.arange(len(sizes)), sizes // 2)
    periods = np.arange(len(texts)) - np.repeat(np.cumsum(sizes // 2) - sizes // 2, sizes // 2) + 1
    counts = (sizes[texts] - 1) // periods
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1):
        n = counts[part]
        q = np.repeat(periods[part], n)
        i = (np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n)) * q + np.repeat(starts[texts[part]], n)
        same = np.flatnonzero(symbols[i] == symbols[i + q])
        i, q = i[same], q[same]
        near = (symbols[i - 1] == symbols[i + q - 1]) | (symbols[i + 1] == symbols[i + q + 1])
        yield i[near], q[near]


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """Rows of start, length and period; of those with equal start and length the one with the least period."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]


def find_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of all runs of each list of words, in order.

    A run is a stretch of words with smallest period q, at least 12 words and 2q words long,
    that neither neighbouring word extends.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    words = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.full(sizes.sum() + len(texts) + 2, -1, np.int64)
    symbols[np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes) + 1] = words
    ends = np.flatnonzero(symbols < 0)
    symbols[ends] = -1 - np.arange(len(ends))
    levels = build_grammar(symbols)
    around = [len(levels[0].symbols)] + [len(level.symbols) for level in levels] + [int(levels[-1].parents[-1]) + 1]
    back = [level.mirrored(around[k + 2], around[k]) for k, level in enumerate(levels)]
    back[-1].heads[:] = False
    found = []
    for i, q in _candidates(symbols, starts, sizes):
        after, before = common_words(levels, i, i + q), common_words(back, len(symbols) - i, len(symbols) - i - q)
        long = (after + before >= q) & (after + before + q >= LEAST_WORDS)
        found.append(_smallest_periods(np.column_stack((i - before, after + before + q, q))[long]))
    found = _smallest_periods(np.concatenate(found)) if found else np.empty((0, 3), np.int64)
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    found[:, 0] -= starts[owner]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = np.lexsort((found[:, 2], found[:, 0], owner))
    for text, run in zip(owner[order].tolist(), found[order].tolist()):
        runs[text].append(tuple(run))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, each run cut to its first period."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0))


@F.arrow_udf(RUNS_TYPE)
def _periodic_runs(texts: pa.Array) -> pa.Array:
    out, group, size = [], [], 0

    def finish() -> None:
        for words, runs in zip(group, find_runs(group)):
            out.append({"n_words": len(words), "collapsed": collapse(words, runs).decode(),
                        "runs": [{"start": s, "length": n, "period": q} for s, n, q in runs]})
        group.clear()

    for text in texts:
        group.append((text.as_py() or "").encode().split())
        size += len(group[-1])
        if size >= WORDS_AT_ONCE:
            finish()
            size = 0
    if group:
        finish()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` text of a text; a null text has no words.

    ``runs`` are structs of ``start`` (the number of its first word, from 0), ``length`` and
    ``period`` in words, ordered by start and period. ``collapsed`` has single spaces between words
    and only the first period of each run.
    """
    return _periodic_runs(text)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs`` (``doc_id``, ``text``), repeated rows included.

    Returns ``doc_id`` and ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli``
    (1000 x length / period) of the longest run, or nulls; and digests of all runs and of the
    collapsed text.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.runs", "f.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).selectExpr(
        "doc_id", "n_runs", "-top.before AS start", "top.length AS length", "-top.shorter AS period",
        "1000 * top.length div -top.shorter AS exponent_milli", "runs_sha256", "collapsed_sha256")
