"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Fingerprints are leaves of a binary trie. The join walks pairs of trie nodes of equal depth
together, starting with the root and itself, adds up the bits in which their paths differ
and drops a pair as soon as they differ in too many. Spark holds the top of the trie: each
task gets one top-level node with the fingerprints below it and those of every top-level
node near enough to it, and walks on from there. The more fingerprints there are, the
deeper the top of the trie goes, so that a node stays within a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components

FINGERPRINTS_A_NODE = 1 << 19
LEAST_TOP_BITS = 4
PAIRS_AT_ONCE = 1 << 21
LEAF_PAIRS = 64


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the shingles of a text: bit k is set if over half the shingle hashes set it.

    A-Z become lower case; repeated shingles count each time; a text with fewer words is one
    shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    last = ends[width - 1:]
    first = np.concatenate(([0], ends[:-1] + 1))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    chosen = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(chosen.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def _walk(own: np.ndarray, other: np.ndarray, depth: int, spent: int, budget: int,
          same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``(i in own, j in other)`` whose fingerprints differ in few enough bits.

    Both arrays are sorted and agree on their first ``depth`` bits but for ``spent`` of them.
    A trie node is a range of an array. Pairs of nodes wait on a stack in batches.
    """
    stack = [(depth, np.array([[0, len(own), 0, len(other), spent]], np.int64))]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            stack += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= LEAF_PAIRS) | (depth == 64)
        leaves, sizes = pairs[small], sizes[small]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_AT_ONCE)) + 1
        for part, n in zip(np.split(leaves, cuts), np.split(sizes, cuts)):
            if len(part):
                which = np.repeat(np.arange(len(part)), n)
                place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                width = (part[:, 3] - part[:, 2])[which]
                i, j = part[which, 0] + place // width, part[which, 2] + place % width
                near = np.bitwise_count(own[i] ^ other[j]) <= budget
                if same:
                    near &= i < j
                yield i[near], j[near]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        bit = np.uint64(1 << (63 - depth))
        middles = []
        for side, low, high in ((own, 0, 1), (other, 2, 3)):
            start = side[pairs[:, low]] & ~np.uint64((1 << (64 - depth)) - 1)
            middle = np.searchsorted(side, start | bit)
            middles.append(np.clip(middle, pairs[:, low], pairs[:, high]))
        children = []
        for x, y in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = pairs.copy()
            child[:, 1 - x] = middles[0]
            child[:, 3 - y] = middles[1]
            child[:, 4] += x ^ y
            keep = (child[:, 4] <= budget) & (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3])
            if same:
                keep &= child[:, 0] <= child[:, 2]  # each pair of nodes once
            children.append(child[keep])
        stack.append((depth + 1, np.concatenate(children)))


def _forest(n: int, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The lowest linked index of each of ``n`` fingerprints, without keeping the links."""
    root = np.arange(n)
    for i, j in found:
        while len(i):
            i, j = root[i], root[j]
            apart = i != j
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
            while not np.array_equal(root, up := root[root]):
                root = up
    return root


def link_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one row for each ``fingerprint`` with its smallest ``doc_id``. Links are
    between those ids. Not every close pair gets a link of its own: within a task, a link is
    left out where others already connect its ends, so a dense group of n fingerprints gives
    n - 1 links.
    """
    top_bits = max(LEAST_TOP_BITS, (distinct.count() // FINGERPRINTS_A_NODE).bit_length())
    masks = [sum(1 << b for b in bits) for k in range(min(max_distance, top_bits) + 1)
             for bits in combinations(range(top_bits), k)]
    top = F.shiftrightunsigned("fingerprint", 64 - top_bits).cast("int")
    # Each pair of top-level nodes is a piece of work of its own.
    spread = distinct.select("fingerprint", "doc_id", top.alias("top"), F.explode(
        F.array(*[F.lit(m) for m in masks])).alias("mask")).select(
        "fingerprint", "doc_id", "mask", F.least("top", F.col("top").bitwiseXOR(F.col("mask"))).alias("low"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        bits = group["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(bits)
        bits, ids = bits[order], group["doc_id"].to_numpy()[order]
        mask, low = int(group["mask"].iat[0]), int(group["low"].iat[0])
        cut = np.searchsorted(bits >> np.uint64(64 - top_bits), low, "right") if mask else 0
        own, other = (bits[:cut], bits[cut:]) if mask else (bits, bits)
        found = _walk(own, other, top_bits, bin(mask).count("1"), max_distance, not mask) \
            if len(own) and len(other) else iter(())
        root = _forest(len(bits), ((i, j + cut) for i, j in found))
        linked = np.flatnonzero(root != np.arange(len(bits)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return spread.groupBy("low", "mask").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the group, for every row with a ``doc_id``, repeated rows included. Null
    and empty texts share fingerprint 0. Rows without ``doc_id`` can't be named and are left
    out.
    """
    marks = fingerprints(docs.where("doc_id IS NOT NULL"), shingle).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    found = connected_components(link_fingerprints(distinct, max_distance))
    groups = distinct.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, *, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest ``doc_id``.

    Of repeated rows with that id one stays. Rows without ``doc_id`` all stay.
    """
    groups = near_duplicates(docs, shingle=shingle, max_distance=max_distance)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
