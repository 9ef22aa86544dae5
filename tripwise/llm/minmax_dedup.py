"""Near-duplicate documents by min-max hashing.

Every permutation of the shingle hashes gives two marks of a text: its lowest and its highest
hash. That halves the permutations to work out, and as the two are drawn from opposite ends,
their mean varies less than two lowest hashes would. Bands of marks bring candidates together
in three steps:

1. Documents with equal shingle sets form a class, which goes on as its smallest ``doc_id``.
2. Classes that share a band, directly or through others, form a candidate group.
3. Within a group, links are confirmed on the full shingle sets. A large group is cut into
   blocks and every pair of blocks is searched as a task of its own.

A pair with similarity 0.8 misses all 64 bands of 6 marks once in 200 million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.session import new_work_dir

BANDS, MARKS_A_BAND = 64, 6
HASHES_AT_ONCE = 1 << 15
BLOCK_SHINGLES = 1 << 18


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, shingle: int = 2) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, with A-Z as a-z.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    names = np.array([*map(xxhash.xxh64_intdigest, words)], np.uint64)
    width = min(shingle, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        hashes = _mix(hashes * np.uint64(0x9E3779B97F4A7C15) + names[k:k + len(hashes)])
    return np.unique(hashes)


def band_keys(sets: list[np.ndarray], bands: int, marks_a_band: int) -> np.ndarray:
    """One row of band keys for each set of hashes; no set is empty.

    A permutation xors a hash with one number and multiplies it by an odd one. The lowest
    hashes make the first half of the bands, the highest the second half.
    """
    half = bands // 2 * marks_a_band
    draw = np.random.default_rng(2)
    flips, factors = draw.integers(0, 1 << 64, (2, half), np.uint64)
    factors |= np.uint64(1)
    marks = np.empty((2, half, len(sets)), np.uint64)
    sizes = np.array([len(s) for s in sets])
    parts = np.flatnonzero(np.diff(np.cumsum(sizes) // HASHES_AT_ONCE, prepend=-1))
    for low, high in zip(parts, [*parts[1:], len(sets)]):
        hashes = np.concatenate(sets[low:high])
        starts = np.cumsum(sizes[low:high]) - sizes[low:high]
        for k in range(half):
            permuted = (hashes ^ flips[k]) * factors[k]
            marks[0, k, low:high] = np.minimum.reduceat(permuted, starts)
            marks[1, k, low:high] = np.maximum.reduceat(permuted, starts)
    keys = np.arange(bands, dtype=np.uint64)[:, None] * np.ones(len(sets), np.uint64)
    for mark in marks.reshape(bands, marks_a_band, -1).transpose(1, 0, 2):
        keys = _mix(keys ^ _mix(mark)) + mark
    return keys.T


def _marks(docs: DataFrame, shingle: int, bands: int, marks_a_band: int) -> DataFrame:
    """``doc_id``, number of shingles, digest of the shingle set and band keys of every row."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t, shingle) for t in batch.column(1).to_pylist()]
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, row in zip(filled, band_keys([sets[i] for i in filled], bands, marks_a_band) if filled else ()):
                keys[i] = row.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of_batches, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect all sets whose likeness is ``percent`` or more.

    Searches breadth first from one set after another, and each time only among the sets not
    yet reached. So a group of copies costs little more than one pass over its sets.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    names = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own, marked, links = names, np.zeros(len(names), bool), []
    rest, queue = np.arange(len(order)), []
    while len(rest):
        if queue:
            i = queue.pop()
        else:
            i, rest, names = rest[0], rest[1:], names[sizes[rest[0]]:]
        mine = own[ends[i] - sizes[i]:ends[i]]
        low = np.searchsorted(sizes[rest] * 100, sizes[i] * percent)
        high = np.searchsorted(sizes[rest] * percent, sizes[i] * 100, "right")
        if low == high:
            continue
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        marked[mine] = True
        last = starts[high] if high < len(rest) else len(names)
        shared = np.add.reduceat(marked[names[starts[low]:last]], starts[low:high] - starts[low], dtype=np.int64)
        marked[mine] = False
        near = np.zeros(len(rest), bool)
        near[low:high] = 100 * shared >= percent * (sizes[i] + sizes[rest[low:high]] - shared)
        if near.any():
            links += [(order[i], order[j]) for j in rest[near]]
            queue += rest[near].tolist()
            names = names[np.repeat(~near, sizes[rest])]
            rest = rest[~near]
    return links


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all classes that share a band key with another."""
    work = new_work_dir(classes.sparkSession, "minmax-bands")
    keys = classes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(
        "first < last").select("key", "first").write.parquet(work)
    shared = classes.sparkSession.read.parquet(work)
    return connected_components(keys.join(shared, "key").select(F.col("first").alias("a"), F.col("node").alias("b")))


def _confirmed_links(groups: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the documents of each group which are alike.

    ``groups`` has ``node``, ``component`` and ``n_shingles``. Only groups of more than
    ``BLOCK_SHINGLES`` shingles are cut into blocks.
    """
    cuts = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("cuts"))
    block = groups.join(cuts, "component").withColumn("block", F.pmod(F.xxhash64("node"), "cuts").cast("int"))
    other = F.explode(F.when(F.col("cuts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("cuts") - 1), F.col("block"))))
    units = block.withColumn("other", other).select(
        "node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirm(unit: pa.Table) -> pa.Table:
        sets = [shingle_hashes(t, shingle) for t in unit["text"].to_pylist()]
        pairs = np.array(linked_sets(sets, percent), np.int64).reshape(-1, 2)
        ids = unit["node"].to_numpy()
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return units.join(texts, "node").groupBy("component", "low", "high").applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int = 2, percent: int = 80, bands: int = BANDS,
                    marks_a_band: int = MARKS_A_BAND) -> DataFrame:
    """Group documents whose sets of distinct shingles are alike, directly or through others.

    Two sets are alike if their intersection has at least ``percent`` % of the size of their
    union. Returns ``doc_id``, ``n_shingles`` (the size of the set) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row with a ``doc_id``, repeated rows included.
    Null texts and texts without words have an empty set and stay alone. Rows without
    ``doc_id`` can't be named and are left out. An id that comes with several texts is
    grouped by each of them.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL")
    work = new_work_dir(spark, "minmax-marks")
    _marks(docs, shingle, bands, marks_a_band).write.parquet(work)
    marks = spark.read.parquet(work)
    classes = marks.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    leaders = marks.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    groups = _candidate_groups(leaders).join(leaders.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    found = connected_components(_confirmed_links(groups, docs, shingle, percent))
    named = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
