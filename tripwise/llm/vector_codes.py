"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by Lloyd's rounds on whole numbers, so results are exact and do not
depend on how Spark deals the rows. A round stores every part's entry and exact distance. The
next one compares a part whose entry stayed where it was with the moved entries only; all
other parts look at every entry again. Ties go to the entry with the lower number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import new_work_dir

SCALE = 256
LARGEST = 1 << 27
NUMBERS_AT_ONCE = 1 << 20


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``whole``, the vector as whole numbers ``floor(256 * x)``, and drop unusable rows.

    Unusable are null and empty vectors, those with a null, NaN or infinite component or one
    beyond 524,288 in size, whose squares a long can't hold.
    """
    x = F.col(column).cast("array<double>")
    fits = F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST / SCALE, F.lit(False)))
    return vectors.where(fits & (F.size(x) > 0)).withColumn(
        "whole", F.transform(x, lambda v: F.floor(v * SCALE).cast("int")))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of every point; the first of equals."""
    codes, least = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    step = max(1, NUMBERS_AT_ONCE // len(entries))
    for low in range(0, len(points), step):
        distance = np.zeros((len(points[low:low + step]), len(entries)), np.int64)
        for mine, theirs in zip(points[low:low + step].T, entries.T):
            distance += (mine[:, None] - theirs) ** 2
        codes[low:low + step] = distance.argmin(axis=1)
        least[low:low + step] = distance.min(axis=1)
    return codes, least


def reassign(points: np.ndarray, codes: np.ndarray, least: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for points whose nearest entry was known before the ``moved`` entries moved."""
    codes, least = codes.copy(), least.copy()
    stale = moved[codes]
    codes[stale], least[stale] = nearest(points[stale], entries)
    active, fixed = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(fixed):
        rival, distance = nearest(points[fixed], entries[active])
        rival = active[rival]
        wins = (distance < least[fixed]) | ((distance == least[fixed]) & (rival < codes[fixed]))
        codes[fixed[wins]], least[fixed[wins]] = rival[wins], distance[wins]
    return codes, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """Set ``codes`` and ``distances`` of all rows; ``moved`` is None in the first round."""
    parts, width = len(books), books.shape[2]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["whole"]).reshape(-1, parts, width)
            known = None if moved is None else (_matrix(batch["codes"]), _matrix(batch["distances"]))
            found = np.empty((2, len(points), parts), np.int64)
            for p in range(parts):
                found[:, :, p] = nearest(points[:, p], books[p]) if known is None else \
                    reassign(points[:, p], known[0][:, p], known[1][:, p], books[p], moved[p])
            steps = pa.array(np.arange(len(points) + 1, dtype=np.int32) * parts)
            lists = [pa.ListArray.from_arrays(steps, pa.array(f.ravel().astype(kind)))
                     for f, kind in zip(found, (np.int32, np.int64))]
            kept = [c for c in batch.schema.names if c not in ("codes", "distances")]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + lists, names=[*kept, "codes", "distances"])

    kept = rows.drop("codes", "distances")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInArrow(of_batches, f"{fields}, codes array<int>, distances array<bigint>")


def _mean_entries(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floor of its parts' mean; entries without parts stay.

    A task sends one row for each entry it meets, so the driver gets one sum an entry.
    """
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            places = _matrix(batch["codes"]) + np.arange(parts) * entries
            points = _matrix(batch["whole"]).reshape(-1, width)
            np.add.at(total, places.ravel(), np.column_stack((points, np.ones(len(points), np.int64))))
        met = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met].tolist(), pa.list_(pa.int64()))],
                                         names=["place", "sums"])

    each = [F.sum(F.col("sums")[d]).alias(str(d)) for d in range(width + 1)]
    found = rows.select("whole", "codes").mapInArrow(sums, "place long, sums array<bigint>").groupBy("place").agg(*each)
    books = books.copy()
    for place, *total, count in found.collect():
        books[place // entries, place % entries] = [t // count for t in total]
    return books


def compress_vectors(vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2,
                     id_column: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and code each of them.

    Vectors are cut into ``parts`` equal parts. The vectors with the ``entries`` smallest ids
    start the codebooks; equal ids come in the order of their vectors, null ids last. Returns

    * the usable rows of ``vectors`` (see ``whole_vectors``) without the vector, repeated rows
      included, with ``codes`` (an entry number a part) and ``distances`` (squared, from the
      whole-number vector), and
    * the codebooks, an array of shape (parts, entries, length of a part).

    Vectors that differ in length from the first are left out. Input columns called ``whole``,
    ``codes`` or ``distances`` are replaced. A table without usable vectors gives no rows.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    usable = whole_vectors(vectors.drop("codes", "distances"), column)
    if column != "whole":
        usable = usable.drop(column)
    first = [r.whole for r in usable.select(id_column, "whole").orderBy(
        F.col(id_column).asc_nulls_last(), "whole").limit(entries).collect()]
    if not first:
        return usable.drop("whole").selectExpr("*", "array(0) AS codes", "array(0L) AS distances"), np.empty((parts, 0, 0))
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == length], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    rows, moved = usable.where(F.size("whole") == length), None
    for number in range(rounds + 1):
        _assign(rows, books, moved).write.parquet(f"{work}/{number}")
        rows = spark.read.parquet(f"{work}/{number}")
        if number < rounds:
            before, books = books, _mean_entries(rows, books)
            moved = (before != books).any(axis=2)
    return rows.drop("whole"), books


def restore_vectors(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``restored``, the vector that the codes stand for."""
    table = F.lit((books + 0.5).astype(float).ravel().tolist())
    entries, width = books.shape[1:]
    places = F.flatten(F.transform("codes", lambda c, p: F.sequence(
        (p * entries + c) * width, (p * entries + c + 1) * width - 1)))
    return coded.withColumn("restored", F.transform(places, lambda i: F.get(table, i) / SCALE))
