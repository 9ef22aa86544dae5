"""Fingerprints of texts by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases: neighbouring symbols are compared
bit by bit, the place and value of their lowest different bit make a small label, and after
a few rounds phrases start where labels are lowest. The cuts depend only on the symbols
close by, so equal passages are cut alike wherever they stand. Each phrase gets a name, the
names are the symbols of the next level, and so on. A fingerprint samples the names of the
third level, phrases of a few words each.

Null texts count as empty. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

LEVELS = 3
BINS = 128
BYTES_AT_ONCE = 1 << 18
SPREAD, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
FIRST_NAMES = (np.arange(1, 257, dtype=np.uint64) * SPREAD) ^ ((np.arange(1, 257, dtype=np.uint64) * STIR) >> np.uint64(29))


def toss(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from the one before, plus its value."""
    differ = symbols ^ before
    place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    return 2 * place + ((symbols >> place.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)


SMALL = np.arange(130, dtype=np.uint64)
TOSSED = toss(*np.broadcast_arrays(SMALL[:, None], SMALL[None, :])).ravel()


def parse(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the phrase names of all texts, and where each text starts among them.

    ``names`` are the symbols of several texts one after another, ``starts`` the first symbol
    of each; no text is empty. Runs of one symbol become a single symbol first.
    """
    first = np.zeros(len(names), bool)
    first[starts] = True
    kept = np.flatnonzero(first | np.concatenate(([True], names[1:] != names[:-1])))
    lengths = np.diff(kept, append=len(names)).astype(np.uint64)
    names = names[kept] + (lengths - np.uint64(1)) * STIR
    starts = np.searchsorted(kept, starts)

    before = np.concatenate((names[:1], names[:-1]))
    before[starts] = ~names[starts]
    labels = toss(names, before)
    for _ in range(2):
        previous = np.concatenate((labels[:1], labels[:-1]))
        previous[starts] = 129
        labels = TOSSED[labels.astype(np.int64) * len(SMALL) + previous]
    left = np.concatenate((labels[:1], labels[:-1]))
    right = np.concatenate((labels[1:], labels[-1:]))
    right[starts[1:] - 1] = 255
    cut = (labels < left) & (labels <= right)
    cut[starts] = True

    phrases = np.flatnonzero(cut)
    place = (np.arange(len(names)) - np.repeat(phrases, np.diff(phrases, append=len(names)))).astype(np.uint64)
    mixed = (names + (place + np.uint64(1)) * SPREAD) * STIR
    mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
    total = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), phrases)
    return total ^ (total >> np.uint64(31)), np.searchsorted(phrases, starts)


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """Hex fingerprints: in each of ``BINS`` bins, 8 bits of the lowest name, or 0 for none."""
    lowest = np.full(len(texts) * BINS, np.iinfo(np.uint64).max, np.uint64)
    filled = [i for i, text in enumerate(texts) if text]
    if filled:
        names = FIRST_NAMES[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.array([len(texts[i]) for i in filled])
        starts = np.cumsum(sizes) - sizes
        for _ in range(LEVELS):
            names, starts = parse(names, starts)
        owner = np.repeat(filled, np.diff(starts, append=len(names)))
        np.minimum.at(lowest, owner * BINS + (names % np.uint64(BINS)).astype(np.int64), names >> np.uint64(8))
    marks = np.where(lowest == np.iinfo(np.uint64).max, 0, 1 + lowest % np.uint64(255)).astype(np.uint8)
    return [row.tobytes().hex() for row in marks.reshape(-1, BINS)]


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    out, group, size = [], [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size >= BYTES_AT_ONCE:
            out += fingerprint_texts(group)
            group, size = [], 0
    return pd.Series(out + fingerprint_texts(group))


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, BINS) for x in (left, right))
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    return pd.Series(np.where(used == 0, 1.0, same / np.maximum(used, 1)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``2 * BINS`` hex digits."""
    return _fingerprint(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, from 0 to 1."""
    return _likeness(left, right)
