"""Column expressions over whole document texts, shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_LENGTH = 256
CHUNK = rf"(?s).{{1,{CHUNK_LENGTH}}}"  # cuts a text into chunks for ``piece``
VALUES_A_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What an associative ``combine`` makes of the integers up to each place of an array.

    A fold copies its growing list for each value, so the array is folded in blocks, and each
    block then takes in the result of those before it.
    """
    def fold(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(
            F.coalesce(combine(F.get(done, F.size(done) - 1), x), x).cast("int"))))

    def joined(blocks: Column) -> Column:
        return let(fold(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(F.transform(
            blocks, lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda x: combine(F.get(ends, i - 1), x))))))

    def in_blocks(array: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(array), F.lit(VALUES_A_BLOCK))
        return let(F.transform(firsts, lambda at: fold(F.slice(array, at, F.lit(VALUES_A_BLOCK)))), joined)

    return let(values, lambda array: F.when(F.size(array) > 0, in_blocks(array)).otherwise(F.array().cast("array<int>")))


def piece(chunks: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text from ``start`` (from 0), read from its chunks only where they lie."""
    first = F.floor(start / CHUNK_LENGTH).cast("int")
    last = F.floor((start + length) / CHUNK_LENGTH).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start % CHUNK_LENGTH + 1, length)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text.

    Splitting at one plain character is much cheaper than at a pattern, so the other white
    space becomes a space first.
    """
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def joined_spans(spans: Column) -> Column:
    """Array of ``(start, kind_rank, end, kind)`` structs as ``kind:start:end,...`` in order."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
