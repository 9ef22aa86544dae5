"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

The distinct words of the corpus are encoded once, as a relational lattice: each word is
exploded into its substrings of bounded length, an equi-join with the piece table keeps
those that are pieces, and the edges are grouped by word again. A fold over the end
positions then finds the best path, as Viterbi's algorithm does. For byte pair encoding the
best path is the one that the merges leave behind: of the pieces ending at a position, the
fold takes the one whose boundary with the path before it no better merge would cross.

Texts travel in packs of bounded size, as compressed places in the pack's own list of words.
The list is kept on shelves by the words' hashes. A shelf of all packs together is small enough
for a task: it names its distinct words once to be encoded, and then sends every pack the ids of
its words on that shelf. So neither a task nor a broadcast ever holds the words of the whole
corpus, and words move as compressed blocks.

Characters outside the vocabulary become bytes, as in the library; the vocabulary must not
normalise texts. Null texts count as empty and have no ids. Every row gives one row. A
``▁`` in a text decodes to a space; all other texts decode to themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import count, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CHARS_A_PACK = 8_000_000
CHARS_A_SHELF = 16_000_000
PAIRS_KEPT = 200_000
SIGNS = r"\x00-\x1f!-@\[-`{-\xbf\u2000-\u206f"
# Spaces stay with what follows them; digits and signs never share a piece with letters.
UNIT = re.compile(f" *(?:[^{SIGNS} ]+|[{SIGNS}]+)| +")
NEVER = 0xFFFD


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, and the rank of the merge that makes each (single characters: 0)."""

    pieces: tuple[str, ...]
    ranks: dict[str, int]
    first_byte: int

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ranks))


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=model_file)
    pieces = tuple(model.id_to_piece(i) for i in range(model.get_piece_size()))
    normal = [i for i in range(len(pieces)) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if mixed := [pieces[i] for i in normal if UNIT.fullmatch(pieces[i].replace(SPACE, " ")) is None]:
        raise ValueError(f"pieces such as {mixed[0]!r} cross the borders at which texts are cut")
    rank_of_score = {x: k for k, x in enumerate(sorted({-model.get_score(i) for i in normal}), 1)}
    if len(rank_of_score) >= 0xD800:
        raise ValueError("ranks are kept as code points, and there are too many of them")
    ranks = {pieces[i]: rank_of_score[-model.get_score(i)] if len(pieces[i]) > 1 else 0 for i in normal}
    return Vocabulary(pieces, ranks, pieces.index("<0x00>"))


def merge_history(piece: str, ranks: dict[str, int]) -> str:
    """How merges build a piece: until when its starts and its ends of each length are symbols.

    Character k (from 1) is the rank of the merge, as a code point, that swallows the symbol made of the
    first k characters of the piece; as many characters for its ends follow. ``NEVER`` stands
    for no merge, and code point 0 for a length that is no symbol at any time.
    """
    symbols = list(piece)
    starts, ends = [0] * len(piece), [0] * len(piece)
    while True:
        merges = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
        now, i = min(merges, default=(NEVER, -1))
        if i in (0, -1):
            starts[len(symbols[0]) - 1] = now
        if i in (len(symbols) - 2, -1):
            ends[len(symbols[-1]) - 1] = now
        if i < 0:
            return "".join(map(chr, starts + ends))
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]


def units(text: str) -> list[str]:
    """Cut a text where no piece can cross; a space is put in front, as the library does."""
    return UNIT.findall(" " + text.replace(SPACE, " ")) if text else []


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers under 2^31, compressed byte by byte."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.ZstdCompressor(level=3).compress(planes)


def unsqueeze(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def squeeze_words(words: list[str]) -> dict[str, bytes]:
    return {"sizes": squeeze(np.fromiter(map(len, words), np.int64, len(words))),
            "letters": zstandard.ZstdCompressor(level=9).compress("".join(words).encode())}


def unsqueeze_words(block: dict[str, bytes]) -> list[str]:
    letters = zstandard.ZstdDecompressor().decompress(block["letters"]).decode()
    ends = np.cumsum(unsqueeze(block["sizes"])).tolist()
    return [letters[low:high] for low, high in zip([0, *ends], ends)]


def pack_texts(docs: DataFrame, shelves: int) -> DataFrame:
    """Rows ``(pack, doc_ids, lengths, places, shelf_of, shelves)`` of about ``CHARS_A_PACK`` characters.

    ``places`` spells all texts as places in the list of the pack's distinct units, the most frequent
    first, and ``lengths`` says how many of them each text has. ``shelf_of`` has the shelf of each
    unit in the list, by its checksum, and ``shelves`` the units of each shelf, in the same order.
    Packs are numbered within their partition, so no two share a name. A digest of the words in the
    name makes sure that a pack worked out again, after the loss of an executor, is the same.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(number: int, ids: list, texts: list[np.ndarray], words: list[str]) -> pa.RecordBatch:
        spelled = np.concatenate(texts)
        by_use = np.argsort(-np.bincount(spelled, minlength=len(words)), kind="stable")
        place = np.empty(len(words), np.uint32)
        place[by_use] = np.arange(len(words))
        words = [words[i].replace(" ", SPACE) for i in by_use]
        shelf = np.fromiter((crc32(w.encode()) % shelves for w in words), np.int64, len(words))
        order, blocks = np.argsort(shelf, kind="stable"), []
        ends = np.searchsorted(shelf[order], np.arange(shelves + 1))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            blocks.append({"shelf": k, **squeeze_words([words[i] for i in order[ends[k]:ends[k + 1]]])})
        digest = crc32("\n".join(words).encode())
        return pa.RecordBatch.from_pydict({
            "pack": [f"{TaskContext.get().partitionId()}-{number}-{digest:08x}"], "doc_ids": [ids],
            "lengths": pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
            "places": [squeeze(place[spelled])], "shelf_of": [squeeze(shelf)], "shelves": pa.array([blocks], pa.list_(pa.struct([
                ("shelf", pa.int32()), ("sizes", pa.binary()), ("letters", pa.binary())])))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count()
        ids, texts, size, place = [], [], 0, defaultdict(count().__next__)
        for batch in batches:
            # Reading values one by one keeps the texts of a batch from being in memory twice.
            for doc_id, text in ((i.as_py(), t.as_py()) for i, t in zip(batch.column(0), batch.column(1))):
                ids.append(doc_id)
                found = units(text or "")
                texts.append(np.fromiter(map(place.__getitem__, found), np.uint32, len(found)))
                size += len(text or "")
                if size >= CHARS_A_PACK:
                    yield packed(next(numbers), ids, texts, list(place))
                    ids, texts, size, place = [], [], 0, defaultdict(count().__next__)
        if ids:
            yield packed(next(numbers), ids, texts, list(place))

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"pack string, doc_ids array<{kind}>, lengths array<int>, places binary, shelf_of binary, "
              "shelves array<struct<shelf:int,sizes:binary,letters:binary>>")


class Merges:
    """Which pieces the merges leave side by side; ``histories`` are the merge histories of the pieces by id."""

    def __init__(self, vocabulary: Vocabulary, histories: dict[int, str]):
        self.pieces, self.ranks, self.histories = vocabulary.pieces, vocabulary.ranks, histories
        self.sides = lru_cache(maxsize=None)(self._sides)  # the vocabulary bounds it
        self.crossed = lru_cache(maxsize=PAIRS_KEPT)(self._crossed)

    def _sides(self, piece: int) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """The symbols at the start and at the end of a piece, and the rank of the merge that swallows each."""
        text, untils = self.pieces[piece], list(map(ord, self.histories[piece]))
        return ([(text[:k], until) for k, until in enumerate(untils[:len(text)], 1) if until],
                [(text[-k:], until) for k, until in enumerate(untils[len(text):], 1) if until])

    def _crossed(self, before: int, after: int) -> bool:
        """Does a merge join an end of the piece ``before`` to a start of the piece ``after``?"""
        if before < 0 or after < 0:  # characters that are no piece are in no merge
            return False
        for end, end_until in self.sides(before)[1]:
            for start, start_until in self.sides(after)[0]:
                rank = self.ranks.get(end + start, NEVER)
                if rank < end_until and rank <= start_until:
                    return True
        return False


def best_path(edges: Iterable[tuple[int, int, int]], crossed: Callable[[int, int], bool]) -> list[int]:
    """Ids of the pieces on the best path through a lattice.

    ``edges`` are ``(end, start, id)`` in that order, so the longest edge to each end is tried first.
    """
    last: list[tuple[int, int]] = []  # for each end position, the start and the id of the last piece before it
    for end, start, piece in edges:
        if end > len(last) and (start == 0 or not crossed(last[start - 1][1], piece)):
            last.append((start, piece))
    at, ids = len(last), []
    while at:
        at, piece = last[at - 1]
        ids.append(piece)
    return ids[::-1]


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of each distinct ``word``; a character that is no piece gives -1 - code point."""
    pieces = words.sparkSession.createDataFrame(
        [(p, i) for i, p in enumerate(vocabulary.pieces) if p in vocabulary.ranks], "piece string, id int")
    substrings = (words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"))
                  .select("word", "end", F.explode(F.sequence(
                      F.greatest(F.lit(0), F.col("end") - vocabulary.longest), F.col("end") - 1)).alias("start"))
                  .withColumn("piece", F.expr("substring(word, start + 1, end - start)")))
    edges = (substrings.join(F.broadcast(pieces), "piece", "left")  # the vocabulary bounds this table
             .where("id IS NOT NULL OR end - start = 1")
             .select("word", F.struct("end", "start", F.coalesce("id", -1 - F.ascii("piece")).alias("id")).alias("edge")))
    lattices = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    histories = {i: merge_history(p, vocabulary.ranks) for i, p in enumerate(vocabulary.pieces) if p in vocabulary.ranks}

    def best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crossed = Merges(vocabulary, histories).crossed
        for batch in batches:
            edges = zip(*(column.to_numpy().tolist() for column in batch["edges"].flatten().flatten()))
            ids = [best_path(islice(edges, n), crossed) for n in batch["edges"].value_lengths().to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(ids, pa.list_(pa.int32()))], names=["word", "ids"])

    return lattices.mapInArrow(best_paths, "word string, ids array<int>")


def with_bytes(ids: np.ndarray, starts: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace each character that is no piece by the pieces of its bytes; ``starts`` moves along."""
    unknown = ids < 0
    if not unknown.any():
        return ids, starts
    spelled = [chr(-1 - i).encode() for i in ids[unknown].tolist()]
    width = np.ones(len(ids), np.int64)
    width[unknown] = [len(s) for s in spelled]
    longer = np.repeat(ids, width)
    longer[longer < 0] = first_byte + np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32)
    return longer, np.concatenate(([0], np.cumsum(width)))[starts]


def _blocks(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shelves of all packs, a row each."""
    for batch in packs:
        shelves = batch["shelves"]
        of_pack = pa.array(np.repeat(np.arange(len(batch)), shelves.value_lengths().to_numpy()))
        yield pa.RecordBatch.from_arrays([batch["pack"].take(of_pack), *shelves.flatten().flatten()],
                                         names=["pack", "shelf", "sizes", "letters"])


def _distinct_words(shelf: pa.Table) -> pa.Table:
    return pa.table({"word": pa.array(sorted(set().union(*map(unsqueeze_words, shelf.to_pylist()))), pa.string())})


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and piece ``ids`` of every document, equal to the library's own encoding."""
    spark, vocabulary = docs.sparkSession, load_vocabulary(model_file)
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shelves = 1 + chars // CHARS_A_SHELF
    # Both readers of the packs take whole rows, so that Spark shuffles them once for both.
    packs = pack_texts(docs, shelves).repartition("pack")
    blocks = packs.mapInArrow(_blocks, "pack string, shelf int, sizes binary, letters binary")
    # A word's lattice takes far more room than the word, so words need more partitions than others.
    spread = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.groupBy("shelf").applyInArrow(_distinct_words, "word string").repartition(spread, "word")
    encoded = encode_words(words, vocabulary).select(
        (F.crc32(F.col("word").cast("binary")) % shelves).cast("int").alias("of_shelf"), "word", "ids")
    first_byte = vocabulary.first_byte

    def look_up(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        """Send every pack the ids of its words on one shelf."""
        found = encoded["ids"].combine_chunks()
        starts = np.concatenate(([0], np.cumsum(found.value_lengths().to_numpy()))).astype(np.int64)
        ids, starts = with_bytes(found.flatten().to_numpy(), starts, first_byte)
        number = {word: i for i, word in enumerate(encoded["word"].to_pylist())}
        rows = []
        for block in blocks.to_pylist():
            places = np.array([number[word] for word in unsqueeze_words(block)], np.int64)
            widths, source = _ranges(starts, places)
            rows.append({"of_pack": block["pack"], "shelf": block["shelf"], "widths": squeeze(widths), "ids": squeeze(ids[source])})
        return pa.Table.from_pylist(rows, pa.schema([
            ("of_pack", pa.string()), ("shelf", pa.int32()), ("widths", pa.binary()), ("ids", pa.binary())]))

    def encode(texts: pa.Table, shelves: pa.Table) -> pa.Table:
        """Put the ids of each word where the texts of a pack have it."""
        shelves = shelves.sort_by("shelf")
        ids, widths = (np.concatenate([np.empty(0, np.int32), *map(unsqueeze, shelves[c].to_pylist())]) for c in ("ids", "widths"))
        starts, rows = np.concatenate(([0], np.cumsum(widths))).astype(np.int64), []
        for doc_ids, lengths, places, shelf_of in zip(*(texts[c].to_pylist() for c in ("doc_ids", "lengths", "places", "shelf_of"))):
            shelved = np.argsort(np.argsort(unsqueeze(shelf_of), kind="stable"))
            width, source = _ranges(starts, shelved[unsqueeze(places)])
            borders = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)]
            rows.append(pa.table({
                "doc_id": pa.array(doc_ids, texts.schema.field("doc_ids").type.value_type),
                "ids": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids[source], pa.int32()))}))
        return pa.concat_tables(rows)

    coded = blocks.groupBy("shelf").cogroup(encoded.groupBy("of_shelf")).applyInArrow(
        look_up, "of_pack string, shelf int, widths binary, ids binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return packs.groupBy("pack").cogroup(coded.groupBy("of_pack")).applyInArrow(
        encode, f"doc_id {kind}, ids array<int>")


def _ranges(starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The widths of the ranges at ``places``, and the indexes of all their items one after another."""
    widths = np.diff(starts)[places]
    ends = np.cumsum(widths)
    return widths, np.repeat(starts[places] - ends + widths, widths) + np.arange(ends[-1] if len(ends) else 0)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of each row spell."""
    vocabulary = load_vocabulary(model_file)
    spelled = [bytes([i - vocabulary.first_byte]) if 0 <= i - vocabulary.first_byte < 256
               else p.replace(SPACE, " ").encode() for i, p in enumerate(vocabulary.pieces)]
    table = F.split(F.lit(",".join(s.hex() for s in spelled)), ",")  # a character may be spread over pieces
    joined = F.unhex(F.array_join(F.transform("ids", lambda i: F.get(table, i)), ""))
    return encoded.withColumn("text", F.substr(F.make_valid_utf8(joined.cast("string")), F.lit(2)))
